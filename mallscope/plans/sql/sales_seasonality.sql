-- Weekday and month mean of daily sales over the overall daily mean, per mall and currency.
WITH delivered AS (
  SELECT DISTINCT CASE WHEN date IN (SELECT tok FROM missing_tokens) THEN NULL ELSE date END AS date, mall_id, store_code,
         CASE WHEN cur_code IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cur_code END AS cur_code,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales
  FROM store_daily_sales
),
sold AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, upper(trim(cur_code)) AS cur_code, sales
  FROM delivered
),
days AS (
  SELECT mall_id, cur_code, d, sum(sales) AS sales FROM sold
  WHERE mall_id IS NOT NULL AND cur_code IS NOT NULL AND sales IS NOT NULL AND d IS NOT NULL GROUP BY ALL
),
per AS (
  SELECT mall_id, cur_code, 'weekday' AS period, CAST(isodow(d) AS INTEGER) AS period_value, avg(sales) AS mean_sales
  FROM days GROUP BY ALL
  UNION ALL
  SELECT mall_id, cur_code, 'month', CAST(month(d) AS INTEGER), avg(sales) FROM days GROUP BY ALL
)
SELECT mall_id, cur_code, period, period_value, mean_sales, mean_sales / nullif(m, 0) AS seasonal_index
FROM per JOIN (SELECT mall_id, cur_code, avg(sales) AS m FROM days GROUP BY ALL) USING (mall_id, cur_code)
