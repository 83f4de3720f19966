-- Monthly sales per mall in euros at each day's latest exchange rate.
WITH delivered AS (
  SELECT DISTINCT CASE WHEN date IN (SELECT tok FROM missing_tokens) THEN NULL ELSE date END AS date, mall_id, store_code,
         CASE WHEN cur_code IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cur_code END AS cur_code,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales
  FROM store_daily_sales
),
sold AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d,
         mall_id, store_code, upper(trim(cur_code)) AS cur_code, sales
  FROM delivered WHERE mall_id IS NOT NULL AND sales IS NOT NULL
),
published AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d,
         upper(trim(cur_code)) AS cur_code, units_per_eur, revision
  FROM exchange_rates WHERE units_per_eur > 0 AND NOT isnan(units_per_eur)
),
rates AS (
  SELECT d, cur_code, units_per_eur AS rate FROM published WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cur_code, d ORDER BY revision DESC NULLS LAST, units_per_eur DESC) = 1
),
priced AS (
  SELECT s.*, CASE WHEN s.cur_code = 'EUR' THEN 1 ELSE r.rate END AS rate
  FROM (SELECT * FROM sold WHERE d IS NOT NULL) s ASOF LEFT JOIN rates r ON s.cur_code = r.cur_code AND s.d >= r.d
),
monthly AS (
  SELECT mall_id, CAST(date_trunc('month', d) AS DATE) AS month, sum(sales / rate) AS sales_eur,
         count(*) FILTER (WHERE rate IS NULL) AS unconverted_rows, count(DISTINCT store_code) AS stores
  FROM priced GROUP BY ALL
)
SELECT *, CASE WHEN sales_eur IS NOT NULL
               THEN CAST(rank() OVER (PARTITION BY month ORDER BY sales_eur DESC NULLS LAST) AS INTEGER) END AS month_rank
FROM monthly
