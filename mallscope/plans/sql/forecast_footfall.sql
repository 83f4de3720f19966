-- Linear trend per mall plus mean weekday residual, 28 days past the last date.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, people_in
  FROM c_fact_malls
),
daily AS (
  SELECT mall_id, d, CAST(sum(people_in) AS DOUBLE) AS y, CAST(d - DATE '2023-01-01' AS DOUBLE) AS x
  FROM parsed WHERE d IS NOT NULL AND mall_id IS NOT NULL AND people_in IS NOT NULL GROUP BY mall_id, d
),
fit AS (
  SELECT mall_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, max(d) AS last_d
  FROM daily GROUP BY mall_id HAVING count(*) >= 2
),
effects AS (
  SELECT daily.mall_id, isodow(d) AS wd, avg(y - (intercept + slope * x)) AS effect
  FROM daily JOIN fit USING (mall_id) GROUP BY daily.mall_id, isodow(d)
),
future AS (
  SELECT mall_id, slope, intercept, CAST(last_d + INTERVAL (h) DAY AS DATE) AS d
  FROM fit, range(1, 29) t(h)
)
SELECT f.mall_id, f.d AS date,
       f.intercept + f.slope * CAST(f.d - DATE '2023-01-01' AS DOUBLE) + coalesce(e.effect, 0.0) AS forecast
FROM future f LEFT JOIN effects e ON e.mall_id = f.mall_id AND e.wd = isodow(f.d)
