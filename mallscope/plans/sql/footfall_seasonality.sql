-- Weekday and month mean footfall over the mall's overall mean.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, people_in
  FROM c_fact_malls
),
rows AS (SELECT * FROM parsed WHERE d IS NOT NULL AND mall_id IS NOT NULL AND people_in IS NOT NULL),
overall AS (SELECT mall_id, avg(people_in) AS m FROM rows GROUP BY mall_id),
per AS (
  SELECT mall_id, 'weekday' AS period, CAST(isodow(d) AS INTEGER) AS period_value, avg(people_in) AS mean_people_in
  FROM rows GROUP BY mall_id, isodow(d)
  UNION ALL
  SELECT mall_id, 'month', CAST(month(d) AS INTEGER), avg(people_in) FROM rows GROUP BY mall_id, month(d)
)
SELECT p.mall_id, p.period, p.period_value, p.mean_people_in, p.mean_people_in / nullif(o.m, 0) AS seasonal_index
FROM per p JOIN overall o USING (mall_id)
