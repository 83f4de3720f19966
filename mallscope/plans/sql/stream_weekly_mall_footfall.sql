-- Weekly (Monday-start) mall footfall over distinct rows with a mall and a valid date.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM c_fact_malls
)
SELECT mall_id, CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(sum(people_in) AS BIGINT) AS people_in,
       count(DISTINCT d) AS days, avg(average_dwell_time) AS avg_dwell_time
FROM parsed WHERE mall_id IS NOT NULL AND d IS NOT NULL
GROUP BY mall_id, date_trunc('week', d)
