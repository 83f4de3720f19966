-- Total footfall per mall and month, with reporting days.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, people_in
  FROM c_fact_malls
)
SELECT mall_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(people_in) AS BIGINT) AS people_in,
       count(DISTINCT d) AS days
FROM parsed WHERE d IS NOT NULL AND mall_id IS NOT NULL AND people_in IS NOT NULL
GROUP BY mall_id, date_trunc('month', d)
