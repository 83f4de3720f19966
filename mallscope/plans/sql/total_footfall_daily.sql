-- Total footfall per mall and valid date.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, people_in
  FROM c_fact_malls
)
SELECT mall_id, d AS date, CAST(sum(people_in) AS BIGINT) AS people_in, count(*) AS rows
FROM parsed WHERE d IS NOT NULL AND mall_id IS NOT NULL GROUP BY mall_id, d
