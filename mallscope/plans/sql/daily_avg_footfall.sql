-- Mean footfall per valid date over reporting rows.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, people_in
  FROM c_fact_malls
)
SELECT d AS date, avg(people_in) AS avg_people_in, count(*) AS reporting_rows
FROM parsed WHERE d IS NOT NULL AND people_in IS NOT NULL GROUP BY d
