-- Mall footfall rows with a valid or missing date, the date parsed day-first.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM c_fact_malls
)
SELECT d AS date, mall_id, people_in, average_dwell_time, dwell_time_sample, median_dwell_time
FROM parsed
WHERE date IS NULL OR d IS NOT NULL
