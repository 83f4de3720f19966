-- Mall footfall rows whose present date text is not a valid day-first date.
SELECT date, mall_id, people_in, average_dwell_time, dwell_time_sample, median_dwell_time
FROM c_fact_malls
WHERE date IS NOT NULL
  AND NOT coalesce(regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(date, '%d/%m/%Y') IS NOT NULL, false)
