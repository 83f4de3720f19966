-- Daily (mall, store, date) footfall over distinct rows with keys and a valid date.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM c_fact_stores
)
SELECT mall_id, store_code, d AS date, CAST(sum(people_in) AS BIGINT) AS people_in,
       CAST(sum(people_window_flow) AS BIGINT) AS window_flow, count(DISTINCT block_id) AS blocks, count(*) AS rows
FROM parsed WHERE mall_id IS NOT NULL AND store_code IS NOT NULL AND d IS NOT NULL
GROUP BY mall_id, store_code, d
