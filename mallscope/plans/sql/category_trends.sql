-- Footfall level of stores that report in a month and in the same month a year earlier, per category.
WITH main_block AS (
  SELECT mall_id, store_code, bl1_label FROM c_dim_blocks WHERE mall_id IS NOT NULL AND store_code IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY mall_id, store_code
    ORDER BY gla DESC NULLS LAST, block_id NULLS LAST, retailer_code NULLS LAST, bl3_label NULLS LAST,
             bl1_label NULLS LAST, bl2_label NULLS LAST) = 1
),
visits AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, store_code, people_in
  FROM c_fact_stores WHERE people_in IS NOT NULL
),
levels AS (
  SELECT mall_id, store_code, CAST(date_trunc('month', d) AS DATE) AS month, sum(people_in) / count(DISTINCT d) AS level
  FROM visits WHERE d IS NOT NULL GROUP BY ALL
)
SELECT bl1_label, now.month, count(*) AS stores, sum(now.level) AS level, sum(past.level) AS level_year_earlier,
       sum(now.level) / nullif(sum(past.level), 0) AS trend
FROM levels now
JOIN levels past ON now.mall_id = past.mall_id AND now.store_code = past.store_code
                AND now.month = past.month + INTERVAL 1 YEAR
JOIN main_block b ON b.mall_id = now.mall_id AND b.store_code = now.store_code
WHERE bl1_label IS NOT NULL GROUP BY ALL
