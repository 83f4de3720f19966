-- Malls no other mall dominates on five objectives.
WITH main_block AS (
  SELECT mall_id, store_code, retailer_code, bl1_label, bl2_label, bl3_label
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mall_id, store_code
      ORDER BY gla DESC NULLS LAST, block_id NULLS LAST, retailer_code NULLS LAST, bl3_label NULLS LAST,
               bl1_label NULLS LAST, bl2_label NULLS LAST) AS rn
    FROM c_dim_blocks WHERE mall_id IS NOT NULL AND store_code IS NOT NULL
  ) WHERE rn = 1
),
block_agg AS (
  SELECT mall_id, store_code, count(DISTINCT block_id) AS n_blocks, sum(gla) AS gla
  FROM c_dim_blocks WHERE mall_id IS NOT NULL AND store_code IS NOT NULL GROUP BY mall_id, store_code
),
traffic AS (
  SELECT mall_id, store_code, CAST(sum(people_in) AS BIGINT) AS people_in,
         CAST(sum(people_window_flow) AS BIGINT) AS window_flow,
         count(DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) AS days
  FROM c_fact_stores WHERE mall_id IS NOT NULL AND store_code IS NOT NULL GROUP BY mall_id, store_code
),
fin AS (
  SELECT codstr AS store_code, max(cur_code) AS cur_code, max(sales_r12m) AS sales_r12m,
         max(total_costs_r12m) AS total_costs_r12m
  FROM c_store_financials WHERE codstr IS NOT NULL GROUP BY codstr
),
sri AS (SELECT store_code, max(sri_score) AS sri_score FROM c_fact_sri_scores WHERE store_code IS NOT NULL GROUP BY store_code),
stores AS (
  SELECT a.mall_id, a.store_code, a.n_blocks, a.gla, m.retailer_code, m.bl1_label, m.bl2_label, m.bl3_label,
         t.people_in, t.window_flow, t.days, f.cur_code, f.sales_r12m, f.total_costs_r12m, s.sri_score
  FROM block_agg a JOIN main_block m USING (mall_id, store_code)
  LEFT JOIN traffic t USING (mall_id, store_code)
  LEFT JOIN fin f USING (store_code)
  LEFT JOIN sri s USING (store_code)
)
, ff AS (SELECT mall_id, avg(people_in) AS avg_people_in FROM c_fact_malls WHERE mall_id IS NOT NULL GROUP BY mall_id),
occ AS (
  SELECT mall_id, coalesce(sum(gla) FILTER (WHERE store_code IS NOT NULL), 0.0) / nullif(sum(gla), 0) AS occupancy_rate
  FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
),
ocr AS (SELECT mall_id, avg(total_costs_r12m / nullif(sales_r12m, 0)) AS mean_ocr FROM stores GROUP BY mall_id),
counts AS (SELECT mall_id, bl1_label, count(*) AS c FROM stores WHERE bl1_label IS NOT NULL GROUP BY ALL),
ent AS (
  SELECT mall_id, -sum((c / t) * ln(c / t)) AS entropy
  FROM counts JOIN (SELECT mall_id, sum(c) AS t FROM counts GROUP BY mall_id) USING (mall_id) GROUP BY mall_id
),
msri AS (SELECT mall_id, avg(sri_score) AS mean_sri FROM stores GROUP BY mall_id),
obj AS (
  SELECT * FROM ff JOIN occ USING (mall_id) JOIN ocr USING (mall_id) JOIN ent USING (mall_id) JOIN msri USING (mall_id)
  WHERE avg_people_in IS NOT NULL AND occupancy_rate IS NOT NULL AND mean_ocr IS NOT NULL AND entropy IS NOT NULL AND mean_sri IS NOT NULL
)
SELECT a.mall_id, a.avg_people_in, a.occupancy_rate, a.mean_ocr, a.entropy, a.mean_sri FROM obj a
WHERE NOT EXISTS (
  SELECT 1 FROM obj b
  WHERE b.avg_people_in >= a.avg_people_in AND b.occupancy_rate >= a.occupancy_rate AND b.mean_ocr <= a.mean_ocr
    AND b.entropy >= a.entropy AND b.mean_sri >= a.mean_sri
    AND (b.avg_people_in > a.avg_people_in OR b.occupancy_rate > a.occupancy_rate OR b.mean_ocr < a.mean_ocr
         OR b.entropy > a.entropy OR b.mean_sri > a.mean_sri)
)
