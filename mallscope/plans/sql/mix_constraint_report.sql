-- Tenant-mix rule checks per mall.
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
, occ AS (
  SELECT mall_id, coalesce(sum(gla) FILTER (WHERE store_code IS NOT NULL), 0.0) / nullif(sum(gla), 0) AS occupancy_rate
  FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
),
shares AS (
  SELECT mall_id, max(n) / sum(n) AS share
  FROM (SELECT mall_id, bl1_label, count(*) AS n FROM stores WHERE bl1_label IS NOT NULL GROUP BY ALL) GROUP BY mall_id
),
per AS (
  SELECT s.mall_id, CAST(count(*) FILTER (WHERE gla >= 2000) AS DOUBLE) AS anchors,
         CAST(count(DISTINCT bl1_label) AS DOUBLE) AS cats, avg(sri_score) AS mean_sri
  FROM stores s GROUP BY s.mall_id
),
vals AS (
  SELECT p.mall_id, 'min_anchor_stores' AS rule, p.anchors AS value, 1.0 AS lower, CAST(NULL AS DOUBLE) AS upper FROM per p
  UNION ALL SELECT p.mall_id, 'min_bl1_categories', p.cats, 6.0, NULL FROM per p
  UNION ALL SELECT p.mall_id, 'max_category_store_share', sh.share, NULL, 0.35 FROM per p LEFT JOIN shares sh USING (mall_id)
  UNION ALL SELECT p.mall_id, 'min_mean_sri', p.mean_sri, 50.0, NULL FROM per p
  UNION ALL SELECT p.mall_id, 'min_occupancy_rate', o.occupancy_rate, 0.9, NULL FROM per p LEFT JOIN occ o USING (mall_id)
)
SELECT mall_id, rule, CAST(value AS DOUBLE) AS value, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper,
       CASE WHEN value IS NOT NULL THEN (lower IS NULL OR value >= lower) AND (upper IS NULL OR value <= upper) END AS passed
FROM vals
