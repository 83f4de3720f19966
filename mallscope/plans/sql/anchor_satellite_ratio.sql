-- Anchors (GLA >= 2000) against satellites per mall.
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
, agg AS (
  SELECT mall_id, count(*) FILTER (WHERE gla >= 2000) AS anchors, count(*) FILTER (WHERE gla < 2000) AS satellites,
         coalesce(sum(gla) FILTER (WHERE gla >= 2000), 0.0) AS anchor_gla,
         coalesce(sum(gla) FILTER (WHERE gla < 2000), 0.0) AS satellite_gla
  FROM stores WHERE gla IS NOT NULL GROUP BY mall_id
)
SELECT mall_id, anchors, satellites, anchors / nullif(satellites, 0) AS count_ratio, anchor_gla, satellite_gla,
       anchor_gla / nullif(satellite_gla, 0) AS gla_ratio
FROM agg
