-- Co-visits of non-anchor stores with anchors.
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
),
home AS (
  SELECT store_code, mall_id, gla, retailer_code, bl1_label, bl2_label, bl3_label FROM (
    SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY mall_id) AS rn FROM stores
  ) WHERE rn = 1
),
edges AS (
  SELECT least(store_code_1, store_code_2) AS src, greatest(store_code_1, store_code_2) AS dst,
         max(total_cross_visits) AS weight
  FROM c_cross_visits
  WHERE store_code_1 IS NOT NULL AND store_code_2 IS NOT NULL AND total_cross_visits IS NOT NULL
    AND store_code_1 <> store_code_2
  GROUP BY 1, 2
),
inc AS (SELECT src AS store_code, dst AS partner, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges)
SELECT i.store_code, me.mall_id, count(*) FILTER (WHERE p.gla >= 2000) AS anchor_partners,
       CAST(coalesce(sum(i.weight) FILTER (WHERE p.gla >= 2000), 0) AS BIGINT) AS anchor_visits,
       CAST(sum(i.weight) AS BIGINT) AS total_visits,
       coalesce(sum(i.weight) FILTER (WHERE p.gla >= 2000), 0) / nullif(sum(i.weight), 0) AS anchor_share
FROM inc i JOIN home me ON me.store_code = i.store_code LEFT JOIN home p ON p.store_code = i.partner
WHERE me.gla IS NOT NULL AND me.gla < 2000
GROUP BY i.store_code, me.mall_id
