-- Equal-weight mean of within-mall percentiles of five store KPIs.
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
comp AS (
  SELECT s.mall_id, s.store_code, s.cur_code, s.bl1_label, s.retailer_code,
         CASE WHEN s.gla > 0 THEN s.sales_r12m / s.gla END AS v_sales,
         cr.capture_rate AS v_capture, dw.weighted_dwell_time AS v_dwell,
         -(s.total_costs_r12m / nullif(s.sales_r12m, 0)) AS v_ocr, s.sri_score AS v_sri
  FROM stores s
  LEFT JOIN (
    SELECT mall_id, store_code,
           sum(people_in) FILTER (WHERE people_in IS NOT NULL AND people_window_flow IS NOT NULL)
             / nullif(sum(people_window_flow) FILTER (WHERE people_in IS NOT NULL AND people_window_flow IS NOT NULL), 0) AS capture_rate
    FROM c_fact_stores WHERE mall_id IS NOT NULL AND store_code IS NOT NULL GROUP BY mall_id, store_code
  ) cr USING (mall_id, store_code)
  LEFT JOIN (
    SELECT mall_id, store_code,
           sum(store_average_dwell_time * people_in) FILTER (WHERE store_average_dwell_time IS NOT NULL AND people_in > 0)
             / nullif(sum(people_in) FILTER (WHERE store_average_dwell_time IS NOT NULL AND people_in > 0), 0) AS weighted_dwell_time
    FROM c_fact_stores WHERE mall_id IS NOT NULL AND store_code IS NOT NULL GROUP BY mall_id, store_code
  ) dw USING (mall_id, store_code)
),
pct AS (
  SELECT mall_id, store_code, bl1_label, retailer_code,
    CASE WHEN v_sales IS NOT NULL THEN CASE WHEN count(v_sales) OVER (PARTITION BY mall_id, cur_code) > 1
      THEN (rank() OVER (PARTITION BY mall_id, cur_code, v_sales IS NULL ORDER BY v_sales) - 1) / (count(v_sales) OVER (PARTITION BY mall_id, cur_code) - 1) ELSE 0.5 END END AS p1,
    CASE WHEN v_capture IS NOT NULL THEN CASE WHEN count(v_capture) OVER (PARTITION BY mall_id) > 1
      THEN (rank() OVER (PARTITION BY mall_id, v_capture IS NULL ORDER BY v_capture) - 1) / (count(v_capture) OVER (PARTITION BY mall_id) - 1) ELSE 0.5 END END AS p2,
    CASE WHEN v_dwell IS NOT NULL THEN CASE WHEN count(v_dwell) OVER (PARTITION BY mall_id) > 1
      THEN (rank() OVER (PARTITION BY mall_id, v_dwell IS NULL ORDER BY v_dwell) - 1) / (count(v_dwell) OVER (PARTITION BY mall_id) - 1) ELSE 0.5 END END AS p3,
    CASE WHEN v_ocr IS NOT NULL THEN CASE WHEN count(v_ocr) OVER (PARTITION BY mall_id) > 1
      THEN (rank() OVER (PARTITION BY mall_id, v_ocr IS NULL ORDER BY v_ocr) - 1) / (count(v_ocr) OVER (PARTITION BY mall_id) - 1) ELSE 0.5 END END AS p4,
    CASE WHEN v_sri IS NOT NULL THEN CASE WHEN count(v_sri) OVER (PARTITION BY mall_id) > 1
      THEN (rank() OVER (PARTITION BY mall_id, v_sri IS NULL ORDER BY v_sri) - 1) / (count(v_sri) OVER (PARTITION BY mall_id) - 1) ELSE 0.5 END END AS p5
  FROM comp
),
scores AS (
  SELECT mall_id, store_code, bl1_label, retailer_code,
         (coalesce(p1, 0) + coalesce(p2, 0) + coalesce(p3, 0) + coalesce(p4, 0) + coalesce(p5, 0))
           / nullif((p1 IS NOT NULL)::INT + (p2 IS NOT NULL)::INT + (p3 IS NOT NULL)::INT + (p4 IS NOT NULL)::INT + (p5 IS NOT NULL)::INT, 0) AS score,
         CAST((p1 IS NOT NULL)::INT + (p2 IS NOT NULL)::INT + (p3 IS NOT NULL)::INT + (p4 IS NOT NULL)::INT + (p5 IS NOT NULL)::INT AS INTEGER) AS parts
  FROM pct
)
SELECT mall_id, store_code, score, parts FROM scores
