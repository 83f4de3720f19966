-- Each mall metric in long form with its all-mall mean.
WITH names AS (SELECT id AS mall_id, max(mall_name) AS mall_name FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id),
metrics AS (
  SELECT 'total_gla' AS metric, b.mall_id, coalesce(sum(gla), 0.0) AS value
  FROM c_dim_blocks b WHERE b.mall_id IN (SELECT mall_id FROM names) GROUP BY b.mall_id
  UNION ALL
  SELECT 'avg_footfall', mall_id, avg(people_in) FROM c_fact_malls WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT 'avg_dwell_time', mall_id, avg(average_dwell_time) FROM c_fact_malls WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT 'nb_retailers', mall_id, count(DISTINCT retailer_code) FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT 'nb_categories_bl1', mall_id, count(DISTINCT bl1_label) FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT 'nb_categories_bl2', mall_id, count(DISTINCT bl2_label) FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT 'nb_categories_bl3', mall_id, count(DISTINCT bl3_label) FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
)
SELECT m.metric, m.mall_id, coalesce(n.mall_name, 'Mall ' || CAST(m.mall_id AS VARCHAR)) AS mall_label,
       CAST(m.value AS DOUBLE) AS value, avg(m.value) OVER (PARTITION BY m.metric) AS benchmark
FROM metrics m LEFT JOIN names n ON n.mall_id = m.mall_id
