-- Distinct labels per mall and level, with the mean per level.
WITH names AS (SELECT id AS mall_id, max(mall_name) AS mall_name FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id),
per AS (
  SELECT mall_id, 'bl1_label' AS level, count(DISTINCT bl1_label) AS nb_categories FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT mall_id, 'bl2_label', count(DISTINCT bl2_label) FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
  UNION ALL
  SELECT mall_id, 'bl3_label', count(DISTINCT bl3_label) FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
)
SELECT p.mall_id, p.level, coalesce(n.mall_name, 'Mall ' || CAST(p.mall_id AS VARCHAR)) AS mall_label,
       p.nb_categories, avg(p.nb_categories) OVER (PARTITION BY p.level) AS benchmark
FROM per p LEFT JOIN names n ON n.mall_id = p.mall_id
