-- Total GLA of known malls with blocks, and the mean over them.
WITH names AS (SELECT id AS mall_id, max(mall_name) AS mall_name FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id),
gla AS (SELECT mall_id, coalesce(sum(gla), 0.0) AS total_gla FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id)
SELECT g.mall_id, coalesce(n.mall_name, 'Mall ' || CAST(g.mall_id AS VARCHAR)) AS mall_label,
       g.total_gla, avg(g.total_gla) OVER () AS benchmark_gla
FROM gla g JOIN names n ON n.mall_id = g.mall_id
