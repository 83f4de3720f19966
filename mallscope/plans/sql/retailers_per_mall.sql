-- Distinct retailers per mall and their mean.
WITH names AS (SELECT id AS mall_id, max(mall_name) AS mall_name FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id),
per AS (SELECT mall_id, count(DISTINCT retailer_code) AS nb_retailers FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id)
SELECT p.mall_id, coalesce(n.mall_name, 'Mall ' || CAST(p.mall_id AS VARCHAR)) AS mall_label,
       p.nb_retailers, avg(p.nb_retailers) OVER () AS benchmark
FROM per p LEFT JOIN names n ON n.mall_id = p.mall_id
