-- Plain mean dwell time per mall and the mean of those means.
WITH names AS (SELECT id AS mall_id, max(mall_name) AS mall_name FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id),
per AS (SELECT mall_id, avg(average_dwell_time) AS avg_dwell_time FROM c_fact_malls WHERE mall_id IS NOT NULL GROUP BY mall_id)
SELECT p.mall_id, coalesce(n.mall_name, 'Mall ' || CAST(p.mall_id AS VARCHAR)) AS mall_label,
       p.avg_dwell_time, avg(p.avg_dwell_time) OVER () AS benchmark
FROM per p LEFT JOIN names n ON n.mall_id = p.mall_id
