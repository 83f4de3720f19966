-- Display label per mall id: its greatest name, else 'Mall <id>'.
SELECT id AS mall_id, max(mall_name) AS mall_name,
       coalesce(max(mall_name), 'Mall ' || CAST(id AS VARCHAR)) AS mall_label
FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id
