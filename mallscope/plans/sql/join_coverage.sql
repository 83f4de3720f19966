-- Foreign-key coverage between the cleaned tables.
WITH rel AS (
  SELECT 'dim_blocks.mall_id -> dim_malls.id' AS relation, mall_id AS k, 'm' AS parent FROM c_dim_blocks
  UNION ALL SELECT 'fact_stores.mall_id -> dim_malls.id', mall_id, 'm' FROM c_fact_stores
  UNION ALL SELECT 'fact_malls.mall_id -> dim_malls.id', mall_id, 'm' FROM c_fact_malls
  UNION ALL SELECT 'fact_stores.block_id -> dim_blocks.block_id', block_id, 'b' FROM c_fact_stores
  UNION ALL SELECT 'fact_stores.store_code -> dim_blocks.store_code', store_code, 's' FROM c_fact_stores
  UNION ALL SELECT 'fact_sri_scores.store_code -> dim_blocks.store_code', store_code, 's' FROM c_fact_sri_scores
  UNION ALL SELECT 'store_financials.codstr -> dim_blocks.store_code', codstr, 's' FROM c_store_financials
  UNION ALL SELECT 'cross_visits.store_code_1 -> dim_blocks.store_code', store_code_1, 's' FROM c_cross_visits
  UNION ALL SELECT 'cross_visits.store_code_2 -> dim_blocks.store_code', store_code_2, 's' FROM c_cross_visits
  UNION ALL SELECT 'fact_stores.retailer_id -> dim_blocks.retailer_code', retailer_id, 'r' FROM c_fact_stores
),
par AS (
  SELECT 'm' AS parent, id AS k, count(*) AS n FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'b', block_id, count(*) FROM c_dim_blocks WHERE block_id IS NOT NULL GROUP BY block_id
  UNION ALL SELECT 's', store_code, count(*) FROM c_dim_blocks WHERE store_code IS NOT NULL GROUP BY store_code
  UNION ALL SELECT 'r', retailer_code, count(*) FROM c_dim_blocks WHERE retailer_code IS NOT NULL GROUP BY retailer_code
),
pstats AS (SELECT parent, count(*) AS parent_keys, count(*) FILTER (WHERE n > 1) AS repeated_parent_keys FROM par GROUP BY parent),
child AS (
  SELECT r.relation, r.parent, r.k, p.k IS NOT NULL AS matched
  FROM rel r LEFT JOIN par p ON p.parent = r.parent AND p.k = r.k
)
SELECT c.relation, count(*) AS child_rows, count(*) FILTER (WHERE c.k IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.matched) AS matched_rows,
       count(*) FILTER (WHERE c.k IS NOT NULL AND NOT c.matched) AS orphan_rows,
       count(DISTINCT c.k) FILTER (WHERE c.k IS NOT NULL AND NOT c.matched) AS orphan_keys,
       any_value(s.parent_keys) AS parent_keys, any_value(s.repeated_parent_keys) AS repeated_parent_keys
FROM child c JOIN pstats s ON s.parent = c.parent
GROUP BY c.relation
