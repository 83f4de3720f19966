-- Every block row of the store with the most distinct blocks (lowest code on ties).
WITH widest AS (
  SELECT store_code FROM c_dim_blocks WHERE store_code IS NOT NULL
  GROUP BY store_code ORDER BY count(DISTINCT block_id) DESC, store_code LIMIT 1
)
SELECT mall_id, block_id, block_type, store_code, store_name, retailer_code,
       bl1_label, bl2_label, bl3_label, gla, gla_category
FROM c_dim_blocks WHERE store_code = (SELECT store_code FROM widest)
