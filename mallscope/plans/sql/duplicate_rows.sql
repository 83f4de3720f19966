-- Repeated rows of dim_blocks: a row present n times is listed n - 1 times.
SELECT mall_id, block_id, block_type, store_code, store_name, retailer_code,
       bl1_label, bl2_label, bl3_label, gla, gla_category
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY mall_id, block_id, block_type, store_code, store_name, retailer_code,
                 bl1_label, bl2_label, bl3_label, gla, gla_category) AS copy_no
  FROM n_dim_blocks
)
WHERE copy_no > 1
