-- Distinct (id, name) pairs with both present.
SELECT DISTINCT id, mall_name FROM c_dim_malls WHERE id IS NOT NULL AND mall_name IS NOT NULL
