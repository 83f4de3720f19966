-- Distinct blocks per store.
SELECT store_code, count(DISTINCT block_id) AS nb_blocks
FROM c_fact_stores WHERE store_code IS NOT NULL GROUP BY store_code
