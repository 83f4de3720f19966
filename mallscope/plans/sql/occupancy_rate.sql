-- Leased share of each mall's GLA.
SELECT mall_id, sum(gla) AS total_gla,
       CASE WHEN count(gla) > 0 THEN coalesce(sum(gla) FILTER (WHERE store_code IS NOT NULL), 0.0) END AS leased_gla,
       coalesce(sum(gla) FILTER (WHERE store_code IS NOT NULL), 0.0) / nullif(sum(gla), 0) AS occupancy_rate
FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
