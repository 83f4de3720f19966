-- Distinct mall ids of the mall footfall table; the smallest is the default.
SELECT mall_id, mall_id = min(mall_id) OVER () AS is_default
FROM (SELECT DISTINCT mall_id FROM c_fact_malls WHERE mall_id IS NOT NULL)
