-- Raw and distinct row counts per table.
WITH counts AS (
  SELECT 'dim_blocks' AS table_name, (SELECT count(*) FROM n_dim_blocks) AS rows_in, (SELECT count(*) FROM c_dim_blocks) AS rows_out
  UNION ALL SELECT 'dim_malls', (SELECT count(*) FROM n_dim_malls), (SELECT count(*) FROM c_dim_malls)
  UNION ALL SELECT 'fact_stores', (SELECT count(*) FROM n_fact_stores), (SELECT count(*) FROM c_fact_stores)
  UNION ALL SELECT 'fact_malls', (SELECT count(*) FROM n_fact_malls), (SELECT count(*) FROM c_fact_malls)
  UNION ALL SELECT 'fact_sri_scores', (SELECT count(*) FROM n_fact_sri_scores), (SELECT count(*) FROM c_fact_sri_scores)
  UNION ALL SELECT 'store_financials', (SELECT count(*) FROM n_store_financials), (SELECT count(*) FROM c_store_financials)
  UNION ALL SELECT 'cross_visits', (SELECT count(*) FROM n_cross_visits), (SELECT count(*) FROM c_cross_visits)
)
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS duplicates_removed FROM counts
