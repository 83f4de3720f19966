-- Missing share, moments, exact quartiles and 1.5 IQR outliers of each measure column.
WITH long AS (
  SELECT 'dim_blocks' AS table_name, 'gla' AS column_name, gla AS v FROM c_dim_blocks
  UNION ALL SELECT 'fact_stores', 'people_in', CAST(people_in AS DOUBLE) FROM c_fact_stores
  UNION ALL SELECT 'fact_stores', 'people_window_flow', CAST(people_window_flow AS DOUBLE) FROM c_fact_stores
  UNION ALL SELECT 'fact_stores', 'store_average_dwell_time', store_average_dwell_time FROM c_fact_stores
  UNION ALL SELECT 'fact_stores', 'store_median_dwell_time', store_median_dwell_time FROM c_fact_stores
  UNION ALL SELECT 'fact_stores', 'shopping_average_dwell_time', shopping_average_dwell_time FROM c_fact_stores
  UNION ALL SELECT 'fact_stores', 'average_visited_stores', average_visited_stores FROM c_fact_stores
  UNION ALL SELECT 'fact_malls', 'people_in', CAST(people_in AS DOUBLE) FROM c_fact_malls
  UNION ALL SELECT 'fact_malls', 'average_dwell_time', average_dwell_time FROM c_fact_malls
  UNION ALL SELECT 'fact_malls', 'dwell_time_sample', CAST(dwell_time_sample AS DOUBLE) FROM c_fact_malls
  UNION ALL SELECT 'fact_malls', 'median_dwell_time', median_dwell_time FROM c_fact_malls
  UNION ALL SELECT 'fact_sri_scores', 'sri_score', sri_score FROM c_fact_sri_scores
  UNION ALL SELECT 'store_financials', 'sales_r12m', sales_r12m FROM c_store_financials
  UNION ALL SELECT 'store_financials', 'total_costs_r12m', total_costs_r12m FROM c_store_financials
  UNION ALL SELECT 'cross_visits', 'total_cross_visits', CAST(total_cross_visits AS DOUBLE) FROM c_cross_visits
),
stats AS (
  SELECT table_name, column_name, count(*) AS rows, (count(*) - count(v)) / count(*) AS missing_share,
         avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
  FROM long GROUP BY table_name, column_name
)
SELECT s.*, (SELECT count(*) FROM long l WHERE l.table_name = s.table_name AND l.column_name = s.column_name
             AND (l.v < s.q1 - 1.5 * (s.q3 - s.q1) OR l.v > s.q3 + 1.5 * (s.q3 - s.q1))) AS outliers
FROM stats s
