-- Cleaned views of the seven raw tables, for DuckDB: n_<table> has missing
-- tokens and NaN as NULL (repeats kept); c_<table> keeps each distinct row once.
WITH missing_tokens(tok) AS (
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
),
n_dim_blocks AS (
  SELECT CAST(mall_id AS BIGINT) AS mall_id,
         CAST(block_id AS BIGINT) AS block_id,
         CASE WHEN block_type IN (SELECT tok FROM missing_tokens) THEN NULL ELSE block_type END AS block_type,
         CAST(store_code AS BIGINT) AS store_code,
         CASE WHEN store_name IN (SELECT tok FROM missing_tokens) THEN NULL ELSE store_name END AS store_name,
         CAST(retailer_code AS BIGINT) AS retailer_code,
         CASE WHEN bl1_label IN (SELECT tok FROM missing_tokens) THEN NULL ELSE bl1_label END AS bl1_label,
         CASE WHEN bl2_label IN (SELECT tok FROM missing_tokens) THEN NULL ELSE bl2_label END AS bl2_label,
         CASE WHEN bl3_label IN (SELECT tok FROM missing_tokens) THEN NULL ELSE bl3_label END AS bl3_label,
         CASE WHEN isnan(gla) THEN NULL ELSE CAST(gla AS DOUBLE) END AS gla,
         CASE WHEN gla_category IN (SELECT tok FROM missing_tokens) THEN NULL ELSE gla_category END AS gla_category
  FROM dim_blocks
),
c_dim_blocks AS (SELECT DISTINCT * FROM n_dim_blocks),
n_dim_malls AS (
  SELECT CAST(id AS BIGINT) AS id,
         CASE WHEN country IN (SELECT tok FROM missing_tokens) THEN NULL ELSE country END AS country,
         CASE WHEN mall_name IN (SELECT tok FROM missing_tokens) THEN NULL ELSE mall_name END AS mall_name,
         CASE WHEN opening_hour IN (SELECT tok FROM missing_tokens) THEN NULL ELSE opening_hour END AS opening_hour,
         CASE WHEN closing_hour IN (SELECT tok FROM missing_tokens) THEN NULL ELSE closing_hour END AS closing_hour
  FROM dim_malls
),
c_dim_malls AS (SELECT DISTINCT * FROM n_dim_malls),
n_fact_stores AS (
  SELECT CASE WHEN date IN (SELECT tok FROM missing_tokens) THEN NULL ELSE date END AS date,
         CAST(mall_id AS BIGINT) AS mall_id,
         CAST(block_id AS BIGINT) AS block_id,
         CAST(store_code AS BIGINT) AS store_code,
         CAST(retailer_id AS BIGINT) AS retailer_id,
         CAST(people_in AS BIGINT) AS people_in,
         CAST(people_window_flow AS BIGINT) AS people_window_flow,
         CASE WHEN isnan(store_average_dwell_time) THEN NULL ELSE CAST(store_average_dwell_time AS DOUBLE) END AS store_average_dwell_time,
         CASE WHEN isnan(store_median_dwell_time) THEN NULL ELSE CAST(store_median_dwell_time AS DOUBLE) END AS store_median_dwell_time,
         CASE WHEN isnan(shopping_average_dwell_time) THEN NULL ELSE CAST(shopping_average_dwell_time AS DOUBLE) END AS shopping_average_dwell_time,
         CASE WHEN isnan(average_visited_stores) THEN NULL ELSE CAST(average_visited_stores AS DOUBLE) END AS average_visited_stores
  FROM fact_stores
),
c_fact_stores AS (SELECT DISTINCT * FROM n_fact_stores),
n_fact_malls AS (
  SELECT CASE WHEN date IN (SELECT tok FROM missing_tokens) THEN NULL ELSE date END AS date,
         CAST(mall_id AS BIGINT) AS mall_id,
         CAST(people_in AS BIGINT) AS people_in,
         CASE WHEN isnan(average_dwell_time) THEN NULL ELSE CAST(average_dwell_time AS DOUBLE) END AS average_dwell_time,
         CAST(dwell_time_sample AS BIGINT) AS dwell_time_sample,
         CASE WHEN isnan(median_dwell_time) THEN NULL ELSE CAST(median_dwell_time AS DOUBLE) END AS median_dwell_time
  FROM fact_malls
),
c_fact_malls AS (SELECT DISTINCT * FROM n_fact_malls),
n_fact_sri_scores AS (
  SELECT CAST(store_code AS BIGINT) AS store_code,
         CASE WHEN isnan(sri_score) THEN NULL ELSE CAST(sri_score AS DOUBLE) END AS sri_score
  FROM fact_sri_scores
),
c_fact_sri_scores AS (SELECT DISTINCT * FROM n_fact_sri_scores),
n_store_financials AS (
  SELECT CAST(codstr AS BIGINT) AS codstr,
         CASE WHEN cur_code IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cur_code END AS cur_code,
         CASE WHEN isnan(sales_r12m) THEN NULL ELSE CAST(sales_r12m AS DOUBLE) END AS sales_r12m,
         CASE WHEN isnan(total_costs_r12m) THEN NULL ELSE CAST(total_costs_r12m AS DOUBLE) END AS total_costs_r12m
  FROM store_financials
),
c_store_financials AS (SELECT DISTINCT * FROM n_store_financials),
n_cross_visits AS (
  SELECT CAST(store_code_1 AS BIGINT) AS store_code_1,
         CAST(store_code_2 AS BIGINT) AS store_code_2,
         CAST(total_cross_visits AS BIGINT) AS total_cross_visits
  FROM cross_visits
),
c_cross_visits AS (SELECT DISTINCT * FROM n_cross_visits)
