-- All mall metrics side by side for every mall id in any table.
WITH names AS (SELECT id AS mall_id, max(mall_name) AS mall_name FROM c_dim_malls WHERE id IS NOT NULL GROUP BY id),
blocks AS (
  SELECT mall_id, coalesce(sum(gla), 0.0) AS total_gla, count(DISTINCT retailer_code) AS nb_retailers,
         count(DISTINCT bl1_label) AS nb_bl1, count(DISTINCT bl2_label) AS nb_bl2, count(DISTINCT bl3_label) AS nb_bl3
  FROM c_dim_blocks WHERE mall_id IS NOT NULL GROUP BY mall_id
),
traffic AS (
  SELECT mall_id, avg(people_in) AS avg_people_in, avg(average_dwell_time) AS avg_dwell_time
  FROM c_fact_malls WHERE mall_id IS NOT NULL GROUP BY mall_id
),
ids AS (SELECT mall_id FROM names UNION SELECT mall_id FROM blocks UNION SELECT mall_id FROM traffic)
SELECT i.mall_id, coalesce(n.mall_name, 'Mall ' || CAST(i.mall_id AS VARCHAR)) AS mall_label,
       n.mall_id IS NOT NULL AS in_dim_malls, b.total_gla, t.avg_people_in, t.avg_dwell_time,
       b.nb_retailers, b.nb_bl1, b.nb_bl2, b.nb_bl3
FROM ids i LEFT JOIN names n USING (mall_id) LEFT JOIN blocks b USING (mall_id) LEFT JOIN traffic t USING (mall_id)
