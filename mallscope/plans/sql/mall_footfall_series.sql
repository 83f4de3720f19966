-- Footfall rows of the smallest mall id, with valid dates, and its label.
WITH m AS (SELECT min(mall_id) AS mall_id FROM c_fact_malls),
label AS (
  SELECT coalesce(max(mall_name), 'Mall ' || CAST((SELECT mall_id FROM m) AS VARCHAR)) AS mall_label
  FROM c_dim_malls WHERE id = (SELECT mall_id FROM m)
),
parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, mall_id, people_in
  FROM c_fact_malls
)
SELECT d AS date, people_in, (SELECT mall_label FROM label) AS mall_label
FROM parsed WHERE mall_id = (SELECT mall_id FROM m) AND d IS NOT NULL
