-- Undirected co-visit edges.
WITH edges AS (
  SELECT least(store_code_1, store_code_2) AS src, greatest(store_code_1, store_code_2) AS dst,
         max(total_cross_visits) AS weight
  FROM c_cross_visits
  WHERE store_code_1 IS NOT NULL AND store_code_2 IS NOT NULL AND total_cross_visits IS NOT NULL
    AND store_code_1 <> store_code_2
  GROUP BY 1, 2
),
inc AS (SELECT src AS store_code, dst AS partner, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges)
SELECT src, dst, weight FROM edges
