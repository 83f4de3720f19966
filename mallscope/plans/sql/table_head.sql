-- First five cleaned mall rows, ordered by every column ascending with NULLs first.
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, country NULLS FIRST, mall_name NULLS FIRST,
                               opening_hour NULLS FIRST, closing_hour NULLS FIRST) AS INTEGER) AS position,
       id, country, mall_name, opening_hour, closing_hour
FROM c_dim_malls
ORDER BY position
LIMIT 5
