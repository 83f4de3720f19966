-- Cleaned cross_visits: missing tokens and NaN as NULL, each distinct row once.
SELECT * FROM c_cross_visits
