-- Entry-weighted store dwell time.
SELECT mall_id, store_code,
       CAST(coalesce(sum(people_in) FILTER (WHERE store_average_dwell_time IS NOT NULL AND people_in > 0), 0) AS BIGINT) AS visitors,
       sum(store_average_dwell_time * people_in) FILTER (WHERE store_average_dwell_time IS NOT NULL AND people_in > 0)
         / nullif(sum(people_in) FILTER (WHERE store_average_dwell_time IS NOT NULL AND people_in > 0), 0) AS weighted_dwell_time
FROM c_fact_stores WHERE mall_id IS NOT NULL AND store_code IS NOT NULL GROUP BY mall_id, store_code
