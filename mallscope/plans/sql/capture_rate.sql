-- Capture rate per store as a ratio of sums over rows with both counts.
SELECT mall_id, store_code,
       CAST(coalesce(sum(people_in) FILTER (WHERE people_in IS NOT NULL AND people_window_flow IS NOT NULL), 0) AS BIGINT) AS people_in,
       CAST(coalesce(sum(people_window_flow) FILTER (WHERE people_in IS NOT NULL AND people_window_flow IS NOT NULL), 0) AS BIGINT) AS window_flow,
       sum(people_in) FILTER (WHERE people_in IS NOT NULL AND people_window_flow IS NOT NULL)
         / nullif(sum(people_window_flow) FILTER (WHERE people_in IS NOT NULL AND people_window_flow IS NOT NULL), 0) AS capture_rate
FROM c_fact_stores WHERE mall_id IS NOT NULL AND store_code IS NOT NULL GROUP BY mall_id, store_code
