-- Dwell time weighted by sampled visits per mall.
SELECT mall_id,
       CAST(coalesce(sum(dwell_time_sample) FILTER (WHERE average_dwell_time IS NOT NULL AND dwell_time_sample > 0), 0) AS BIGINT) AS samples,
       sum(average_dwell_time * dwell_time_sample) FILTER (WHERE average_dwell_time IS NOT NULL AND dwell_time_sample > 0)
         / nullif(sum(dwell_time_sample) FILTER (WHERE average_dwell_time IS NOT NULL AND dwell_time_sample > 0), 0) AS weighted_dwell_time
FROM c_fact_malls WHERE mall_id IS NOT NULL GROUP BY mall_id
