-- uses: placed_feed
SELECT device_id,
       count(*) FILTER (is_fault AND previous_state IS DISTINCT FROM 'FAULT') AS fault_count,
       coalesce(sum(lasts) FILTER (is_fault AND lasts <= 3600e6), 0) / 1e6 AS fault_seconds,
       coalesce(sum(lasts) FILTER (NOT is_fault AND lasts <= 3600e6), 0) / 1e6 AS up_seconds,
       up_seconds / nullif(fault_count, 0) AS mtbf_seconds,
       fault_seconds / nullif(fault_count, 0) AS mttr_seconds
FROM (
    SELECT device_id, state IS NOT DISTINCT FROM 'FAULT' AS is_fault, lag(state) OVER device AS previous_state,
           epoch_us(lead(ts) OVER device) - epoch_us(ts) AS lasts
    FROM placed_feed
    WINDOW device AS (PARTITION BY device_id ORDER BY place)
)
GROUP BY device_id
