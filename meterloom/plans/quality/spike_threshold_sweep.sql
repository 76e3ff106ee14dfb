-- The tiny margin keeps float noise from turning an exact tie with the threshold into a hit.
WITH baselined AS (
    SELECT device_id, history_rows,
           NOT isnan(value)
               AND count(finite_value) OVER history = history_rows
               AND min(finite_value) OVER history < max(finite_value) OVER history AS is_judged,
           abs(value - avg(finite_value) OVER history) AS distance,
           stddev_pop(finite_value) OVER history AS sigma
    FROM (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS finite_value, unnest([15, 30, 60]) AS history_rows
        FROM flat_readings
        WHERE device_id IS NOT NULL
    )
    WINDOW history AS (
        PARTITION BY device_id, history_rows ORDER BY ts NULLS LAST, batch_id NULLS LAST, reading_id
        ROWS BETWEEN history_rows PRECEDING AND 1 PRECEDING
    )
)
SELECT history_rows, threshold,
       count(*) FILTER (is_judged) AS judged,
       count(*) FILTER (is_judged AND distance > (threshold + 1e-8) * sigma) AS hits,
       count(DISTINCT device_id) FILTER (is_judged AND distance > (threshold + 1e-8) * sigma) AS devices_hit
FROM (SELECT history_rows, unnest([3, 4, 5, 6]) AS threshold FROM (SELECT unnest([15, 30, 60]) AS history_rows))
LEFT JOIN baselined USING (history_rows)
GROUP BY ALL
