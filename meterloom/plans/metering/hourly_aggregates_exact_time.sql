-- uses: hourly_aggregates, paired_readings
SELECT h.* REPLACE (
           CASE WHEN h.delivered_units IS NOT NULL THEN coalesce(e.units, 0) END AS delivered_units,
           round_even(coalesce(e.active_micros, 0) / 1e6, 0)::BIGINT AS active_seconds
       )
FROM hourly_aggregates AS h
JOIN (
    SELECT device_id, hour_utc,
           sum(micros / 1e6 * (rate + next_rate) / 2) AS units,
           sum(micros) FILTER (state = 'ACTIVE') AS active_micros
    FROM (SELECT *, epoch_us(next_ts) - epoch_us(ts) AS micros FROM paired_readings)
    GROUP BY ALL
) AS e USING (device_id, hour_utc)
