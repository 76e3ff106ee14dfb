-- uses: hourly_aggregates, dq_anomalies
SELECT site_id, hour_utc::DATE AS day_utc, currency,
       count(*) AS device_hours,
       count(*) FILTER (flagged) AS flagged_hours,
       sum(cost) AS amount,
       coalesce(sum(cost) FILTER (flagged), 0) AS flagged_amount
FROM (
    SELECT *, coalesce(delivered_units, 0) * unit_price AS cost,
           EXISTS (
               SELECT 1 FROM dq_anomalies AS a
               WHERE a.device_id = h.device_id AND date_trunc('hour', a.ts) = h.hour_utc
           ) AS flagged
    FROM hourly_aggregates AS h
    JOIN rate_card USING (device_type)
    WHERE site_id IS NOT NULL AND currency IS NOT NULL AND NOT isnan(unit_price)
)
GROUP BY ALL
