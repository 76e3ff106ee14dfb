-- uses: hourly_aggregates
SELECT site_id, hour_utc, device_type,
       coalesce(sum(delivered_units), 0) AS total_delivered_units,
       total_delivered_units * unit_price AS amount,
       currency
FROM hourly_aggregates
JOIN rate_card USING (device_type)
WHERE site_id IS NOT NULL AND currency IS NOT NULL AND NOT isnan(unit_price)
GROUP BY site_id, hour_utc, device_type, unit_price, currency
