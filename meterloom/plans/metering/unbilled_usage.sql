-- uses: hourly_aggregates
SELECT device_id, hour_utc, site_id, h.device_type,
       CASE
           WHEN site_id IS NULL THEN 'no_site'
           WHEN c.device_type IS NULL THEN 'unknown_type'
           WHEN currency IS NULL OR unit_price IS NULL OR isnan(unit_price) THEN 'no_price'
           WHEN delivered_units IS NULL THEN 'no_rate'
       END AS reason,
       samples_count, delivered_units
FROM hourly_aggregates AS h
LEFT JOIN rate_card AS c ON c.device_type = h.device_type
WHERE reason IS NOT NULL
