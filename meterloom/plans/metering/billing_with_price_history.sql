-- uses: hourly_aggregates
SELECT site_id, hour_utc, device_type, total_delivered_units, revision_id, unit_price,
       total_delivered_units * unit_price AS amount, currency
FROM (
    SELECT site_id, hour_utc, device_type, coalesce(sum(delivered_units), 0) AS total_delivered_units
    FROM hourly_aggregates
    WHERE site_id IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT device_type, unit_price, currency, revision_id, valid_from FROM rate_changes
    UNION ALL
    SELECT device_type, unit_price, currency, NULL, '-infinity'::TIMESTAMPTZ FROM rate_card
) USING (device_type)
WHERE currency IS NOT NULL AND NOT isnan(unit_price) AND valid_from <= hour_utc
QUALIFY row_number() OVER (PARTITION BY site_id, hour_utc, device_type ORDER BY valid_from DESC, revision_id DESC) = 1
