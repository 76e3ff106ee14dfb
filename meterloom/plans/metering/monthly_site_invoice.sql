-- uses: hourly_billing
SELECT *, sum(amount) OVER (PARTITION BY site_id, month_start, currency) AS invoice_total
FROM (
    SELECT site_id, date_trunc('month', hour_utc)::DATE AS month_start, device_type, currency,
           count(*) AS billed_hours, sum(total_delivered_units) AS units, sum(amount) AS amount
    FROM hourly_billing
    GROUP BY ALL
)
