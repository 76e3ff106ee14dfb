WITH sited AS (SELECT * FROM flat_readings WHERE site_id IS NOT NULL AND ts IS NOT NULL),
donors AS (
    SELECT * FROM sited
    WHERE isfinite(temperature)
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY site_id, ts)
)
SELECT r.reading_id, r.site_id, r.ts,
       CASE WHEN d.ts >= r.ts - INTERVAL 1800 SECOND THEN d.reading_id END AS donor_reading_id,
       CASE WHEN d.ts >= r.ts - INTERVAL 1800 SECOND THEN d.temperature END AS temperature
FROM (SELECT * FROM sited WHERE NOT coalesce(isfinite(temperature), false)) AS r
ASOF LEFT JOIN donors AS d ON d.site_id = r.site_id AND r.ts >= d.ts
