WITH RECURSIVE cells AS (
    SELECT DISTINCT device_id, site_id, floor(epoch(ts) / 600) AS period
    FROM flat_readings
    WHERE state = 'FAULT' AND device_id IS NOT NULL AND site_id IS NOT NULL AND ts IS NOT NULL
),
links AS (
    SELECT a.device_id, b.device_id AS other
    FROM cells AS a
    JOIN cells AS b USING (site_id, period)
    GROUP BY a.device_id, b.device_id
    HAVING count(*) >= 2
),
reachable AS (
    SELECT DISTINCT device_id, device_id AS other FROM cells
    UNION
    SELECT r.device_id, l.other FROM reachable AS r JOIN links AS l ON l.device_id = r.other
)
SELECT device_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
