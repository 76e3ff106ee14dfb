-- The tiny margin keeps float noise from turning an exact tie with the threshold into a hit.
-- uses: trailing_baseline
SELECT reading_id, r.device_id, site_id, ts, batch_id, value, (value - mu) / sigma AS z_score
FROM flat_readings AS r
JOIN trailing_baseline USING (reading_id)
WHERE NOT isnan(value) AND sigma > 0 AND abs(value - mu) > (5 + 1e-8) * sigma
