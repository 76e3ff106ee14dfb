-- The squared Mahalanobis distance, as the sum of three successive regression residuals.
-- uses: placed_feed
WITH complete AS (
    SELECT *, ts < TIMESTAMPTZ '2025-10-01 00:00:00+00' AS earlier
    FROM placed_feed
    WHERE value BETWEEN 0 AND 1000 AND isfinite(rate) AND isfinite(temperature)
),
models AS (
    SELECT device_id,
           avg(value) AS ma, avg(rate) AS mb, avg(temperature) AS mc,
           stddev_pop(value) AS sa, stddev_pop(rate) AS sb, stddev_pop(temperature) AS sc,
           corr(value, rate) AS ab, corr(value, temperature) AS ac, corr(rate, temperature) AS bc
    FROM complete
    WHERE earlier
    GROUP BY device_id
    HAVING count(*) >= 100 AND min(value) < max(value) AND min(rate) < max(rate) AND min(temperature) < max(temperature)
),
residuals AS (
    SELECT reading_id, device_id, ts,
           1 - ab * ab AS var_b,
           (bc - ab * ac) / var_b AS slope,
           1 - ac * ac - slope * slope * var_b AS var_c,
           (value - ma) / sa AS a,
           (rate - mb) / sb - ab * a AS b,
           (temperature - mc) / sc - ac * a - slope * b AS c
    FROM complete
    JOIN models USING (device_id)
    WHERE NOT earlier
)
SELECT reading_id, device_id, ts, a * a + b * b / var_b + c * c / var_c AS score
FROM residuals
WHERE var_b > 0 AND var_b * var_c >= 1e-6 AND score > 25
