SELECT device_id,
       count(*) AS sample_count,
       covar_pop(value, temperature) / var_pop(temperature) AS slope,
       avg(value) - slope * avg(temperature) AS intercept,
       CASE WHEN min(value) < max(value) THEN pow(corr(value, temperature), 2) END AS r_squared
FROM flat_readings
WHERE device_id IS NOT NULL AND value BETWEEN 0 AND 1000 AND isfinite(temperature)
GROUP BY device_id
HAVING count(*) >= 30 AND min(temperature) < max(temperature)
