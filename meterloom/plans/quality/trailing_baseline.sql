SELECT reading_id, device_id,
       count(finite_value) OVER history AS history_values,
       CASE WHEN count(finite_value) OVER history = 30 THEN avg(finite_value) OVER history END AS mu,
       CASE
           WHEN count(finite_value) OVER history < 30 THEN NULL
           WHEN min(finite_value) OVER history = max(finite_value) OVER history THEN 0
           ELSE stddev_pop(finite_value) OVER history
       END AS sigma
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite_value FROM flat_readings)
WHERE device_id IS NOT NULL
WINDOW history AS (
    PARTITION BY device_id ORDER BY ts NULLS LAST, batch_id NULLS LAST, reading_id
    ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
