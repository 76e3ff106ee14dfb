SELECT device_type, measure,
       count(*) AS row_count,
       count(*) FILTER (number IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(number)) AS non_finite_count,
       count(DISTINCT number) FILTER (isfinite(number)) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value,
       stddev_pop(number) FILTER (isfinite(number)) AS std_value
FROM (
    SELECT device_type,
           unnest(['value', 'rate', 'temperature']) AS measure,
           unnest([value, rate, temperature]) AS number
    FROM flat_readings
)
GROUP BY ALL
