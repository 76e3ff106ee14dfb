-- uses: kept_batches, unnested_readings
SELECT r.site_id,
       count(*) AS batches_total,
       count(b.copies) AS batches_unique,
       batches_total - batches_unique AS batches_duplicate_discarded,
       count(*) FILTER (len(b.readings) = 0) AS empty_batches,
       coalesce(sum(len(b.readings)), 0)::BIGINT AS readings_total,
       coalesce(sum(dropped), 0)::BIGINT AS pre_commissioning_dropped,
       readings_total - pre_commissioning_dropped AS readings_kept
FROM raw_batches AS r
LEFT JOIN kept_batches AS b USING (source_file, line_number)
LEFT JOIN (
    SELECT source_file, line_number, count(*) AS dropped FROM unnested_readings WHERE premature GROUP BY ALL
) USING (source_file, line_number)
GROUP BY r.site_id
