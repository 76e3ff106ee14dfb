-- uses: site_day_figures, corrected_site_day_figures
SELECT site_id, day_utc,
       coalesce(sum(readings) FILTER (NOT corrected), 0)::BIGINT AS readings_before,
       coalesce(sum(readings) FILTER (corrected), 0)::BIGINT AS readings_after,
       coalesce(sum(anomalies) FILTER (NOT corrected), 0)::BIGINT AS anomalies_before,
       coalesce(sum(anomalies) FILTER (corrected), 0)::BIGINT AS anomalies_after,
       coalesce(sum(units) FILTER (NOT corrected), 0) AS units_before,
       coalesce(sum(units) FILTER (corrected), 0) AS units_after,
       coalesce(sum(amount) FILTER (NOT corrected), 0) AS amount_before,
       coalesce(sum(amount) FILTER (corrected), 0) AS amount_after
FROM (SELECT *, false AS corrected FROM site_day_figures UNION ALL SELECT *, true FROM corrected_site_day_figures)
GROUP BY site_id, day_utc
