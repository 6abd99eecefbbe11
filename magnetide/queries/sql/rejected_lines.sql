SELECT *
FROM (
    SELECT 'wind' AS source, line_id, series_id,
        CASE WHEN len(fields) < 3 THEN 'too_short' WHEN datetime IS NULL THEN 'bad_time'
            ELSE 'out_of_range' END AS reason,
        line
    FROM {timed_wind_lines} ANTI JOIN {ingest_wind_archive} USING (line_id)
    UNION ALL
    SELECT 'cme', line_id, series_id,
        CASE WHEN len(tokens) < 6 THEN 'too_short' WHEN datetime IS NULL THEN 'bad_time'
            WHEN cme_speed IS NULL THEN 'bad_speed' ELSE 'out_of_range' END,
        line
    FROM {timed_cme_lines} ANTI JOIN {ingest_cme_catalog} USING (line_id)
)
WHERE NOT regexp_matches(line, '^[[:space:]]*(#|$)')
