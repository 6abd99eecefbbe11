SELECT source, series_id, count(*) AS row_count, min(datetime) AS first_time, max(datetime) AS last_time
FROM (
    SELECT 'wind' AS source, series_id, datetime FROM {ingest_wind_archive}
    UNION ALL SELECT 'cme', series_id, datetime FROM {ingest_cme_catalog}
    UNION ALL SELECT 'flares', series_id, datetime FROM {ingest_flare_files}
)
GROUP BY ALL
