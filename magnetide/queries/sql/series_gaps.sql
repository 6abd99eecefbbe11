SELECT series_id, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS missing_hours
FROM (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY datetime)) AS run
    FROM {archive_hours} ANTI JOIN {ingest_wind_archive} USING (series_id, datetime)
)
GROUP BY series_id, run
