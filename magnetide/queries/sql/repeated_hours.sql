SELECT series_id, datetime, count(*) AS line_count, max(line_id) AS kept_line_id
FROM {ingest_wind_archive}
GROUP BY series_id, datetime
HAVING count(*) > 1
