SELECT series_id, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
FROM {archive_readings}
GROUP BY series_id
