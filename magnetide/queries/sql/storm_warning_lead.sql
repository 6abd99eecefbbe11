SELECT s.series_id, onset, count(forecast_id) AS warning_count, min(issued_at) AS first_warning_at,
    (epoch_us(onset) - epoch_us(first_warning_at)) / 3.6e9 AS lead_hours
FROM {stream_storm_episodes} AS s
LEFT JOIN {usable_forecasts} AS f
    ON f.series_id = s.series_id AND prob >= 0.3e0 AND issued_at < onset
    AND f.datetime BETWEEN onset - INTERVAL 6 HOUR AND onset - INTERVAL 1 HOUR
GROUP BY s.series_id, onset
