SELECT s.series_id, onset, count(line_id) OVER (PARTITION BY s.series_id, onset) AS candidate_count,
    line_id AS cme_line_id, cme_speed, (epoch_us(onset) - epoch_us(arrival_estimate)) / 3.6e9 AS error_hours
FROM {storm_episodes} AS s
LEFT JOIN {cme_arrivals} AS c
    ON c.series_id = s.series_id AND c.datetime < onset
    AND arrival_estimate BETWEEN onset - INTERVAL 24 HOUR AND onset + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY s.series_id, onset ORDER BY abs(error_hours), line_id) = 1
