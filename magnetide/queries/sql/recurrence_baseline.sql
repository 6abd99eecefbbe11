SELECT horizon_hours,
    count(*) FILTER (NOT storm AND NOT alert) AS tn, count(*) FILTER (NOT storm AND alert) AS fp,
    count(*) FILTER (storm AND NOT alert) AS fn, count(*) FILTER (storm AND alert) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
    SELECT horizon_hours, earlier.kp >= 4 AS alert, later.kp >= 4 AS storm
    FROM (VALUES (624), (648), (672)) AS horizons(horizon_hours)
    LEFT JOIN {archive_readings} AS earlier ON true
    LEFT JOIN {archive_readings} AS later
        ON later.series_id = earlier.series_id AND later.datetime = earlier.datetime + to_hours(horizon_hours)
)
GROUP BY horizon_hours
