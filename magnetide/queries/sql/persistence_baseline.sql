SELECT horizon_hours,
    count(*) FILTER (NOT storm AND NOT alert) AS tn, count(*) FILTER (NOT storm AND alert) AS fp,
    count(*) FILTER (storm AND NOT alert) AS fn, count(*) FILTER (storm AND alert) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
    SELECT horizon_hours, kp >= 4 AS alert,
        CASE horizon_hours WHEN 1 THEN target_1h WHEN 3 THEN target_3h ELSE target_6h END = 1 AS storm
    FROM (VALUES (1), (3), (6)) AS horizons(horizon_hours) LEFT JOIN {split_master} ON split = 'test'
)
GROUP BY horizon_hours
