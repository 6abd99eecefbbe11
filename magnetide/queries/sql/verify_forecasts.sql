SELECT series_id, horizon_hours,
    count(*) FILTER (NOT storm AND NOT alert) AS tn, count(*) FILTER (NOT storm AND alert) AS fp,
    count(*) FILTER (storm AND NOT alert) AS fn, count(*) FILTER (storm AND alert) AS tp,
    avg((p - storm::INT) ** 2) AS brier
FROM (
    SELECT f.series_id, horizon_hours, p, p >= 0.3e0 AS alert, kp >= 4 AS storm
    FROM (
        SELECT *, unnest([1, 3, 6]) AS horizon_hours, unnest([kp_probability_1h, kp_probability_3h, kp_probability_6h]) AS p
        FROM {forecast_risk_levels}
    ) AS f
    JOIN {decode_feed} AS r ON r.series_id = f.series_id AND r.datetime = f.datetime + to_hours(horizon_hours)
    WHERE kp IS NOT NULL
)
GROUP BY series_id, horizon_hours
