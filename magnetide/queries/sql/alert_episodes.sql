WITH episodes AS (
    SELECT series_id, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS alert_hours,
        max(prob) AS peak_prob
    FROM (
        SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY datetime)) AS run
        FROM {forecast_risk_levels}
        WHERE prob >= 0.3e0
    )
    GROUP BY series_id, run
)
SELECT e.*, max(kp) AS peak_kp,
    CASE WHEN max(kp) >= 4 THEN 'hit' WHEN max(kp) < 4 THEN 'false_alarm' ELSE 'unknown' END AS outcome
FROM episodes AS e
LEFT JOIN {decode_feed} AS r
    ON r.series_id = e.series_id AND r.datetime BETWEEN first_hour + INTERVAL 3 HOUR AND last_hour + INTERVAL 3 HOUR
GROUP BY ALL
