WITH rates AS (
    SELECT run_name, avg(storm::INT) AS storms, avg(alert::INT) AS alerts, avg((alert = storm)::INT) AS accuracy,
        avg(alert::INT) FILTER (storm) AS hit_rate, avg(alert::INT) FILTER (NOT storm) AS false_alarm_rate,
        avg(pow(prob - storm::INT, 2)) AS brier, storms * alerts + (1 - storms) * (1 - alerts) AS by_chance
    FROM (SELECT *, prob >= 0.3e0 AS alert FROM {counted_scores})
    GROUP BY run_name
)
SELECT run_name, hit_rate - false_alarm_rate AS true_skill,
    (accuracy - by_chance) / nullif(1 - by_chance, 0) AS heidke_skill,
    1 - brier / nullif(storms * (1 - storms), 0) AS brier_skill
FROM rates
