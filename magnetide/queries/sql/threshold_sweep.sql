SELECT run_name, threshold,
    count(*) FILTER (NOT storm AND NOT alert) AS tn, count(*) FILTER (NOT storm AND alert) AS fp,
    count(*) FILTER (storm AND NOT alert) AS fn, count(*) FILTER (storm AND alert) AS tp,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
    SELECT *, prob >= threshold AS alert
    FROM {counted_scores}, (VALUES (0.2e0), (0.25e0), (0.3e0), (0.35e0), (0.4e0)) AS thresholds(threshold)
)
GROUP BY run_name, threshold
