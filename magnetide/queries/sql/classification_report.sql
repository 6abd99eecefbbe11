WITH classes AS (
    SELECT run_name, class::INT::VARCHAR AS entry,
        count(*) FILTER (storm = class AND (prob >= 0.3e0) = class) AS correct,
        count(*) FILTER (storm = class) AS support,
        coalesce(correct / nullif(count(*) FILTER ((prob >= 0.3e0) = class), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM {counted_scores}, (VALUES (false), (true)) AS both_classes(class)
    GROUP BY run_name, class
)
SELECT run_name, entry, p AS precision, r AS recall, f1, support FROM classes
UNION ALL
SELECT run_name, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY run_name
