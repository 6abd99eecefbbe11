-- The Mann-Whitney statistic, from the positives' mid-ranks.
SELECT run_name, count(*) FILTER (storm) AS positives, count(*) FILTER (NOT storm) AS negatives,
    (sum(mid_rank) FILTER (storm) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY run_name ORDER BY prob) + (count(*) OVER (PARTITION BY run_name, prob) - 1) / 2
            AS mid_rank
    FROM {counted_scores}
)
GROUP BY run_name
