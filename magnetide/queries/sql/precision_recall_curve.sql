SELECT DISTINCT run_name, prob AS threshold,
    count(*) FILTER (storm) OVER from_the_top AS tp,
    count(*) FILTER (NOT storm) OVER from_the_top AS fp,
    tp / (tp + fp) AS precision,
    coalesce(tp / nullif(count(*) FILTER (storm) OVER (PARTITION BY run_name), 0), 0) AS recall
FROM {counted_scores}
WINDOW from_the_top AS (PARTITION BY run_name ORDER BY prob DESC)
