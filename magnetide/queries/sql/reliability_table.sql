SELECT run_name, len(list_filter(range(1, 10), lambda step: prob >= step / 10))::INT AS bin, count(*) AS row_count,
    avg(prob) AS mean_prob, avg(storm::INT) AS storm_rate, avg((prob - storm::INT) ** 2) AS brier
FROM {counted_scores}
GROUP BY ALL
