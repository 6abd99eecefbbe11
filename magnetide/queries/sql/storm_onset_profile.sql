SELECT date_diff('hour', onset, datetime)::INT AS offset_hours, measure,
    count(*) AS value_count, avg(x) AS mean_value, stddev_pop(x) AS sd_value
FROM (
    SELECT series_id, onset,
        unnest(generate_series(onset - INTERVAL 24 HOUR, onset + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS datetime
    FROM {storm_episodes}
) JOIN {clean_values} USING (series_id, datetime)
GROUP BY ALL
