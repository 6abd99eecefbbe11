SELECT part AS split, count(datetime) AS row_count, count(DISTINCT series_id) AS series_count, 25 AS feature_count,
    count(*) FILTER (target_3h = 1) AS storm_count,
    round(10000 * storm_count / nullif(row_count, 0)) / 10000 AS storm_rate,
    min(datetime) AS first_time, max(datetime) AS last_time
FROM (VALUES ('all'), ('train'), ('test')) AS parts(part) LEFT JOIN {split_master} AS m ON part IN (m.split, 'all')
GROUP BY part
