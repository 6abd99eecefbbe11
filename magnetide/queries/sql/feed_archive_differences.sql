SELECT series_id, measure, count(*) AS pair_count, count(*) FILTER (abs(x - y) > 1e-9) AS differing_count,
    avg(abs(x - y)) AS mean_abs_difference, max(abs(x - y)) AS max_abs_difference
FROM {archive_values}
JOIN (UNPIVOT {decode_feed} ON COLUMNS(* EXCLUDE (series_id, datetime, reading_id)) INTO NAME measure VALUE y)
    USING (series_id, datetime, measure)
GROUP BY series_id, measure
