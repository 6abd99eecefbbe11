SELECT series_id, datetime, cme_speed, coalesce(cme_halo, 0) AS cme_halo, coalesce(cme_count, 0) AS cme_count
FROM (
    SELECT series_id, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
    FROM {stream_cme_hourly}
    GROUP BY series_id
) LEFT JOIN {stream_cme_hourly} USING (series_id, datetime)
