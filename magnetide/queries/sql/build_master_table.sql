WITH hourly AS (
    SELECT series_id, datetime, coalesce(COLUMNS(* EXCLUDE (series_id, datetime)), 0)
    FROM (
        SELECT *
        FROM {clean_series}
        LEFT JOIN {cme_hourly} USING (series_id, datetime)
        LEFT JOIN {flare_hourly} USING (series_id, datetime)
    )
)
SELECT hourly.*,
    (sum(cme_count) OVER (by_time ROWS 23 PRECEDING))::BIGINT AS cme_count_24h,
    max(cme_speed) OVER (by_time ROWS 23 PRECEDING) AS max_cme_speed_24h,
    sum(flare_energy) OVER (by_time ROWS 5 PRECEDING) AS flare_energy_sum_6h,
    sum(flare_energy) OVER (by_time ROWS 11 PRECEDING) AS flare_energy_sum_12h,
    (sum(flare_count) OVER (by_time ROWS 11 PRECEDING))::BIGINT AS flare_count_12h,
    (lead(kp, 1, 0) OVER by_time >= 4)::INT AS target_1h,
    (lead(kp, 3, 0) OVER by_time >= 4)::INT AS target_3h,
    (lead(kp, 6, 0) OVER by_time >= 4)::INT AS target_6h,
    coalesce(time_until_estimated_arrival, 999) AS time_until_estimated_arrival
FROM hourly LEFT JOIN {stream_arrival_countdown} USING (series_id, datetime)
WINDOW by_time AS (PARTITION BY series_id ORDER BY datetime)
