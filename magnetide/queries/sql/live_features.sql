-- The features that the live forecast scores for each series' newest feed hour.
WITH newest AS (
    SELECT * FROM {last_known_values} QUALIFY datetime = max(datetime) OVER (PARTITION BY series_id)
), events AS (
    SELECT e.*, date_diff('hour', e.datetime, newest.datetime) AS age
    FROM (SELECT * FROM {stream_cme_hourly} FULL JOIN {flares_by_hour} USING (series_id, datetime)) AS e
    JOIN newest USING (series_id)
    WHERE age BETWEEN 0 AND 23
), windows AS (
    SELECT series_id, sum(cme_count)::BIGINT AS cme_count_24h, max(cme_speed) AS max_cme_speed_24h,
        sum(flare_energy) FILTER (age < 6) AS flare_energy_sum_6h,
        sum(flare_energy) FILTER (age < 12) AS flare_energy_sum_12h,
        (sum(flare_count) FILTER (age < 12))::BIGINT AS flare_count_12h
    FROM events
    GROUP BY series_id
)
SELECT series_id, datetime AS as_of, year(datetime)::INT AS year, dayofyear(datetime)::INT AS doy,
    hour(datetime)::INT AS hour,
    coalesce(COLUMNS(* EXCLUDE (series_id, datetime, kp, hours_since_reading, age, time_until_estimated_arrival)), 0),
    coalesce(time_until_estimated_arrival, 999) AS time_until_estimated_arrival
FROM (
    SELECT *
    FROM newest
    LEFT JOIN events USING (series_id, datetime)
    LEFT JOIN windows USING (series_id)
    LEFT JOIN {stream_arrival_countdown} USING (series_id, datetime)
)
