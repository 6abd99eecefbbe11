SELECT series_id, min(datetime) AS onset, max(datetime) AS last_hour, count(*) AS storm_hours, max(kp) AS peak_kp
FROM (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY datetime)) AS run
    FROM {decode_feed}
    WHERE kp >= 4
)
GROUP BY series_id, run
