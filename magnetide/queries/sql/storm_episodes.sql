SELECT series_id, min(datetime) AS onset, max(datetime) AS last_hour, count(*) AS storm_hours, max(kp) AS peak_kp,
    first(datetime ORDER BY kp DESC, datetime) AS peak_time, min(bz_gse) AS min_bz_gse, max(flow_speed) AS max_flow_speed
FROM (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY datetime)) AS run
    FROM {clean_series}
    WHERE kp >= 4
)
GROUP BY series_id, run
