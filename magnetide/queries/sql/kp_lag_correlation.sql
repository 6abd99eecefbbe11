WITH lags(lag_hours) AS (
    VALUES (0), (1), (3), (6)
), measures AS (
    SELECT unnest(['b_mag', 'bx_gse', 'by_gse', 'bz_gse', 'proton_temp', 'proton_density', 'flow_speed',
        'flow_pressure', 'plasma_beta', 'alfven_mach', 'e_field']) AS measure
), pairs AS (
    SELECT measure, lag_hours, x, kp
    FROM (SELECT series_id, measure, x, lag_hours, datetime + to_hours(lag_hours) AS datetime FROM {clean_values}, lags)
    JOIN {clean_series} USING (series_id, datetime)
    WHERE kp IS NOT NULL
)
SELECT measure, lag_hours, count(x) AS pair_count,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT kp) > 1 THEN corr(x, kp) END AS correlation
FROM (SELECT * FROM measures, lags) LEFT JOIN pairs USING (measure, lag_hours)
GROUP BY ALL
