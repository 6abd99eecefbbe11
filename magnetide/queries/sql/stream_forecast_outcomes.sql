SELECT forecast_id, f.series_id, f.datetime + INTERVAL 3 HOUR AS valid_time, prob, kp,
    CASE WHEN kp IS NULL THEN 'pending'
        WHEN kp >= 4 THEN if(prob >= 0.3e0, 'hit', 'miss')
        ELSE if(prob >= 0.3e0, 'false_alarm', 'calm') END AS outcome
FROM {usable_forecasts} AS f
LEFT JOIN {decode_feed} AS r ON r.series_id = f.series_id AND r.datetime = f.datetime + INTERVAL 3 HOUR
