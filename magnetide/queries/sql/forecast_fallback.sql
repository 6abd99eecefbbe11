SELECT series_id, as_of,
    coalesce(kp_probability_1h, 0.25) AS kp_probability_1h,
    coalesce(kp_probability_3h, 0.40) AS kp_probability_3h,
    coalesce(kp_probability_6h, 0.55) AS kp_probability_6h,
    if(as_of IS NULL, 'mocked', 'live') AS status
FROM monitors LEFT JOIN {newest_forecasts} USING (series_id)
