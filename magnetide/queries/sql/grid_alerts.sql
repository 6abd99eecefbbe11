SELECT site_id, series_id, as_of, prob,
    CASE WHEN prob < 0.4e0 THEN 'Low' WHEN prob < 0.7e0 THEN 'Moderate' WHEN prob <= 1 THEN 'Severe' END AS gic_level,
    coalesce(mitigation_mode = 'auto' AND prob > 0.39e0, false) AS mitigation_on
FROM grid_sites LEFT JOIN {newest_forecasts} USING (series_id)
