WITH site_hours AS (
    SELECT site_id, datetime, prob, mitigation_mode = 'auto' AND prob > 0.39e0 AS mitigating
    FROM grid_sites LEFT JOIN {forecast_risk_levels} USING (series_id)
)
SELECT h.site_id, count(h.prob) AS forecast_hours,
    count(*) FILTER (h.prob >= 0.4e0 AND h.prob < 0.7e0) AS moderate_hours,
    count(*) FILTER (h.prob >= 0.7e0) AS severe_hours,
    count(*) FILTER (h.mitigating) AS mitigation_hours,
    count(*) FILTER (h.mitigating AND previous.mitigating IS NOT TRUE) AS activations
FROM site_hours AS h
LEFT JOIN site_hours AS previous ON previous.site_id = h.site_id AND previous.datetime = h.datetime - INTERVAL 1 HOUR
GROUP BY h.site_id
