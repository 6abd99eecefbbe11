-- Probabilities are rounded as they are written in decimal, halves going up.
SELECT series_id, datetime, forecast_id, prob,
    round(greatest(0, prob - 0.05e0)::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE AS kp_probability_1h,
    round(prob::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE AS kp_probability_3h,
    round(least(1, prob + 0.1e0)::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE AS kp_probability_6h,
    CASE WHEN prob < 0.3e0 THEN 'Low' WHEN prob < 0.6e0 THEN 'Moderate' ELSE 'High' END AS risk_level
FROM {usable_forecasts}
QUALIFY row_number() OVER (PARTITION BY series_id, datetime ORDER BY issued_at DESC, forecast_id DESC) = 1
