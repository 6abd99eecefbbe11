SELECT * RENAME (datetime AS as_of)
FROM {forecast_risk_levels}
QUALIFY datetime = max(datetime) OVER (PARTITION BY series_id)
