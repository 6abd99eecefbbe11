SELECT DISTINCT series_id, date_trunc('hour', make_timestamp(epoch_us(base_time))) AS datetime, forecast_id, prob,
    make_timestamp(epoch_us(issued_at)) AS issued_at
FROM forecast_log
WHERE base_time IS NOT NULL AND prob BETWEEN 0 AND 1
