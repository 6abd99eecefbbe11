WITH hours AS (
    SELECT series_id, date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS datetime,
        count(DISTINCT reading_id) AS readings, min(epoch_us(received_at)) AS first_received
    FROM wind_feed
    GROUP BY ALL
)
SELECT series_id, count(*) AS delivered_hours, count(*) FILTER (readings > 1) AS corrected_hours,
    count(*) FILTER (delay > 3) AS late_hours, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT *, (first_received - epoch_us(datetime)) / 3.6e9 AS delay FROM hours)
WHERE datetime BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2025-12-31'
GROUP BY series_id
