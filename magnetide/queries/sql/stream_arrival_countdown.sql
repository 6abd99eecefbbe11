SELECT series_id, moment AS datetime,
    min((epoch_us(arrival_estimate) - epoch_us(moment)) / 3.6e9) AS time_until_estimated_arrival
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('hour', greatest(datetime, arrival_estimate - INTERVAL 1000 HOUR)),
        arrival_estimate, INTERVAL 1 HOUR)) AS moment
    FROM {cme_arrivals}
) AS flights
WHERE flights.datetime <= moment AND moment < arrival_estimate
GROUP BY series_id, moment
HAVING time_until_estimated_arrival < 999
