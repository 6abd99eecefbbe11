SELECT h.series_id, h.datetime,
    least(min((epoch_us(arrival_estimate) - epoch_us(h.datetime)) / 3.6e9), 999) AS time_until_estimated_arrival
FROM {archive_hours} AS h
LEFT JOIN {cme_arrivals} AS c ON c.series_id = h.series_id AND c.datetime <= h.datetime AND arrival_estimate > h.datetime
GROUP BY ALL
