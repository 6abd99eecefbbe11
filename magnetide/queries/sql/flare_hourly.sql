SELECT series_id, datetime, coalesce(flare_energy, 0) AS flare_energy, coalesce(flare_count, 0) AS flare_count
FROM (
    SELECT series_id, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
    FROM {flares_by_hour}
    GROUP BY series_id
) LEFT JOIN {flares_by_hour} USING (series_id, datetime)
