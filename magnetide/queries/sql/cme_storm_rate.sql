SELECT cme_halo, least(floor(cme_speed / 250) * 250, 2000)::INT AS speed_band, count(*) AS cme_count,
    count(*) FILTER (peak >= 4) AS storm_count, storm_count / cme_count AS storm_rate, avg(peak) AS mean_peak_kp
FROM (
    SELECT line_id, max(kp) AS peak
    FROM {cme_arrivals} AS c JOIN {clean_series} AS s
        ON s.series_id = c.series_id AND s.datetime >= date_trunc('hour', arrival_estimate)
        AND s.datetime < date_trunc('hour', arrival_estimate) + INTERVAL 24 HOUR
    WHERE kp IS NOT NULL
    GROUP BY line_id
) JOIN {ingest_cme_catalog} USING (line_id)
GROUP BY cme_halo, speed_band
