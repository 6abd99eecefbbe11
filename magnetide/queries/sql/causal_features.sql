WITH cmes AS (
    SELECT h.series_id, h.datetime, count(c.datetime) AS cme_count_24h, coalesce(max(cme_speed), 0) AS max_cme_speed_24h
    FROM {archive_hours} AS h LEFT JOIN {ingest_cme_catalog} AS c
        ON c.series_id = h.series_id AND c.datetime > h.datetime - INTERVAL 24 HOUR AND c.datetime <= h.datetime
    GROUP BY ALL
), flares AS (
    SELECT h.series_id, h.datetime,
        coalesce(sum(flare_energy) FILTER (f.datetime > h.datetime - INTERVAL 6 HOUR), 0) AS flare_energy_sum_6h,
        coalesce(sum(flare_energy), 0) AS flare_energy_sum_12h,
        count(flare_class) AS flare_count_12h
    FROM {archive_hours} AS h LEFT JOIN {ingest_flare_files} AS f
        ON f.series_id = h.series_id AND f.datetime > h.datetime - INTERVAL 12 HOUR AND f.datetime <= h.datetime
    GROUP BY ALL
), known AS (
    SELECT series_id, datetime,
        last_value(COLUMNS(* EXCLUDE (series_id, datetime, kp)) IGNORE NULLS)
            OVER (PARTITION BY series_id ORDER BY datetime)
    FROM (SELECT * FROM {archive_hours} LEFT JOIN {archive_readings} USING (series_id, datetime))
)
SELECT *
FROM known
JOIN cmes USING (series_id, datetime)
JOIN flares USING (series_id, datetime)
JOIN {arrival_countdown} USING (series_id, datetime)
