SELECT line_id, c.series_id, c.datetime,
    count(f.datetime) AS flare_count, max(f.datetime) AS last_flare_time, max(flare_energy) AS top_flare_energy
FROM {ingest_cme_catalog} AS c
LEFT JOIN {ingest_flare_files} AS f
    ON f.series_id = c.series_id AND f.datetime BETWEEN c.datetime - INTERVAL 2 HOUR AND c.datetime
GROUP BY ALL
