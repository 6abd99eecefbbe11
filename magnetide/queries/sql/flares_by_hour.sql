SELECT series_id, date_trunc('hour', datetime) AS datetime,
    sum(flare_energy) AS flare_energy, count(flare_class) AS flare_count
FROM {ingest_flare_files}
GROUP BY ALL
