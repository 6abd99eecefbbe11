SELECT file_id, files.series_id, file_name, status, if(status = 'read', records, 0) AS record_count,
    count(datetime) AS kept_count, count(*) FILTER (flare_energy = 0) AS zero_flux_count
FROM {flare_file_status} AS files LEFT JOIN {ingest_flare_files} USING (file_id)
GROUP BY ALL
