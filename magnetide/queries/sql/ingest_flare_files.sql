SELECT file_id, series_id, datetime, flare_class, flare_energy
FROM {decoded_file_flares}
WHERE datetime BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2025-12-31'
