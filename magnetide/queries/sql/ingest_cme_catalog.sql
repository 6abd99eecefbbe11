SELECT line_id, series_id, datetime, cme_speed, contains(tokens[3], 'Halo')::INT AS cme_halo
FROM {timed_cme_lines}
WHERE len(tokens) >= 6 AND cme_speed IS NOT NULL AND datetime BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2025-12-31'
