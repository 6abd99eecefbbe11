SELECT file_id, series_id, file_name, header, records,
    CASE WHEN NOT (starts_with(file_name, 'flares_') AND ends_with(file_name, '.csv')) THEN 'ignored'
        WHEN header IS NULL THEN 'empty'
        WHEN unclosed OR widest > len(header) THEN 'malformed'
        ELSE 'read' END AS status
FROM flare_files LEFT JOIN (
    SELECT file_id, arg_min(contents, number) AS header, max(len(contents)) AS widest,
        bool_or(unclosed) AS unclosed, count(*) - 1 AS records
    FROM {flare_file_records}
    GROUP BY file_id
) USING (file_id)
