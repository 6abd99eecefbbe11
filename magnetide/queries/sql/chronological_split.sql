SELECT *, row_number() OVER (ORDER BY datetime, series_id) - 1 AS row_index,
    if(row_index < 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM {archive_hours}
