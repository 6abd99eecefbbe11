SELECT *,
    CASE WHEN regexp_full_match(event_starttime, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND NOT starts_with(event_starttime, '0000')
        THEN try_cast(event_starttime AS TIMESTAMP) END AS datetime,
    nullif(fl_goeschcls, '') AS flare_class,
    try_cast(regexp_extract(fl_goeschcls[2:], '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1)
        AS DOUBLE) AS size,
    coalesce(CASE WHEN isfinite(size) THEN size END * CASE upper(fl_goeschcls[1])
        WHEN 'A' THEN 1e-8 WHEN 'B' THEN 1e-7 WHEN 'C' THEN 1e-6 WHEN 'M' THEN 1e-5 WHEN 'X' THEN 1e-4
        END, 0) AS flare_energy
FROM solar_events
