SELECT series_id, datetime, kp,
    (SELECT (later.kp >= 4)::INT FROM {decode_feed} AS later
        WHERE later.series_id = here.series_id AND later.datetime = here.datetime + INTERVAL 1 HOUR) AS target_1h,
    (SELECT (later.kp >= 4)::INT FROM {decode_feed} AS later
        WHERE later.series_id = here.series_id AND later.datetime = here.datetime + INTERVAL 3 HOUR) AS target_3h,
    (SELECT (later.kp >= 4)::INT FROM {decode_feed} AS later
        WHERE later.series_id = here.series_id AND later.datetime = here.datetime + INTERVAL 6 HOUR) AS target_6h
FROM {decode_feed} AS here
