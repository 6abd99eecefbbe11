SELECT series_id, datetime,
    last_value(b_mag IGNORE NULLS) OVER so_far AS b_mag,
    last_value(bx_gse IGNORE NULLS) OVER so_far AS bx_gse,
    last_value(by_gse IGNORE NULLS) OVER so_far AS by_gse,
    last_value(bz_gse IGNORE NULLS) OVER so_far AS bz_gse,
    last_value(proton_temp IGNORE NULLS) OVER so_far AS proton_temp,
    last_value(proton_density IGNORE NULLS) OVER so_far AS proton_density,
    last_value(flow_speed IGNORE NULLS) OVER so_far AS flow_speed,
    last_value(flow_pressure IGNORE NULLS) OVER so_far AS flow_pressure,
    last_value(plasma_beta IGNORE NULLS) OVER so_far AS plasma_beta,
    last_value(alfven_mach IGNORE NULLS) OVER so_far AS alfven_mach,
    last_value(e_field IGNORE NULLS) OVER so_far AS e_field,
    last_value(kp IGNORE NULLS) OVER so_far AS kp,
    date_diff('hour', max(readings.datetime) OVER so_far, datetime) AS hours_since_reading
FROM {feed_hours} LEFT JOIN {decode_feed} AS readings USING (series_id, datetime)
WINDOW so_far AS (PARTITION BY series_id ORDER BY datetime)
