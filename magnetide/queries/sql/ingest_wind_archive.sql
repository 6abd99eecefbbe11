SELECT line_id, series_id, datetime,
    numbers[9] AS b_mag,
    numbers[10] AS bx_gse,
    numbers[11] AS by_gse,
    numbers[12] AS bz_gse,
    numbers[24] AS proton_temp,
    numbers[25] AS proton_density,
    numbers[26] AS flow_speed,
    numbers[29] AS flow_pressure,
    numbers[33] AS plasma_beta,
    numbers[34] AS alfven_mach,
    numbers[38] AS e_field,
    try_cast(regexp_extract(fields[39], '^\d\d?$') AS INT) AS kp_code
FROM (
    SELECT *, list_transform(fields, lambda f:
        CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(f AS DOUBLE))
            THEN try_cast(f AS DOUBLE) END) AS numbers
    FROM {timed_wind_lines}
    WHERE datetime BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2025-12-31'
)
