WITH cells AS (
    SELECT *, CASE WHEN x IS NOT NULL THEN struct_pack(x, place) END AS known
    FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY datetime) AS place
        FROM {archive_readings}
    ) UNPIVOT INCLUDE NULLS (x FOR measure IN (
        b_mag, bx_gse, by_gse, bz_gse, proton_temp, proton_density, flow_speed, flow_pressure,
        plasma_beta, alfven_mach, e_field, kp))
), bracketed AS (
    SELECT *,
        last_value(known IGNORE NULLS) OVER (PARTITION BY series_id, measure ORDER BY place) AS a,
        last_value(known IGNORE NULLS) OVER (PARTITION BY series_id, measure ORDER BY place DESC) AS b
    FROM cells
), filled AS (
    PIVOT (
        SELECT series_id, datetime, measure,
            CASE WHEN x IS NOT NULL THEN x
                WHEN measure = 'kp' THEN coalesce(a.x, b.x)
                ELSE coalesce(a.x + (b.x - a.x) / (b.place - a.place) * (place - a.place), a.x, b.x, 0) END AS x
        FROM bracketed
    ) ON measure IN (
        b_mag, bx_gse, by_gse, bz_gse, proton_temp, proton_density, flow_speed, flow_pressure,
        plasma_beta, alfven_mach, e_field, kp
    ) USING max(x)
)
SELECT series_id, datetime, year(filled.datetime)::INT AS year, dayofyear(filled.datetime)::INT AS doy,
    hour(filled.datetime)::INT AS hour, filled.* EXCLUDE (series_id, datetime)
FROM {archive_hours} LEFT JOIN filled USING (series_id, datetime)
