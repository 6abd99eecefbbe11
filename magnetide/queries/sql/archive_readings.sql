SELECT series_id, datetime,
    CASE WHEN abs(b_mag) <= 900 THEN b_mag END AS b_mag,
    CASE WHEN abs(bx_gse) <= 900 THEN bx_gse END AS bx_gse,
    CASE WHEN abs(by_gse) <= 900 THEN by_gse END AS by_gse,
    CASE WHEN abs(bz_gse) <= 900 THEN bz_gse END AS bz_gse,
    CASE WHEN isfinite(proton_temp) AND proton_temp <= 9e6 THEN proton_temp END AS proton_temp,
    CASE WHEN isfinite(proton_density) AND proton_density <= 900 THEN proton_density END AS proton_density,
    CASE WHEN isfinite(flow_speed) AND flow_speed <= 9000 THEN flow_speed END AS flow_speed,
    CASE WHEN isfinite(flow_pressure) AND flow_pressure <= 90 THEN flow_pressure END AS flow_pressure,
    CASE WHEN isfinite(plasma_beta) AND plasma_beta <= 900 THEN plasma_beta END AS plasma_beta,
    CASE WHEN isfinite(alfven_mach) AND alfven_mach <= 900 THEN alfven_mach END AS alfven_mach,
    CASE WHEN isfinite(e_field) AND e_field <= 900 THEN e_field END AS e_field,
    nullif(kp_code, 99) / 10e0 AS kp
FROM {ingest_wind_archive}
QUALIFY row_number() OVER (PARTITION BY series_id, datetime ORDER BY line_id DESC) = 1
