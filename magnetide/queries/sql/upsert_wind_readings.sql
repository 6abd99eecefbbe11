SELECT series_id, datetime,
    coalesce(a.b_mag, f.b_mag) AS b_mag,
    coalesce(a.bx_gse, f.bx_gse) AS bx_gse,
    coalesce(a.by_gse, f.by_gse) AS by_gse,
    coalesce(a.bz_gse, f.bz_gse) AS bz_gse,
    coalesce(a.proton_temp, f.proton_temp) AS proton_temp,
    coalesce(a.proton_density, f.proton_density) AS proton_density,
    coalesce(a.flow_speed, f.flow_speed) AS flow_speed,
    coalesce(a.flow_pressure, f.flow_pressure) AS flow_pressure,
    coalesce(a.plasma_beta, f.plasma_beta) AS plasma_beta,
    coalesce(a.alfven_mach, f.alfven_mach) AS alfven_mach,
    coalesce(a.e_field, f.e_field) AS e_field,
    coalesce(a.kp, f.kp) AS kp,
    CASE WHEN f.datetime IS NULL THEN 'archive' WHEN a.datetime IS NULL THEN 'feed' ELSE 'both' END AS source
FROM {archive_readings} AS a FULL JOIN {decode_feed} AS f USING (series_id, datetime)
