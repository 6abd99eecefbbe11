-- The clean series' non-null values, one per row.
UNPIVOT {clean_series} ON COLUMNS(* EXCLUDE (series_id, datetime, year, doy, hour)) INTO NAME measure VALUE x
