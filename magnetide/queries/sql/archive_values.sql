-- The archive's known values, one per row.
UNPIVOT {archive_readings} ON COLUMNS(* EXCLUDE (series_id, datetime)) INTO NAME measure VALUE x
