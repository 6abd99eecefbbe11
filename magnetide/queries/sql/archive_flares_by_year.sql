SELECT event_id, series_id, year, event_starttime, nullif(fl_goeschcls, '') AS fl_goeschcls,
    nullif(active_region, '') AS active_region, nullif(remarks, '') AS remarks
FROM {selected_flares}
