SELECT * FROM {build_master_table} JOIN {chronological_split} USING (series_id, datetime)
