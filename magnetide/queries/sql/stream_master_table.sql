SELECT * FROM {build_master_table}
