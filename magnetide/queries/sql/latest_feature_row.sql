SELECT * EXCLUDE (kp, target_1h, target_3h, target_6h)
FROM {build_master_table}
QUALIFY datetime = max(datetime) OVER (PARTITION BY series_id)
