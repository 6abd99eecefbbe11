SELECT * REPLACE (
    0e0 AS cme_speed, 0::BIGINT AS cme_halo, 0::BIGINT AS cme_count, 0e0 AS flare_energy, 0::BIGINT AS flare_count,
    0::BIGINT AS cme_count_24h, 0e0 AS max_cme_speed_24h,
    0e0 AS flare_energy_sum_6h, 0e0 AS flare_energy_sum_12h, 0::BIGINT AS flare_count_12h,
    999e0 AS time_until_estimated_arrival)
FROM {build_master_table}
