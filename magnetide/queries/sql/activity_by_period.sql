SELECT coalesce(by_month, by_year, 'all') AS period, count(DISTINCT series_id) AS series_count, count(*) AS row_count,
    count(*) FILTER (kp >= 4) AS storm_hours, max(kp) AS max_kp, sum(cme_count)::BIGINT AS cme_count,
    sum(cme_halo)::BIGINT AS cme_halo, sum(flare_count)::BIGINT AS flare_count, sum(flare_energy) AS flare_energy
FROM (SELECT *, strftime(datetime, '%Y') AS by_year, strftime(datetime, '%Y-%m') AS by_month FROM {build_master_table})
GROUP BY ROLLUP (by_year, by_month)
HAVING count(*) > 0
