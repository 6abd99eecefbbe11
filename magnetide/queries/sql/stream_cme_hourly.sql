SELECT series_id, date_trunc('hour', datetime) AS datetime,
    max(cme_speed) AS cme_speed, sum(cme_halo)::BIGINT AS cme_halo, count(*) AS cme_count
FROM {ingest_cme_catalog}
GROUP BY ALL
