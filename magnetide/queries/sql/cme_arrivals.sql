SELECT line_id, series_id, datetime, cme_speed, 149.6e6 / nullif(cme_speed, 0) / 3600 AS travel_time_h,
    CASE WHEN travel_time_h * 3600 < epoch(TIMESTAMP '10000-01-01') - epoch(datetime)
        THEN datetime + to_microseconds(round(travel_time_h * 3.6e9)::BIGINT) END AS arrival_estimate
FROM {ingest_cme_catalog}
