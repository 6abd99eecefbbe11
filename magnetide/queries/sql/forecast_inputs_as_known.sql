WITH known AS (
    SELECT forecast_id, f.series_id, issued_at, f.datetime AS base_hour, r.datetime AS reading_hour,
        r.* EXCLUDE (series_id, datetime, received_at)
    FROM {usable_forecasts} AS f
    LEFT JOIN {feed_deliveries} AS r
        ON r.series_id = f.series_id AND r.datetime <= f.datetime AND received_at <= issued_at
    QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY r.datetime DESC, received_at DESC, reading_id DESC) = 1
), flares AS (
    SELECT forecast_id, flare_class, flare_energy, epoch_us(reported_at) <= epoch_us(issued_at) AS in_time
    FROM known JOIN (SELECT DISTINCT ON (event_id) * FROM {selected_flares}) USING (series_id)
    WHERE date_trunc('hour', datetime) BETWEEN base_hour - INTERVAL 11 HOUR AND base_hour
), totals AS (
    SELECT forecast_id, sum(flare_energy) FILTER (in_time) AS flux, count(flare_class) FILTER (in_time) AS seen,
        count(flare_class) FILTER (NOT in_time) AS missed
    FROM flares GROUP BY ALL
)
SELECT known.*, coalesce(known.reading_id != final.reading_id, false) AS corrected_later,
    coalesce(flux, 0) AS flare_energy_sum_12h, coalesce(seen, 0) AS flare_count_12h, coalesce(missed, 0) AS missed_flares
FROM known
LEFT JOIN {decode_feed} AS final ON final.series_id = known.series_id AND final.datetime = reading_hour
LEFT JOIN totals USING (forecast_id)
