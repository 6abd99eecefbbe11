SELECT * FROM {feed_deliveries}
QUALIFY row_number() OVER (PARTITION BY series_id, datetime ORDER BY received_at DESC, reading_id DESC) = 1
