SELECT * EXCLUDE (received_at) FROM {stream_feed_upsert}
