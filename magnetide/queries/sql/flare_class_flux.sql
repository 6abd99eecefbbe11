SELECT DISTINCT event_id, series_id, datetime, flare_energy FROM {decoded_events}
