SELECT * FROM {ingest_wind_archive}
