"""DDL schemas for the input tables and the main stored tables."""

from magnetide import domain

MEASUREMENT_FIELDS = ", ".join(f"{name} double" for name in domain.MEASUREMENTS)

LINES = "line_id bigint, series_id bigint, line string"
FILES = "file_id bigint, series_id bigint, file_name string, csv_text string"

INPUTS = {
    "monitors": "series_id bigint, series_name string",
    "wind_lines": LINES,
    "cme_lines": LINES,
    "flare_files": FILES,
    "solar_events": (
        "event_id bigint, series_id bigint, event_type string, observatory string, event_starttime string,"
        " fl_goeschcls string, active_region string, remarks string, reported_at timestamp"
    ),
    "wind_feed": (
        f"reading_id bigint, series_id bigint, observed_at timestamp, received_at timestamp, {MEASUREMENT_FIELDS}, kp_code int"
    ),
    "forecast_log": "forecast_id bigint, series_id bigint, base_time timestamp, issued_at timestamp, prob double",
    "holdout_scores": "score_id bigint, run_name string, storm int, prob double",
    "grid_sites": "site_id bigint, series_id bigint, site_name string, mitigation_mode string",
}

SERIES_HOUR = "series_id bigint, datetime timestamp"
HOURLY_KP = f"{SERIES_HOUR}, kp double"

# Parsed lines: typed values for valid rows, rejection reason and raw text for rejected rows.
_VALIDATION_FIELDS = "reason string, line string, status string"
PARSED_WIND = f"line_id bigint, {SERIES_HOUR}, {MEASUREMENT_FIELDS}, kp_code int, {_VALIDATION_FIELDS}"
PARSED_CMES = f"line_id bigint, {SERIES_HOUR}, cme_speed double, cme_halo int, {_VALIDATION_FIELDS}"
FLARES = f"file_id bigint, {SERIES_HOUR}, flare_class string, flare_energy double"

ARCHIVED_FLARES = (
    "event_id bigint, series_id bigint, year int, event_starttime string, fl_goeschcls string,"
    " active_region string, remarks string"
)

HOURLY_CMES = "cme_speed double, cme_halo bigint, cme_count bigint"
HOURLY_EVENTS = f"{SERIES_HOUR}, {HOURLY_CMES}, flare_energy double, flare_count bigint, {domain.TIME_TO_ARRIVAL_COLUMN} double"
ROLLING_FLARES = (
    "flare_energy_sum_6h double, flare_energy_sum_12h double, flare_count_12h bigint"
)
MASTER = (
    f"{SERIES_HOUR}, year int, doy int, hour int, {MEASUREMENT_FIELDS}, kp double, {HOURLY_CMES},"
    f" flare_energy double, flare_count bigint, cme_count_24h bigint, max_cme_speed_24h double, {ROLLING_FLARES},"
    " target_1h int, target_3h int, target_6h int, time_until_estimated_arrival double"
)
FEATURES = ", ".join(
    column for column in MASTER.split(", ") if column.split()[0] in domain.FEATURES
)

PROBABILITIES = (
    "kp_probability_1h double, kp_probability_3h double, kp_probability_6h double"
)
FORECASTS = f"series_id bigint, as_of timestamp, {PROBABILITIES}, status string"
FORECAST_RECORDS = f"series_id bigint, as_of timestamp, {PROBABILITIES}, risk_level string, prediction_horizon string, status string"
