"""Domain constants for storm forecasting: measurements, storm criteria and alert thresholds."""

from datetime import datetime, timezone

SERIES_KEY = ("series_id",)
SERIES_HOUR_KEY = ("series_id", "datetime")

# All sources are filtered to this time range (inclusive).
FIRST_TIME = datetime(2000, 1, 1, tzinfo=timezone.utc)
LAST_TIME = datetime(2025, 12, 31, tzinfo=timezone.utc)

# Instruments report missing measurements as fill values. Anything above these limits is a fill value.
FILL_LIMITS = {
    "b_mag": 900.0,
    "bx_gse": 900.0,
    "by_gse": 900.0,
    "bz_gse": 900.0,
    "proton_temp": 9e6,
    "proton_density": 900.0,
    "flow_speed": 9000.0,
    "flow_pressure": 90.0,
    "plasma_beta": 900.0,
    "alfven_mach": 900.0,
    "e_field": 900.0,
}
# Magnetic field fill values can be positive or negative.
MAGNETIC_FIELD = ("b_mag", "bx_gse", "by_gse", "bz_gse")
MEASUREMENTS = tuple(FILL_LIMITS)
READINGS = (*MEASUREMENTS, "kp")

# Kp is encoded as ten times its value, with 99 meaning missing. A storm is Kp 4 or higher.
KP_FILL_CODE = 99
KP_CODE_SCALE = 10
STORM_KP = 4

# Peak X-ray flux, in W/m2, of one unit of each flare class.
FLARE_CLASS_FLUX = {"A": 1e-8, "B": 1e-7, "C": 1e-6, "M": 1e-5, "X": 1e-4}

SUN_EARTH_KM = 149.6e6
# The solar rotation period as seen from Earth is 27 days.
SOLAR_ROTATION_HOURS = 27 * 24
# Sentinel for hours until the next CME arrival when none is expected soon.
NO_ARRIVAL_HOURS = 999

HORIZONS = (1, 3, 6)
TARGETS = {hours: f"target_{hours}h" for hours in HORIZONS}
FORECAST_HORIZON = 3
LABEL = TARGETS[FORECAST_HORIZON]

CALENDAR = ("year", "doy", "hour")
HOURLY_EVENTS = ("cme_speed", "cme_halo", "cme_count", "flare_energy", "flare_count")
# Maps each rolling feature to (aggregate function, hourly column, window size in hours).
ROLLING_EVENTS = {
    "cme_count_24h": ("sum", "cme_count", 24),
    "max_cme_speed_24h": ("max", "cme_speed", 24),
    "flare_energy_sum_6h": ("sum", "flare_energy", 6),
    "flare_energy_sum_12h": ("sum", "flare_energy", 12),
    "flare_count_12h": ("sum", "flare_count", 12),
}
LONGEST_WINDOW_HOURS = max(hours for _, _, hours in ROLLING_EVENTS.values())
TIME_TO_ARRIVAL_COLUMN = "time_until_estimated_arrival"
FEATURES = (
    *CALENDAR,
    *MEASUREMENTS,
    *HOURLY_EVENTS,
    *ROLLING_EVENTS,
    TIME_TO_ARRIVAL_COLUMN,
)

# Alerting: the default threshold, the thresholds to sweep, and the target recall for tuning.
ALERT_THRESHOLD = 0.3
SWEEP_THRESHOLDS = (0.2, 0.25, 0.3, 0.35, 0.4)
TARGET_RECALL = 0.9

# Per horizon: the offset from the three-hour probability, and the fallback published when there is no forecast.
HORIZON_OFFSETS = {1: -0.05, 3: 0.0, 6: 0.1}
FALLBACK_PROBABILITIES = {1: 0.25, 3: 0.40, 6: 0.55}

# Probability buckets for the public risk level and the power grid's induced-current level.
RISK_EDGES = (0.3, 0.6)
RISK_LEVELS = ("Low", "Moderate", "High")
GRID_EDGES = (0.4, 0.7)
GRID_LEVELS = ("Low", "Moderate", "Severe")
MITIGATION_THRESHOLD = 0.39
