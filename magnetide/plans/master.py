"""The master table: one row of features and storm labels per series and hour."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, max_by, sequence, struct
from pyspark.sql.types import StructType

from magnetide.domain import (
    CALENDAR,
    TIME_TO_ARRIVAL_COLUMN,
    FEATURES,
    HOURLY_EVENTS,
    LONGEST_WINDOW_HOURS,
    MEASUREMENTS,
    NO_ARRIVAL_HOURS,
    ROLLING_EVENTS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    TARGETS,
)
from magnetide.functions.columns import quoted
from magnetide.functions.time import calendar_parts, shift_hours
from magnetide.operators.fills import forward_fill
from magnetide.operators.rows import fill_constant
from magnetide.operators.windows import (
    ForwardFilledTable,
    with_rolling_windows,
    trailing_frame,
)
from magnetide.plans.catalogs import (
    aggregate_cmes_by_hour,
    aggregate_flares_by_hour,
    build_hourly_events,
    hours_to_arrival,
    get_next_arrivals,
)
from magnetide.plans.readings import archive_readings, clean_series, storm_label_frames
from magnetide.session import materialize
from magnetide.sources import schemas
from magnetide.sources.flares import build_typed_flares
from magnetide.sources.lines import build_typed_cmes, build_typed_wind
from magnetide.sources.raw import RawSources
from magnetide.sources.store import Store, StoredTable

_ROLLING_FRAMES = {
    name: trailing_frame(*definition) for name, definition in ROLLING_EVENTS.items()
}


@dataclass(frozen=True)
class TypedSources:
    """The three sources as typed tables."""

    wind: DataFrame
    cmes: DataFrame
    flares: DataFrame

    @classmethod
    def parse(cls, raw: RawSources) -> "TypedSources":
        """Parse the raw sources without writing them to the landing zone."""
        return cls(
            build_typed_wind(raw.wind_lines()),
            build_typed_cmes(raw.cme_lines()),
            build_typed_flares(raw.flare_files()),
        )

    def master(self) -> DataFrame:
        """Build the master table from these sources."""
        return build_master(archive_readings(self.wind), self.cmes, self.flares)


def build_master(readings: DataFrame, cmes: DataFrame, flares: DataFrame) -> DataFrame:
    """Combine hourly readings with the CME and flare catalogs. The result contains no nulls.

    Unknown values are filled with 0: those of missing hours, and labels past the end of a series. The
    features have a slight look-ahead bias, since interpolation uses later readings and the row for 10:00
    counts events up to 10:59; ``causal_features`` avoids both.
    """
    return build_master_from_hourly_events(
        readings,
        [
            aggregate_cmes_by_hour(cmes),
            aggregate_flares_by_hour(flares),
            get_next_arrivals(cmes),
        ],
    )


def build_master_from_hourly_events(
    readings: DataFrame, events: Sequence[DataFrame | ForwardFilledTable]
) -> DataFrame:
    """Like ``build_master``, but from hourly event aggregates with either the time to arrival or the next arrivals."""
    # Window operators copy every column several times, so pack the pass-through columns into one struct.
    series_df = clean_series(readings).select(
        *SERIES_HOUR_KEY, "kp", struct(*CALENDAR, *MEASUREMENTS).alias("wind")
    )
    windowed_df = with_rolling_windows(
        series_df,
        _ROLLING_FRAMES | storm_label_frames(),
        attach=events,
        complete=True,
        keys=SERIES_KEY,
    )
    flattened_df = windowed_df.select(
        "*",
        "wind.*",
        *(
            []
            if TIME_TO_ARRIVAL_COLUMN in windowed_df.columns
            else [hours_to_arrival().alias(TIME_TO_ARRIVAL_COLUMN)]
        ),
    )
    return _fill_defaults(flattened_df, [*FEATURES, "kp", *TARGETS.values()]).to(
        StructType.fromDDL(schemas.MASTER)
    )


def build_master_labels(readings: DataFrame) -> DataFrame:
    """Build only the master table's keys, Kp and targets, which need neither measurements nor catalogs."""
    series_df = clean_series(readings.select(*SERIES_HOUR_KEY, "kp")).drop(*CALENDAR)
    return fill_constant(
        with_rolling_windows(
            series_df, storm_label_frames(), complete=True, keys=SERIES_KEY
        ),
        ["kp", *TARGETS.values()],
    )


def causal_features(
    readings: DataFrame, cmes: DataFrame, flares: DataFrame
) -> DataFrame:
    """Build the model's inputs using only data available at the start of each hour.

    Measurements are forward-filled, and event windows end at the start of the hour. Events before the
    first hour of a series are included.
    """
    filled_df = forward_fill(
        readings, MEASUREMENTS, keys=SERIES_KEY, absent_hours="fill"
    )
    series_df = filled_df.select(*SERIES_HOUR_KEY, struct(*MEASUREMENTS).alias("wind"))
    events = [
        aggregate_cmes_by_hour(cmes, "end"),
        aggregate_flares_by_hour(flares, "end"),
        get_next_arrivals(cmes),
    ]
    windowed_df = with_rolling_windows(
        series_df, _ROLLING_FRAMES, attach=events, see_unmatched=True, keys=SERIES_KEY
    )
    flattened_df = windowed_df.select(
        *SERIES_HOUR_KEY,
        "wind.*",
        *ROLLING_EVENTS,
        hours_to_arrival().alias(TIME_TO_ARRIVAL_COLUMN),
    )
    return _fill_defaults(flattened_df, ROLLING_EVENTS)


def get_master_table(store: Store, file_format: str = "parquet") -> StoredTable:
    """Return the stored master table. Jobs use Parquet; CSV is for exchange with other tools."""
    name = "master" if file_format == "parquet" else f"master_{file_format}"
    return store.table(
        name,
        schemas.MASTER,
        keys=SERIES_HOUR_KEY,
        tail_upserts=True,
        file_format=file_format,
    )


def write_master(
    sources: TypedSources, store: Store, file_format: str = "parquet"
) -> DataFrame:
    """Build the master table, overwrite the stored copy and read it back. CSV output is sorted by time."""
    master = sources.master()
    table = get_master_table(store, file_format)
    if file_format == "csv":
        # Materialize first: a global sort samples its input, which would compute the windows twice.
        master = materialize(master, "master").orderBy("datetime", "series_id")
    table.replace(master)
    if file_format == "parquet":
        LatestFeatureCache(store).rebuild()
    return table.read()


class LatestFeatureCache:
    """The latest features per series, cached alongside the master table so that forecasts need not scan history.

    The cache is tagged with the master table's version. If it is stale, for example because a job stopped
    between the two writes, the features are recomputed from the master table.
    """

    def __init__(self, store: Store):
        self._master = get_master_table(store)
        self._table = store.table(
            "newest_features", f"{schemas.SERIES_HOUR}, {schemas.FEATURES}"
        )

    def read(self) -> DataFrame:
        """Return the result of ``get_latest_features`` for the current master table."""
        if self._table.tag() != str(self._master.version()):
            return get_latest_features(self._master.read())
        return self._table.read().select(*SERIES_HOUR_KEY, *FEATURES)

    def rebuild(self) -> None:
        """Rebuild the cache after the master table has been overwritten."""
        self._table.replace(
            get_latest_features(self._master.read()), str(self._master.version())
        )

    def upsert_master(self, updates_df: DataFrame, tag: str) -> None:
        """Upsert into the master table and refresh the cache incrementally. Updates must extend to the end of their series."""
        updates_df = materialize(updates_df, "tails")
        previous_features = self.read()
        self._master.upsert(updates_df, tag)
        updated_features = get_latest_features(updates_df)
        latest_features = updated_features.unionByName(
            previous_features.join(updated_features, "series_id", "left_anti")
        )
        self._table.replace(latest_features, str(self._master.version()))


def get_latest_features(
    master: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the model features from the latest row of each series in a stored master table."""
    # Per-column max_by uses a hash aggregate. Taking the maximum of whole rows would sort all of them.
    latest_values = (max_by(quoted(name), "datetime").alias(name) for name in features)
    return master.groupBy(*SERIES_KEY).agg(
        F.max("datetime").alias("datetime"), *latest_values
    )


def build_latest_features(
    readings: DataFrame, cmes: DataFrame, flares: DataFrame
) -> DataFrame:
    """Compute the equivalent of ``get_latest_features(build_master(...))`` without building the earlier hours.

    At the end of a series, interpolation uses each measurement's last non-null value.
    """
    last_non_null = (
        expr(f"max_by({name}, if({name} IS NULL, NULL, datetime)) AS {name}")
        for name in MEASUREMENTS
    )
    latest_readings = readings.groupBy("series_id").agg(
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("as_of"),
        *last_non_null,
    )
    events = build_hourly_events(cmes, flares)
    features = with_event_features(
        materialize(latest_readings, "newest"), events, since=col("first_hour")
    )
    return features.select("series_id", col("as_of").alias("datetime"), *FEATURES)


def with_event_features(
    latest_readings: DataFrame, events: DataFrame, since: Column | None = None
) -> DataFrame:
    """Add event and calendar features for one hour per series, joining only the hours in the lookback windows.

    Args:
        latest_readings: One row per series, with the hour as ``as_of`` and its measurements.
        events: The result of ``build_hourly_events``.
        since: Optional inclusive lower bound on the event hour.
    """
    windows = {
        name: ("max", name, 1) for name in (*HOURLY_EVENTS, TIME_TO_ARRIVAL_COLUMN)
    } | ROLLING_EVENTS
    aggregates = (
        expr(f"{function}(if(age < {hours}, {column}, NULL)) AS {name}")
        for name, (function, column, hours) in windows.items()
    )
    event_features = (
        latest_readings.withColumn(
            "age", explode(sequence(lit(0), lit(LONGEST_WINDOW_HOURS - 1)))
        )
        .withColumn("datetime", shift_hours("as_of", -col("age")))
        .filter(lit(True) if since is None else col("datetime") >= since)
        .join(events, list(SERIES_HOUR_KEY))
        .groupBy("series_id")
        .agg(*aggregates)
    )
    return _fill_defaults(
        latest_readings.join(event_features, "series_id", "left").withColumns(
            calendar_parts("as_of")
        ),
        FEATURES,
    )


def _fill_defaults(df: DataFrame, zero_fill_cols: Iterable[str]) -> DataFrame:
    return fill_constant(
        fill_constant(df, [TIME_TO_ARRIVAL_COLUMN], NO_ARRIVAL_HOURS), zero_fill_cols
    )
