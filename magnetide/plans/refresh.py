"""Merge the preliminary feed into the stored readings and incrementally refresh the master table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, forall, isnotnull, when

from magnetide.domain import HORIZONS, LONGEST_WINDOW_HOURS, READINGS, SERIES_HOUR_KEY
from magnetide.functions.time import shift_hours
from magnetide.operators.windows import ForwardFilledTable
from magnetide.plans.catalogs import (
    aggregate_cmes_by_hour,
    aggregate_flares_by_hour,
    get_next_arrivals,
)
from magnetide.plans.ingest import LandingZone
from magnetide.plans.master import (
    LatestFeatureCache,
    build_master,
    build_master_from_hourly_events,
    get_master_table,
)
from magnetide.plans.readings import archive_readings
from magnetide.session import materialize, materialize_summary
from magnetide.sources import schemas
from magnetide.sources.store import Store

_KEY_COLUMNS = list(SERIES_HOUR_KEY)
_FROM_READINGS = "from-readings"


class StoredReadings:
    """A table of one reading per series and hour, where archive values take precedence over feed values.

    The stored ``archived`` column is a bitmask: bit ``i`` is set if value ``i`` came from the archive.
    All other values come from the feed, so a later feed correction can still overwrite them.
    """

    def __init__(self, store: Store):
        schema = f"{schemas.SERIES_HOUR}, {schemas.MEASUREMENT_FIELDS}, kp double, source string, archived int"
        self.table = store.table("readings", schema, keys=SERIES_HOUR_KEY)

    def read(self) -> DataFrame:
        """Return the readings, with each hour's ``source``: ``archive``, ``feed`` or ``both``."""
        return self.table.read().drop("archived")

    def start(self, archive: DataFrame) -> None:
        """Replace the table's archive data with these hourly readings, preserving existing feed data."""
        bitmask_expr = " + ".join(
            f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(READINGS)
        )
        readings = archive.selectExpr(
            "*", "'archive' AS source", f"{bitmask_expr} AS archived"
        )
        if self.table.exists():
            feed_exprs = (
                f"if(archived & {1 << bit} = 0, {name}, NULL) AS {name}"
                for bit, name in enumerate(READINGS)
            )
            readings = materialize(readings, "archive-readings")
            feed = (
                self.table.read()
                .filter("source != 'archive'")
                .selectExpr(*_KEY_COLUMNS, *feed_exprs)
            )
            readings = _upsert_changes(readings, _find_changed_readings(readings, feed))
        self.table.replace(readings)

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed: insert new hours and, for existing hours, update the values the archive lacks."""
        self.table.upsert(self.changes(feed))

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the rows that merging the feed's hourly readings would insert or update."""
        feed_starts = materialize_summary(
            feed.groupBy("series_id").agg(F.min("datetime").alias("fed_from")),
            "feed-starts",
        )
        return _find_changed_readings(
            _filter_from_hour(self.table.read(), feed_starts, col("fed_from")), feed
        )


def refresh_from_landing(store: Store, feed: DataFrame) -> None:
    """Refresh the master table from the landing zone and the feed.

    The master table is tagged with the versions of the landing tables it was built from. If any version has changed,
    it is fully rebuilt before the feed is merged.
    """
    landing = LandingZone(store)
    versions = landing.versions()
    sources = landing.typed_sources()
    if get_master_table(store).tag() != _FROM_READINGS + versions:
        initialize_master(
            store,
            archive_readings(sources.wind),
            sources.cmes,
            sources.flares,
            versions,
        )
    refresh_master(store, feed, sources.cmes, sources.flares)


def initialize_master(
    store: Store,
    archive: DataFrame,
    cmes: DataFrame,
    flares: DataFrame,
    versions: str = "",
) -> None:
    """Store the archive's hourly readings, then build the master table and tag it with the source ``versions``."""
    readings = StoredReadings(store)
    readings.start(archive)
    get_master_table(store).replace(
        build_master(readings.read().drop("source"), cmes, flares),
        _FROM_READINGS + versions,
    )
    LatestFeatureCache(store).rebuild()


def refresh_master(
    store: Store, feed: DataFrame, cmes: DataFrame, flares: DataFrame
) -> None:
    """Merge the feed and incrementally update the master table to match a full rebuild with the same catalogs.

    Only the affected tail of each series is rebuilt and written. The readings are committed last,
    so retrying an interrupted run detects the same changes.
    """
    readings = StoredReadings(store)
    if not (tag := get_master_table(store).tag() or "").startswith(_FROM_READINGS):
        raise ValueError(
            "Only a master table written by start_master can be refreshed."
        )
    changes = materialize(readings.changes(feed), "changed-readings")
    if changes.isEmpty():
        return
    stored_readings, changed_readings = (
        df.select(*_KEY_COLUMNS, *READINGS) for df in (readings.read(), changes)
    )
    bounds = _compute_rebuild_bounds(changed_readings, stored_readings)
    merged_readings = _upsert_changes(
        _filter_from_hour(stored_readings, bounds, col("read_from")), changed_readings
    )
    events = [
        ForwardFilledTable(aggregate_cmes_by_hour(cmes), 1),
        ForwardFilledTable(aggregate_flares_by_hour(flares), 1),
        get_next_arrivals(cmes),
    ]
    rebuilt_rows = _build_master_within_bounds(merged_readings, events, bounds)
    LatestFeatureCache(store).upsert_master(rebuilt_rows, tag)
    readings.table.upsert(changes)


def rebuild_affected_rows(
    changed_hours: DataFrame, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Rebuild the master rows that may be affected by updated readings or events in ``changed_hours``.

    Args:
        events: Events pre-aggregated by hour, so a series with dense catalogs does not become a hot key.
    """
    bounds = _compute_rebuild_bounds(changed_hours, readings)
    return _build_master_within_bounds(
        _filter_from_hour(readings, bounds, col("read_from")),
        [ForwardFilledTable(events, 1)],
        bounds,
    )


def _build_master_within_bounds(
    readings: DataFrame, events: Sequence[ForwardFilledTable], bounds: DataFrame
) -> DataFrame:
    """Build the master rows within ``bounds`` from readings already filtered to those bounds."""
    filtered_events = [
        ForwardFilledTable(
            _filter_from_hour(table, bounds, shift_hours("read_from", 1 - hours)), hours
        )
        for table, hours in events
    ]
    return _filter_from_hour(
        build_master_from_hourly_events(readings, filtered_events),
        bounds,
        col("write_from"),
    )


def _filter_from_hour(
    df: DataFrame, bounds: DataFrame, start_hour: Column
) -> DataFrame:
    """Keep rows at or after ``start_hour`` for the series in ``bounds``. A null start means no lower bound."""
    return (
        df.join(bounds, "series_id")
        .filter(start_hour.isNull() | (col("datetime") >= start_hour))
        .select(*df.columns)
    )


def _find_changed_readings(stored_readings: DataFrame, feed: DataFrame) -> DataFrame:
    merge_exprs = {
        name: f"if(archived & {1 << bit} != 0, stored.{name}, feed.{name})"
        for bit, name in enumerate(READINGS)
    }
    merge_exprs["source"] = "if(stored.source IN ('archive', 'both'), 'both', 'feed')"
    return (
        feed.alias("feed")
        .join(stored_readings.alias("stored"), _KEY_COLUMNS, "left")
        .filter(
            " OR ".join(
                f"{expr} IS DISTINCT FROM stored.{name}"
                for name, expr in merge_exprs.items()
            )
        )
        .selectExpr(
            *_KEY_COLUMNS,
            *(f"{expr} AS {name}" for name, expr in merge_exprs.items()),
            "archived",
        )
        .fillna(0, "archived")
    )


def _upsert_changes(stored_readings: DataFrame, changes: DataFrame) -> DataFrame:
    return changes.unionByName(stored_readings.join(changes, _KEY_COLUMNS, "left_anti"))


def _compute_rebuild_bounds(
    changes: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Compute each changed series' first affected hour (``write_from``) and first required reading (``read_from``).

    Imputed values can change as far back as each column's last non-null value before the first change,
    and labels one horizon earlier still. Rebuilding from there requires the rolling-window lookback,
    plus each column's last non-null value before that. A null bound means the start of the series.
    """

    def get_last_observed_times(bounds: DataFrame, bound_column: str) -> DataFrame:
        last_time_exprs = (
            F.expr(f"max(if({name} IS NULL, NULL, datetime))")
            for name in ("datetime", *READINGS)
        )
        prior_readings = stored_readings.join(bounds, "series_id").filter(
            col("datetime") < col(bound_column)
        )
        return prior_readings.groupBy("series_id").agg(
            array(*last_time_exprs).alias("known")
        )

    def compute_lower_bound(lookback_hours: int) -> Column:
        all_observed = forall("known", isnotnull)
        return when(all_observed, shift_hours(array_min("known"), -lookback_hours))

    first_changes = materialize_summary(
        changes.groupBy("series_id").agg(F.min("datetime").alias("first_change")),
        "first-changes",
    )
    last_observed = first_changes.join(
        get_last_observed_times(first_changes, "first_change"), "series_id", "left"
    )
    write_bounds = materialize_summary(
        last_observed.select(
            "series_id", compute_lower_bound(max(HORIZONS)).alias("write_from")
        ),
        "refresh-writes",
    )
    lookback_bounds = write_bounds.select(
        "series_id", shift_hours("write_from", -LONGEST_WINDOW_HOURS).alias("context")
    )
    last_observed = write_bounds.join(
        get_last_observed_times(lookback_bounds, "context"), "series_id", "left"
    )
    return materialize_summary(
        last_observed.select(
            "series_id", "write_from", compute_lower_bound(0).alias("read_from")
        ),
        "refresh-reach",
    )
