"""The archive of selected flares: CSV files with a header, partitioned by year."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, count, regexp_extract, when

from magnetide.domain import FIRST_TIME, LAST_TIME
from magnetide.session import JOB_ERRORS, materialize
from magnetide.sources import schemas
from magnetide.sources.flares import select_events
from magnetide.sources.store import Store

log = logging.getLogger(__name__)

_SERIES_YEAR_KEYS = ["series_id", "year"]
# Free text must round-trip unchanged, including leading and trailing whitespace and any kind of line break.
_VERBATIM_CSV_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ResumeResult:
    """The action taken for each series and year, and the error for each year that failed to write."""

    report: DataFrame
    failures: dict[int, Exception]


class FlareArchive:
    """An archive of one observatory's flares from ``first_year`` to ``last_year``."""

    def __init__(
        self,
        store: Store,
        first_year: int = FIRST_TIME.year,
        last_year: int = LAST_TIME.year,
    ):
        self._years = (first_year, last_year)
        self.table = store.table(
            "flare_archive",
            schemas.ARCHIVED_FLARES,
            partition_by=["year"],
            file_format="csv",
            options=_VERBATIM_CSV_OPTIONS,
        )

    def read(self) -> DataFrame:
        """Return the archived flares, or an empty DataFrame before the first write."""
        return self.table.read(missing_ok=True)

    def rebuild(self, events: DataFrame) -> None:
        """Overwrite the archive with the flares selected from the event catalog."""
        self.table.replace(_by_year(select_events(events, *self._years)))

    def resume(self, events: DataFrame, fetched_files: DataFrame) -> ResumeResult:
        """Append the flares of every series and year that is in neither the archive nor ``fetched_files``.

        The report's ``action`` is ``skipped``, ``written`` or ``failed``. A failed or interrupted write
        commits nothing for that year, so the next run retries it.
        """
        year = regexp_extract("file_name", r"\Aflares_(\d{4})\.csv\z", 1).try_cast(
            "int"
        )
        fetched_keys = fetched_files.select("series_id", year.alias("year"))
        existing_keys = fetched_keys.unionByName(
            self.read().select(*_SERIES_YEAR_KEYS)
        ).filter(col("year").between(*self._years))
        selected_flares = select_events(events, *self._years)
        status_df = (
            existing_keys.selectExpr("*", "true AS stored")
            .unionByName(
                selected_flares.selectExpr(*_SERIES_YEAR_KEYS, "false AS stored")
            )
            .groupBy(*_SERIES_YEAR_KEYS)
            .agg(bool_or("stored").alias("stored"), count("*").alias("events"))
        )
        status_df = materialize(status_df, "flare-years")
        missing_df = status_df.filter("NOT stored")
        years = sorted(missing_df.agg(collect_set("year")).first()[0])
        failures = self._append(
            selected_flares.join(missing_df, _SERIES_YEAR_KEYS, "left_semi"), years
        )

        action = (
            when(col("stored"), "skipped")
            .when(col("year").isin([*failures]), "failed")
            .otherwise("written")
        )
        written_count = when(action == "written", col("events")).otherwise(0)
        report = status_df.select(
            *_SERIES_YEAR_KEYS,
            action.alias("action"),
            written_count.alias("events_written")
        )
        return ResumeResult(report, failures)

    def _append(self, flares: DataFrame, years: list[int]) -> dict[int, Exception]:
        """Append all years in one write. On failure, bisect and retry to isolate the failing years."""
        if not years:
            return {}
        try:
            self.table.append(
                _by_year(flares.filter(col("year").between(years[0], years[-1])))
            )
        except JOB_ERRORS as error:
            if len(years) == 1:
                log.error("Could not archive the flares of %d: %s", years[0], error)
                return {years[0]: error}
            mid = len(years) // 2
            return self._append(flares, years[:mid]) | self._append(flares, years[mid:])
        return {}


def _by_year(flares: DataFrame) -> DataFrame:
    """Rebalance by year to avoid small files. Unlike repartitioning, rebalancing splits skewed partitions."""
    return flares.hint("rebalance", "year")
