"""Ingestion of the raw sources into typed tables."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from magnetide.operators.rows import union_all
from magnetide.plans.master import TypedSources
from magnetide.session import JOB_ERRORS, run_concurrently
from magnetide.sources import schemas
from magnetide.sources.flares import build_typed_flares
from magnetide.sources.lines import (
    select_valid_rows,
    parse_cme_lines,
    parse_wind_lines,
    select_rejected_rows,
    select_storable_rows,
)
from magnetide.sources.raw import RawSources
from magnetide.sources.store import Store

log = logging.getLogger(__name__)

SOURCES = ("wind", "cme", "flares")


class LandingZone:
    """A store's typed tables, and the quarantine for lines that failed to parse."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self.tables = {
            "wind": store.table(
                "typed/wind", schemas.PARSED_WIND, partition_by=["status"]
            ),
            "cme": store.table(
                "typed/cme", schemas.PARSED_CMES, partition_by=["status"]
            ),
            "flares": store.table("typed/flares", schemas.FLARES),
        }

    def ingest(
        self, raw: RawSources, sources: Iterable[str] = ()
    ) -> dict[str, Exception]:
        """Ingest the given sources concurrently, defaulting to all of them.

        If a source fails, the error is logged and its table is left unchanged; the other sources continue.

        Returns:
            A mapping from each failed source to its error.
        """
        ingest_fns = {
            "wind": self.ingest_wind,
            "cme": self.ingest_cmes,
            "flares": self.ingest_flares,
        }
        selected_sources = list(dict.fromkeys(sources)) or list(SOURCES)
        if unknown := set(selected_sources) - set(SOURCES):
            raise ValueError(
                f"Unknown sources {sorted(unknown)}; choose from {SOURCES}."
            )

        def try_ingest(source: str) -> Exception | None:
            try:
                ingest_fns[source](raw)
            except JOB_ERRORS as error:
                log.error("Could not land source %r: %s", source, error)
                return error
            return None

        results = run_concurrently(
            self._spark, *(partial(try_ingest, source) for source in selected_sources)
        )
        return {
            source: error
            for source, error in zip(selected_sources, results, strict=True)
            if error
        }

    def ingest_wind(self, raw: RawSources) -> None:
        """Overwrite the wind table and its quarantine in one pass. Fails fast if the archive is missing."""
        self.tables["wind"].replace(
            select_storable_rows(parse_wind_lines(raw.wind_lines()))
        )

    def ingest_cmes(self, raw: RawSources) -> None:
        """Overwrite the CME table and its quarantine in one pass."""
        self.tables["cme"].replace(
            select_storable_rows(parse_cme_lines(raw.cme_lines()))
        )

    def ingest_flares(self, raw: RawSources) -> None:
        """Append flares from files not yet ingested. Files that yielded no flares are reprocessed on every run."""
        table = self.tables["flares"]
        files = raw.flare_files()
        if not table.exists():
            table.append(build_typed_flares(files))
            return
        new_flares = build_typed_flares(
            files.join(
                table.read().select("file_id").distinct(), "file_id", "left_anti"
            )
        )
        if not new_flares.isEmpty():
            table.append(new_flares)

    def wind(self) -> DataFrame:
        """Return the typed wind records. Raises if they were never ingested."""
        return select_valid_rows(self.tables["wind"].read())

    def cmes(self) -> DataFrame:
        """Return the typed CMEs, or an empty DataFrame if they were never ingested."""
        return select_valid_rows(self.tables["cme"].read(missing_ok=True))

    def flares(self) -> DataFrame:
        """Return the typed flares, or an empty DataFrame if they were never ingested."""
        return self.tables["flares"].read(missing_ok=True)

    def typed_sources(self) -> TypedSources:
        """Return the three tables used to build the master table."""
        return TypedSources(self.wind(), self.cmes(), self.flares())

    def versions(self) -> str:
        """Return a combined version string that changes whenever any table is written."""
        return "".join(f"-{table.version()}" for table in self.tables.values())

    def quarantine(self) -> DataFrame:
        """Return the rejected wind and CME lines with their rejection reasons."""
        return union_all(
            select_rejected_rows(self.tables[source].read(missing_ok=True), source)
            for source in ("wind", "cme")
        )

    def inventory(self) -> DataFrame:
        """Return the stored row count and time range for each source and series."""
        source_dfs = {"cme": self.cmes(), "flares": self.flares()}
        if self.tables["wind"].exists():
            source_dfs["wind"] = self.wind()
        combined_df = union_all(
            df.select(lit(name).alias("source"), "series_id", "datetime")
            for name, df in source_dfs.items()
        )
        return combined_df.groupBy("source", "series_id").agg(
            count("*").alias("row_count"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
