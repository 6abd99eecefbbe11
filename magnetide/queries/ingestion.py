"""Queries for ingesting raw sources and auditing rejected data."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.operators.rows import union_all
from magnetide.plans import quality
from magnetide.plans.flare_archive import FlareArchive
from magnetide.plans.ingest import LandingZone
from magnetide.queries.inputs import Inputs
from magnetide.sources.lines import (
    parse_cme_lines,
    parse_wind_lines,
    select_rejected_rows,
)
from magnetide.sources.store import Store


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three sources, and report stored row counts per source and series."""
    landing_zone = LandingZone(Store.scratch(spark))
    landing_zone.ingest(Inputs(spark, data_dir).raw)
    return landing_zone.inventory()


def ingest_wind_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the hourly wind text into a typed table, quarantining invalid lines. Duplicate hours are kept."""
    landing_zone = LandingZone(Store.scratch(spark))
    landing_zone.ingest_wind(Inputs(spark, data_dir).raw)
    return landing_zone.wind()


def ingest_cme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest launch times, speeds and halo flags from the CME catalog, excluding headers and invalid lines."""
    landing_zone = LandingZone(Store.scratch(spark))
    landing_zone.ingest_cmes(Inputs(spark, data_dir).raw)
    return landing_zone.cmes()


def ingest_flare_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable flare files into one table of times, classes and fluxes, using each file's own header."""
    landing_zone = LandingZone(Store.scratch(spark))
    landing_zone.ingest_flares(Inputs(spark, data_dir).raw)
    return landing_zone.flares()


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archive or catalog line that ingestion drops, with its rejection reason."""
    raw_sources = Inputs(spark, data_dir).raw
    parsed_by_source = {
        "wind": parse_wind_lines(raw_sources.wind_lines()),
        "cme": parse_cme_lines(raw_sources.cme_lines()),
    }
    rejected_df = union_all(
        select_rejected_rows(lines_df, source)
        for source, lines_df in parsed_by_source.items()
    )
    return Store.scratch(spark).keep("quarantine", rejected_df)


def flare_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which flare files were read, skipped or ignored, with their valid record counts."""
    return quality.audit_flare_files(Inputs(spark, data_dir).raw.flare_files())


def archive_flares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event catalog's GOES flares as CSV partitioned by year, and read them back."""
    archive = FlareArchive(Store.scratch(spark))
    archive.rebuild(Inputs(spark, data_dir).table("solar_events"))
    return archive.read()


def resume_flare_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the flare archive for each series and year with no file, and report what was skipped or written."""
    inputs = Inputs(spark, data_dir)
    return (
        FlareArchive(Store.scratch(spark))
        .resume(inputs.table("solar_events"), inputs.raw.flare_files())
        .report
    )
