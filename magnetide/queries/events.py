"""Queries for flares and coronal mass ejections (CMEs)."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.plans import catalogs, readings
from magnetide.queries.inputs import Inputs
from magnetide.sources.flares import select_events, with_time_and_flux


def flare_class_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog event's start time and the X-ray flux of its flare class."""
    events_df = Inputs(spark, data_dir).table("solar_events")
    deduplicated_df = events_df.select(
        "event_id", "series_id", "event_starttime", "fl_goeschcls"
    ).distinct()
    return with_time_and_flux(deduplicated_df).select(
        "event_id", "series_id", "datetime", "flare_energy"
    )


def cme_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CMEs onto a complete hourly grid: maximum speed, halo count and total count."""
    return catalogs.build_cme_grid(Inputs(spark, data_dir).cmes())


def flare_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flares onto a complete hourly grid: total flux and count."""
    return catalogs.build_flare_grid(Inputs(spark, data_dir).flares())


def cme_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each CME's travel time and arrival at Earth."""
    return catalogs.with_arrival_estimates(
        Inputs(spark, data_dir).cmes().drop("cme_halo")
    )


def arrival_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours until the next in-transit CME arrives, for each series and hour."""
    inputs = Inputs(spark, data_dir)
    return catalogs.with_countdown(
        readings.build_series_grid(inputs.wind(columns=())), inputs.cmes()
    )


def flare_cme_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each CME to the flares that began in the two hours up to its launch."""
    inputs = Inputs(spark, data_dir)
    return catalogs.summarize_flares_before_launch(inputs.cmes(), inputs.flares())


def cme_overtaking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CMEs that overtake one another in transit."""
    return catalogs.group_overtaking_cmes(Inputs(spark, data_dir).cmes())


def approx_active_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of flaring solar regions, per year and overall."""
    return catalogs.summarize_active_regions(
        select_events(Inputs(spark, data_dir).table("solar_events"))
    )
