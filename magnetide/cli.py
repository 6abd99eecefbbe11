"""Run the storm-forecasting jobs on an input folder and a store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from magnetide.domain import FIRST_TIME, LAST_TIME, SERIES_HOUR_KEY
from magnetide.models.ensemble import DEFAULT_SETTINGS, BoostingSettings
from magnetide.models.registry import load_model
from magnetide.plans import (
    experiments,
    promotion,
    quality,
    recalibration,
    refresh,
    serving,
    training,
)
from magnetide.plans.chain import ForecastPipeline
from magnetide.plans.flare_archive import FlareArchive
from magnetide.plans.ingest import SOURCES, LandingZone
from magnetide.plans.master import LatestFeatureCache, get_master_table, write_master
from magnetide.plans.readings import deduplicate_wind_lines
from magnetide.queries.catalog import get_all_queries
from magnetide.queries.inputs import Inputs
from magnetide.session import get_session
from magnetide.sources.raw import RawSources
from magnetide.sources.store import Store
from magnetide.streaming import catalogs, forecasts, live, wind
from magnetide.streaming.jobs import StreamJob
from magnetide.streaming.master import build_master_table_job

log = logging.getLogger(__name__)

RAW_SOURCE_DESCRIPTIONS = {
    "wind": "the wind archive",
    "cmes": "the CME catalog",
    "flares": "the folder of flare files",
}
EXPERIMENTS = {
    "horizons": experiments.train_horizon_models,
    "untouched-test": experiments.evaluate_on_untouched_test,
    "backtest": experiments.walk_forward_backtest,
    "tune": experiments.tune_model_settings,
    "ablation": experiments.source_ablation,
    "per-series": experiments.train_per_series,
}
STREAMS: dict[str, Callable[[Inputs, Store], StreamJob]] = {
    "wind": lambda inputs, store: wind.build_wind_ingest_job(
        inputs.stream("wind_lines"), store
    ),
    "readings": lambda inputs, store: wind.build_current_readings_job(
        inputs.stream("wind_feed"), store
    ),
    "episodes": lambda inputs, store: wind.build_storm_episodes_job(
        inputs.stream("wind_feed"), store
    ),
    "cme-hourly": lambda inputs, store: catalogs.cme_hourly(
        inputs.stream("cme_lines"), store
    ),
    "countdown": lambda inputs, store: catalogs.arrival_countdown(
        inputs.stream("cme_lines"), store
    ),
    "flare-rolling": lambda inputs, store: catalogs.build_flare_rolling_job(
        inputs.stream("solar_events"), store
    ),
    "outcomes": lambda inputs, store: forecasts.build_forecast_outcomes_job(
        inputs.stream("forecast_log"), inputs.stream("wind_feed"), store
    ),
    "grid-alerts": lambda inputs, store: forecasts.grid_alerts(
        inputs.stream("forecast_log"), inputs.table("grid_sites"), store
    ),
    "live": lambda inputs, store: live.build_live_forecast_job(
        inputs.stream("wind_feed"), inputs.cmes(), inputs.flares(), store
    ),
    "master": lambda inputs, store: build_master_table_job(
        inputs.stream("wind_lines"),
        inputs.stream("cme_lines"),
        inputs.stream("flare_files"),
        store,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("magnetide").setLevel(logging.INFO)
    try:
        return args.command(SparkSession.getActiveSession() or get_session(), args) or 0
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """land raw sources as typed tables"""
    landing = LandingZone(Store(spark, args.store))
    failures = landing.ingest(_resolve_raw_sources(spark, args), args.source)
    landing.inventory().show(args.rows)
    return int(bool(failures))


def _archive_flares(spark: SparkSession, args: argparse.Namespace) -> int:
    """add the years that are missing to the yearly flare archive"""
    inputs = Inputs(spark, args.input)
    archive = FlareArchive(Store(spark, args.store), args.first_year, args.last_year)
    result = archive.resume(inputs.table("solar_events"), inputs.raw.flare_files())
    result.report.show(args.rows)
    return int(bool(result.failures))


def _master(spark: SparkSession, args: argparse.Namespace) -> None:
    """build the master table from the landed tables"""
    store = Store(spark, args.store)
    sources = LandingZone(store).typed_sources()
    lines = deduplicate_wind_lines(sources.wind.select("line_id", *SERIES_HOUR_KEY))
    store.write_reports({"repeated_hours": quality.repeated_hours(lines)})
    log.info(
        "The master table has %d rows.",
        write_master(sources, store, args.format).count(),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """bring the master table up to date with the landed tables and the feed"""
    store = Store(spark, args.store)
    refresh.refresh_from_landing(store, Inputs(spark, args.input).feed_readings())
    log.info("The master table has %d rows.", get_master_table(store).read().count())


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """train, save and evaluate the classifier"""
    if args.csv:
        training.train_from_csv(Store(spark, args.store), args.csv, _settings(args))
    else:
        training.train_and_evaluate(Store(spark, args.store), _settings(args))
    _reports(spark, args)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """retrain after a refresh, and replace the saved model if the new one is better"""
    store = Store(spark, args.store)
    promotion.retrain_and_promote(store)
    store.report("promotion").read().show()


def _recalibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """learn what the logged probabilities meant, and store the later forecasts as corrected"""
    inputs = Inputs(spark, args.input)
    store = Store(spark, args.store)
    recalibration.recalibrate_forecasts(
        store, inputs.current_forecasts(), inputs.feed_readings(["kp"])
    ).show(args.rows)


def _experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """train and compare variations of the classifier"""
    EXPERIMENTS[args.name](Store(spark, args.store), settings=_settings(args)).show(
        args.rows
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """show the stored reports"""
    for name, report in Store(spark, args.store).reports().items():
        print(name)
        report.show(args.rows, truncate=False)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the store's folders that new readers no longer need"""
    for table in Store(spark, args.store).tables():
        for folder in table.superseded():
            print(folder)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish each series' newest forecast, with its risk level and status, as JSON"""
    monitors = Inputs(spark, args.input).table("monitors") if args.input else None
    serving.publish_forecast_records(Store(spark, args.store), monitors, args.csv).show(
        args.rows
    )


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """store what pushes each series' newest forecast up or down"""
    store = Store(spark, args.store)
    store.keep(
        "explanations",
        serving.explain_latest_scores(
            LatestFeatureCache(store).read(), load_model(store)
        ),
    ).show(args.rows)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """go from raw files to risk levels; after a stop, start it again to resume"""
    chain = ForecastPipeline(
        _resolve_raw_sources(spark, args),
        Store(spark, args.store),
        args.run_name,
        _settings(args),
    )
    chain.run()
    chain.summary().show(args.rows)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """keep a table current from input that keeps landing"""
    job = STREAMS[args.name](Inputs(spark, args.input), Store(spark, args.store))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up().show(args.rows)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made query"""
    result = get_all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _resolve_raw_sources(spark: SparkSession, args: argparse.Namespace) -> RawSources:
    elsewhere = {
        name: path for name in RAW_SOURCE_DESCRIPTIONS if (path := getattr(args, name))
    }
    return replace(RawSources.in_folder(spark, args.input), **elsewhere)


def _settings(args: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{name: getattr(args, name) for name in asdict(DEFAULT_SETTINGS)}
    )


def _build_parser() -> argparse.ArgumentParser:
    inputs, raw, store, model, csv = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    csv.add_argument(
        "--csv",
        metavar="PATH",
        help="a master CSV file or folder to use instead of the stored table",
    )
    inputs.add_argument(
        "--input", required=True, help="folder of input tables or landed files"
    )
    store.add_argument(
        "--store", required=True, help="folder of tables, models and reports"
    )
    for name, source in RAW_SOURCE_DESCRIPTIONS.items():
        raw.add_argument(
            f"--{name}",
            metavar="PATH",
            help=f"{source}, if it is not in its usual place",
        )
    for name, default in asdict(DEFAULT_SETTINGS).items():
        option = "--" + name.replace("_", "-")
        model.add_argument(
            option,
            type=type(default),
            default=default,
            help="of the model; %(default)s by default",
        )

    parser = argparse.ArgumentParser(prog="magnetide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, parents=shared, help=command.__doc__, description=command.__doc__
        )
        options.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to show"
        )
        options.set_defaults(command=command)
        return options

    add(_run, inputs, raw, store, model).add_argument(
        "--run-name", default="first", help="a new name starts afresh"
    )
    add(_ingest, inputs, raw, store).add_argument(
        "--source",
        action="append",
        choices=SOURCES,
        default=[],
        help="may be repeated; all if left out",
    )
    archive = add(_archive_flares, inputs, store)
    archive.add_argument("--first-year", type=int, default=FIRST_TIME.year)
    archive.add_argument("--last-year", type=int, default=LAST_TIME.year)
    add(_master, store).add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    add(_refresh, inputs, store)
    add(_train, store, model, csv)
    add(_promote, store)
    add(_recalibrate, inputs, store)
    add(_experiment, store, model).add_argument("name", choices=EXPERIMENTS)
    add(_reports, store)
    add(_superseded, store)
    add(_forecast, store, csv).add_argument(
        "--input", help="folder with a register of further series to publish"
    )
    add(_explain, store)
    stream = add(_stream, inputs, store)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    query = add(_query, inputs)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser
