"""Command-line interface: ``python -m airshed <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airshed.errors import AirshedError
from airshed.functions.utc import as_utc
from airshed.jobs import (
    cycle,
    dashboard,
    exploration,
    inference,
    ingest,
    intake,
    monitoring,
    store,
    study,
    train,
)
from airshed.jobs.retention import list_superseded
from airshed.plans.catalogue import QUERIES
from airshed.session import build_session
from airshed.settings import BACKFILL_DAYS
from airshed.sources.exports import FORMATS
from airshed.sources.lake import Lake
from airshed.streaming.matching import WeatherMatch
from airshed.streaming.payloads import ContinuousIngest, PollutionEntries
from airshed.streaming.readings import (
    DailyIndex,
    FirstReadings,
    HourlyMeans,
    ReadingsUpsert,
)
from airshed.streaming.windows import WindowFeatures

# Maps each command to its job function and the options passed as keyword arguments after the lake.
JOBS: dict[str, tuple[Callable, Sequence[str]]] = {
    "validate": (intake.run_validation, ()),
    "backfill": (ingest.run_backfill, ("clock", "days")),
    "ingest": (ingest.run_hourly_ingest, ("clock", "fetched_since")),
    "replay": (ingest.run_replay, ("first_clock", "last_clock")),
    "catch-up": (ingest.run_catch_up, ()),
    "upsert-readings": (store.run_readings_upsert, ()),
    "import": (store.run_import, ("source", "file_format", "city")),
    "export": (store.run_export, ("output", "buckets")),
    "show-city": (store.load_city, ("city", "since")),
    "train": (train.run_training, ("clock",)),
    "train-cities": (train.run_city_training, ()),
    "register": (train.run_registration, ()),
    "promote": (train.run_promotion, ("clock",)),
    "forecast": (inference.run_inference, ("clock",)),
    "outlook": (inference.run_outlook, ("clock", "output")),
    "score": (inference.run_scoring, ("output",)),
    "dashboard": (dashboard.run_dashboard_refresh, ("clock", "output")),
    "monitor": (monitoring.run_monitoring, ("clock", "output")),
    "explore": (exploration.run_exploration, ("output",)),
    "study": (study.run_importance_study, ("output",)),
    "compare-importance": (study.run_importance_comparison, ("output",)),
    "cycle": (cycle.run_daily_cycle, ("clock",)),
    "superseded": (list_superseded, ("keep_versions",)),
}
STREAMS = {
    job.name: job
    for job in (
        ContinuousIngest,
        PollutionEntries,
        FirstReadings,
        ReadingsUpsert,
        HourlyMeans,
        DailyIndex,
        WeatherMatch,
        WindowFeatures,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark settings come from ``spark-submit`` or the Spark configuration files."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        result = options.run(options)
    except AirshedError as error:
        raise SystemExit(f"airshed: {error}") from error
    if isinstance(result, DataFrame):
        result.show(truncate=30)
    elif isinstance(result, list):
        sys.stdout.writelines(f"{line}\n" for line in result)


def _run_job(options: argparse.Namespace) -> object:
    job, option_names = JOBS[options.command]
    return job(
        _build_lake(options), **{name: getattr(options, name) for name in option_names}
    )


def _run_stream(options: argparse.Namespace) -> None:
    STREAMS[options.name](_build_lake(options)).start(options.every).awaitTermination()


def _run_query(options: argparse.Namespace) -> DataFrame | None:
    query = QUERIES[options.name]
    option_names = {"clock", "model_folder"} & set(inspect.signature(query).parameters)
    result_df = query(
        _get_session(),
        options.landing,
        **{name: getattr(options, name) for name in option_names},
    )
    return result_df.write.parquet(options.output) if options.output else result_df


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:27}{_docstring_summary(query)}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_lake(options: argparse.Namespace) -> Lake:
    return Lake(
        _get_session(),
        options.landing,
        options.warehouse,
        options.store,
        options.registry,
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    current_hour = datetime.now(timezone.utc).replace(minute=0, second=0, microsecond=0)
    option_specs = {
        "landing": {
            "required": True,
            "help": "folder of the landed tables; it is only read",
        },
        "warehouse": {
            "required": True,
            "help": "folder of everything that the jobs write",
        },
        "store": {"help": "folder of the feature store, if not in the warehouse"},
        "registry": {"help": "folder of the model registry, if not in the warehouse"},
        "output": {"help": "folder for the result"},
        "source": {"required": True, "help": "file or folder of the exported series"},
        "file_format": {
            "choices": FORMATS,
            "default": FORMATS[0],
            "help": "JSON lines, or CSV with a header",
        },
        "city": {"help": "the city to show, or that of imported rows which name none"},
        "since": {
            "type": _parse_timestamp,
            "help": "ISO time of the first row to show",
        },
        "buckets": {
            "type": int,
            "default": store.EXPORT_BUCKETS,
            "help": "how many folders to hash the cities into",
        },
        "keep_versions": {
            "type": int,
            "default": 2,
            "help": "how many versions of each table must stay readable",
        },
        "model_folder": {
            "help": "new folder in which a forecaster's query saves its model"
        },
        "clock": {
            "type": _parse_timestamp,
            "default": current_hour,
            "help": "ISO time to run as of; default: the current hour",
        },
        "first_clock": {
            "type": _parse_timestamp,
            "required": True,
            "help": "ISO time of the first missed run",
        },
        "last_clock": {
            "type": _parse_timestamp,
            "default": current_hour,
            "help": "ISO time of the last missed run",
        },
        "fetched_since": {
            "type": _parse_timestamp,
            "help": "skip the payloads fetched before this ISO time",
        },
        "days": {
            "type": int,
            "default": BACKFILL_DAYS,
            "help": "how many days to rebuild",
        },
        "every": {
            "help": "keep running and look for new files at this interval, such as '1 minute'"
        },
    }
    path_options = ("landing", "warehouse", "store", "registry")
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality features, forecasts and reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler: Callable, option_names: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **option_specs[option]
            )
        return subparser

    for name, (job, option_names) in JOBS.items():
        add_command(
            name, _docstring_summary(job), _run_job, (*path_options, *option_names)
        )
    add_command(
        "stream", "Run a streaming job.", _run_stream, (*path_options, "every")
    ).add_argument("name", choices=STREAMS)
    query_options = ("landing", "clock", "output", "model_folder")
    query_parser = add_command(
        "query", "Run a named query over the landed tables.", _run_query, query_options
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    add_command("queries", "List the named queries.", _list_queries, ())
    return parser
