"""Command-line entry point: ``python -m wattloom JOB --tables FOLDER --output FOLDER``.

A job's options are derived from its function signature. Each input table is read from ``--tables``, from its own
Parquet path, or from raw files. Optional tables are read only when their path is given explicitly.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom import queries
from wattloom.plans import daily, ingest, serving, training, twin, versions
from wattloom.plans.output import JobOutput
from wattloom.session import build_session
from wattloom.sources.model_store import read_model_store
from wattloom.sources.property_tables import read_listener_tables, read_property_folder
from wattloom.sources.registries import read_registry_folder
from wattloom.sources.series_files import read_export_folder
from wattloom.sources.tables import (
    OPTIONAL_SCHEMAS,
    SCHEMAS,
    resolve_schema,
    read_csv_table,
    read_daily_csv,
    read_json_table,
    get_table_path,
)
from wattloom.streaming import feed, listener, requests
from wattloom.streaming.job import StreamJob, read_inbox_stream

INPUT_SCHEMAS = SCHEMAS | OPTIONAL_SCHEMAS

BATCH_JOBS: dict[str, Callable] = {
    "ingest-exports": ingest.ingest_exports,
    "quarantine-lines": ingest.quarantine_export_lines,
    "validate-properties": ingest.validate_property_tables,
    "sequence-readings": ingest.sequence_readings,
    "load-registries": ingest.load_registries,
    "bootstrap-twin": twin.bootstrap_twin,
    "merge-catalog": twin.merge_catalog,
    "categorise-twin": twin.categorise_twin,
    "describe-places": twin.describe_places,
    "verify-links": twin.verify_links,
    "subscribe": twin.subscribe,
    "replay-exports": twin.replay_exports,
    "merge-updates": twin.merge_updates,
    "build-daily": daily.build_daily_table,
    "exports-to-daily": daily.exports_to_daily_table,
    "refresh-daily": daily.refresh_daily_table,
    "reconcile-days": daily.reconcile_days,
    "clean-daily": daily.clean_daily_table,
    "widen-site": daily.widen_site,
    "export-daily-csv": daily.export_daily_csv,
    "build-features": training.build_feature_table,
    "fit-scalers": training.fit_site_scalers,
    "train-shared": training.train_shared_registries,
    "clean-and-train": training.clean_and_train,
    "retrain": training.retrain_from_readings,
    "train-sites": training.train_site_registries,
    "train-rooms": training.train_room_models,
    "exports-to-models": training.exports_to_trained_models,
    "train-temperature": training.train_temperature_model,
    "train-occupancy-energy": training.train_occupancy_energy_chain,
    "refresh-metrics": training.refresh_metrics,
    "answer-requests": serving.answer_requests,
    "answer-from-feed": serving.answer_from_feed,
    "answer-formulas": serving.answer_with_formulas,
    "answer-mixed": serving.answer_with_mixed_models,
    "explain-requests": serving.explain_requests,
    "explain-formulas": serving.explain_formulas,
    "explain-mixed": serving.explain_mixed_models,
    "backfill": serving.backfill_predictions,
    "predict-from-readings": serving.predict_from_readings,
    "list-versions": versions.list_versions,
    "compare-versions": versions.compare_versions,
    "restore-version": versions.restore_version,
}

# Each of these jobs takes the streaming DataFrame as its first argument.
STREAMING_JOBS: dict[str, Callable] = {
    "stream-exports": feed.export_events,
    "stream-latest-state": feed.latest_state,
    "stream-twin": feed.twin_updates,
    "stream-daily-last": feed.daily_last,
    "stream-closed-days": feed.closed_days,
    "stream-bucket-means": feed.bucket_means,
    "stream-alerts": feed.outlier_alerts,
    "stream-notify": feed.change_notifications,
    "stream-listen": listener.export_properties,
    "stream-distinct-readings": listener.distinct_readings,
    "stream-counters": listener.counters,
    "stream-requests": requests.serve_requests,
}

# Alternative input formats, as table name -> {CLI option for the path: reader}.
RAW_INPUT_READERS: dict[str, dict[str, Callable]] = {
    "series_files": {"exports": read_export_folder},
    "property_rows": {
        "property_csv": read_property_folder,
        "listener_tables": read_listener_tables,
    },
    "series_catalog": {"catalog_csv": partial(read_csv_table, name="series_catalog")},
    "site_days": {"daily_csv": read_daily_csv},
    "fallback_defaults": {
        "defaults_csv": partial(read_csv_table, name="fallback_defaults")
    },
    "twin_subscriptions": {
        "subscriptions_json": partial(read_json_table, name="twin_subscriptions")
    },
    "prediction_requests": {
        "requests_json": partial(read_json_table, name="prediction_requests")
    },
    "registries": {"registry_files": read_registry_folder},
    "formula_registry": {"registry_file": read_registry_folder},
    "place_properties": {
        "places_csv": partial(read_csv_table, name="place_properties")
    },
    "model_files": {"saved_models": read_model_store},
}


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`wattloom.queries`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.endswith("_sql")
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    """Run one job or query. A batch job prints its report as a line of JSON."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    for table in set(options) & set(SCHEMAS):
        if not any(
            options[source]
            for source in ("tables", table, *RAW_INPUT_READERS.get(table, ()))
        ):
            parser.error(f"give --tables or {_to_flag(table)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    spark = build_session(
        options["master"], dict(setting.split("=", 1) for setting in options["conf"])
    )
    if options["job"] in BATCH_JOBS:
        print(
            json.dumps(
                _call_job(
                    spark, BATCH_JOBS[options["job"]], options, streaming=False
                ).report
            )
        )
    elif options["job"] in STREAMING_JOBS:
        stream_job = _call_job(
            spark, STREAMING_JOBS[options["job"]], options, streaming=True
        )
        if options["every"]:
            stream_job.start(options["every"]).awaitTermination()
        else:
            stream_job.catch_up()
    else:
        query = get_queries_by_name()[options["name"]]
        result_df = query(
            spark,
            options["tables"],
            **_parse_query_parameters(parser, query, options["set"]),
        )
        if options["output"]:
            JobOutput(options["output"], result_df).write(options["name"], result_df)
        else:
            result_df.show(truncate=False)


def _call_job(
    spark: SparkSession, job: Callable, options: dict, *, streaming: bool
) -> JobOutput | StreamJob:
    args = [
        (
            _read(spark, name, options, as_stream=streaming and position == 0)
            if name in INPUT_SCHEMAS
            else options[name]
        )
        for position, name in enumerate(inspect.signature(job).parameters)
    ]
    return job(*args)


def _read(
    spark: SparkSession, table: str, options: dict, as_stream: bool
) -> DataFrame | None:
    for option, reader in RAW_INPUT_READERS.get(table, {}).items():
        if options[option]:
            return (
                reader(spark, options[option], streaming=True)
                if as_stream
                else reader(spark, options[option])
            )
    if table in OPTIONAL_SCHEMAS and not options[table]:
        return None
    path = options[table] or get_table_path(options["tables"], table)
    if as_stream:
        return read_inbox_stream(spark, path, table)
    # The daily table's columns depend on its buildings, so infer the schema.
    if table == "site_days":
        return spark.read.parquet(path)
    schema = (
        resolve_schema(spark, path, table) if table in SCHEMAS else INPUT_SCHEMAS[table]
    )
    return spark.read.schema(schema).parquet(path)


def _parse_query_parameters(
    parser: argparse.ArgumentParser, query: Callable, settings: list[str]
) -> dict:
    """Parse ``NAME=VALUE`` settings into keyword arguments.

    Tuple parameters are comma-separated. An empty value becomes None, or an empty tuple for a tuple parameter.
    """
    defaults, kwargs = query.__kwdefaults__ or {}, {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            parser.error(
                f"{query.__name__} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        kwargs[name] = (
            tuple(filter(None, value.split(",")))
            if isinstance(defaults[name], tuple)
            else value or None
        )
    return kwargs


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _docstring_summary(function: Callable) -> str:
    return (
        inspect.getdoc(getattr(function, "func", function))
        .splitlines()[0]
        .replace("``", "")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Building telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command_name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        subparser = subparsers.add_parser(
            command_name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        subparser.add_argument(
            "--tables", metavar="FOLDER", help="holds the inputs as <table>.parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        if command_name in STREAMING_JOBS:
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running; otherwise catch up and stop",
            )
    _add_query_arguments(
        subparsers.add_parser(
            "query", help="Show or store the result of a ready-made query."
        )
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    queries_by_name = dict(sorted(get_queries_by_name().items()))
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:<34}{_docstring_summary(query)}"
        for name, query in queries_by_name.items()
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--tables",
        metavar="FOLDER",
        required=True,
        help="holds the inputs as <table>.parquet",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="store the result here instead of showing its first rows",
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_flag(parameter.name)
    if parameter.name in INPUT_SCHEMAS:
        input_group = parser.add_mutually_exclusive_group()
        input_group.add_argument(
            flag,
            metavar="PATH",
            help="this input as Parquet; for a stream, the folder where it arrives",
        )
        for option, reader in RAW_INPUT_READERS.get(parameter.name, {}).items():
            input_group.add_argument(
                _to_flag(option), metavar="PATH", help=_docstring_summary(reader)
            )
    elif parameter.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = int if parameter.annotation.startswith("int") else str
        parser.add_argument(
            flag,
            type=arg_type,
            default=parameter.default,
            required=parameter.default is parameter.empty,
        )
