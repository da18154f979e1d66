"""Command-line interface: `python -m statlake JOB DATA_DIR [OPTIONS]`.

Each job is exposed as a subcommand, with its keyword-only arguments as options.
"""

import inspect
import json
import logging
import re
import time
import typing
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from types import UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnull

from statlake.analysis import history
from statlake.calls import failures, traffic
from statlake.fleet import jobs
from statlake.functions.catalog import CURRENT_SEASON
from statlake.ingest import (
    collection,
    layouts,
    open_columns,
    renames,
    stacked,
    validation,
)
from statlake.masters import batches, tables
from statlake.models import collector, games
from statlake.plans import backlog, dispatch, requests, workload
from statlake.quality import coverage, dependencies, linkage, shifts, soundness
from statlake.sources import files, key_index, partitions, relational, retention
from statlake.sources.folders import TablePaths
from statlake.sources.schemas import ENDPOINTS_SCHEMA
from statlake.streaming import collection as collection_streams
from statlake.streaming import fleet as fleet_streams

JOB_MODULES = [
    files,
    relational,
    partitions,
    key_index,
    retention,
    collection,
    stacked,
    layouts,
    open_columns,
    renames,
    validation,
    tables,
    batches,
    backlog,
    requests,
    dispatch,
    workload,
    coverage,
    soundness,
    linkage,
    shifts,
    dependencies,
    history,
    failures,
    traffic,
    jobs,
    collection_streams,
    fleet_streams,
    collector,
    games,
]

# A job is any public function whose first two parameters are `spark` and `data_dir`.
JOBS = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries and streams repeat theirs, so reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The tables compress about 30x, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Streaming state holds one row per game or API call, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The defaults of these options advance each October, once every league has started a new season.
DYNAMIC_SEASON_PARAMS = {"current_season", "until_season"}


def season(label: str) -> int:
    """Parse a season label and return its start year."""
    if not re.fullmatch(r"[0-9]{4}(-[0-9]{2})?", label):
        raise ArgumentTypeError(
            f"{label!r} is not a season label such as 2024-25 or 2024"
        )
    return int(label[:4])


def json_object(text: str) -> dict:
    """Parse an inline JSON object, or read one from a file to avoid exposing credentials."""
    return json.loads(
        text if text.startswith("{") else Path(text).read_text(encoding="utf-8")
    )


def _build_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the `add_argument` kwargs for a job parameter from its name and type annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    param_type = typing.get_origin(param_type) or param_type
    if param_type is bool:
        return {"action": "store_true"}
    if param_type is Sequence:
        return {"nargs": "+"}
    if parameter.name.endswith("_season"):
        return {"type": season, "metavar": "LABEL"}
    return {
        "type": {datetime: datetime.fromisoformat, Mapping: json_object}.get(
            param_type, param_type
        )
    }


def _format_default_help(parameter: inspect.Parameter) -> str | None:
    """Return help text for an option's default, or None if it is missing, falsy or multiline."""
    if parameter.name in ("as_of", *DYNAMIC_SEASON_PARAMS):
        return "the default follows the clock"
    default = parameter.default
    show_default = (
        default and default is not parameter.empty and "\n" not in str(default)
    )
    return f"default: {default}" if show_default else None


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's own defaults."""
    parser = ArgumentParser(
        prog="statlake", description="Load, plan and check a collection."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the collection's tables"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows of the result to print"
        )
        mode_group = subparser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--save", metavar="FOLDER", help="save the result in a new folder"
        )
        mode_group.add_argument(
            "--every", type=float, metavar="SECONDS", help="run again after a pause"
        )

        parameters = inspect.signature(job).parameters
        if "output_dir" in parameters:
            output_group = subparser.add_mutually_exclusive_group()
            output_group.add_argument(
                "--output-dir", help="write here instead of to the collection"
            )
            output_group.add_argument(
                "--dry-run", action="store_true", help="write to a scratch folder"
            )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=SUPPRESS,
                    help=_format_default_help(parameter),
                    **_build_argparse_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, now: datetime | None = None) -> int:
    """Run a job once or on an interval. `now` overrides the clock for time-based defaults."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("statlake").setLevel(logging.INFO)

    while (exit_code := _run_job(args, now)) == 0 and args.every is not None:
        time.sleep(args.every)
    return exit_code


def _run_job(args: Namespace, now: datetime | None) -> int:
    """Run the job once, print or save its result, and return the exit code."""
    parameters = inspect.signature(JOBS[args.job]).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "output_dir" in parameters and not args.dry_run:
        job_kwargs["output_dir"] = args.output_dir or args.data_dir

    now = job_kwargs.get("as_of") or now or datetime.now(UTC).replace(tzinfo=None)
    season_offset = now.year - (now.month < 10) - CURRENT_SEASON
    if "as_of" in parameters:
        job_kwargs["as_of"] = now
    for name in parameters.keys() & DYNAMIC_SEASON_PARAMS:
        job_kwargs.setdefault(name, parameters[name].default + season_offset)

    builder = SparkSession.builder.appName(f"statlake {args.job}").config(
        map=SPARK_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        if "endpoint" in job_kwargs:
            paths = TablePaths(spark, args.data_dir)
            catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
            if catalog.filter(col("endpoint_name") == args.endpoint).isEmpty():
                raise ValueError(f"Not in the endpoint catalog: {args.endpoint}")
        result = JOBS[args.job](spark, **job_kwargs)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"statlake: {error}") from error

    if args.save:
        result.write.parquet(args.save)
    elif args.job == "completeness_report":
        # This report has one row per league and endpoint and is always printed in full.
        result = result.orderBy("league_name", "section", "name").cache()
        result.show(result.count(), truncate=False)
        result.unpersist()
    else:
        result.show(args.rows, truncate=False)

    stage_failed = (
        args.job == "master_backfill" and result.filter(isnull("table_rows")).first()
    )
    return 1 if stage_failed else 0
