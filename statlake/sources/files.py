"""File ingestion: landed API responses, worker logs and the JSON catalog.

The collector writes its responses to a landing directory as JSON Lines. This module also contains
the job that compacts a table's many small loads into a few large files.
"""

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)

from statlake.functions.names import dataset_suffix
from statlake.functions.replies import parse_body
from statlake.operators.ordering import number_rows
from statlake.sources.folders import (
    TablePaths,
    ensure_checkpoint_dir,
    part_of,
    new_scratch_path,
)
from statlake.sources.key_index import refresh_index_after_write
from statlake.sources.partitions import LARGE_TABLES, with_part
from statlake.sources.schemas import (
    API_RESPONSES_SCHEMA,
    ENDPOINTS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
    QUARANTINED_RESPONSES_SCHEMA,
)
from statlake.sources.stored_files import file_path

# The corrupt record column, `broken_line`, holds the raw text of lines that don't match the schema.
LANDED_LINES_SCHEMA = f"{API_RESPONSES_SCHEMA}, broken_line string"
LANDING_OPTIONS = {
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "broken_line",
    "maxStringLen": str(2**31 - 1),
}

# The catalog may refer to a master table by its entity name instead of its id column.
MASTER_ALIASES = {"games": "game_id", "players": "player_id", "teams": "team_id"}


def is_response() -> Column:
    """Return whether a landed line matches the schema and has the fields that identify its call."""
    return (
        col("broken_line").isNull()
        & col("response_id").isNotNull()
        & col("fetched_at").isNotNull()
        & col("league_name").isNotNull()
        & col("endpoint_name").isNotNull()
    )


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the JSON lines in a landing directory and add a `source_file` column.

    The collector creates the directory on its first response, so a missing one is treated as empty.
    """
    reader = spark.read.schema(LANDED_LINES_SCHEMA).options(**LANDING_OPTIONS)
    try:
        lines = reader.json(landing_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = reader.json([])
    return lines.withColumn("source_file", col("_metadata.file_path"))


def inspect_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str,
) -> DataFrame:
    """List each landed response's datasets and their shapes, and quarantine malformed records.

    `landed_datasets` gets one row per dataset, or one per response that is unparseable or has no
    datasets. Redelivered responses are deduplicated, keeping the source file that sorts first.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    quarantine = spark.read.schema(QUARANTINED_RESPONSES_SCHEMA).parquet(
        *paths["quarantined_responses"]
    )
    lines = read_landed_lines(spark, landing_dir)

    def get_shape(dataset: Column) -> Column:
        column_count = size(dataset["headers"])
        ragged_rows = F.filter(dataset["rows"], lambda row: size(row) != column_count)
        return struct(
            column_count.alias("column_count"),
            size(dataset["rows"]).cast("bigint").alias("row_count"),
            size(ragged_rows).cast("bigint").alias("ragged_rows"),
        )

    # Checkpoint so that the directory is read only once. For parsed bodies, keep only the shapes.
    inspected = (
        lines.withColumn("is_response", is_response())
        .withColumn("datasets", parse_body(when(col("is_response"), col("body"))))
        .withColumn("shapes", transform("datasets", get_shape))
        .withColumn("body", when(col("datasets").isNull(), col("body")))
        .drop("datasets")
        .checkpoint()
    )
    malformed_lines = inspected.filter(~col("is_response")).select(*lines.columns)
    malformed_lines.write.parquet(paths.new_load("quarantined_lines", "snapshot"))

    response_cols = [name for name in quarantine.columns if name != "source_file"]
    responses = (
        inspected.filter(col("is_response") & (isnotnull("shapes") | isnotnull("body")))
        .groupBy(*response_cols, "shapes")
        .agg(F.min("source_file").alias("source_file"))
    )
    (
        responses.filter(col("shapes").isNull())
        .join(quarantine, "response_id", "left_anti")
        .select(*quarantine.columns)
        .write.parquet(paths.new_load("quarantined_responses", "append"))
    )

    status = (
        when(col("shapes").isNull(), "unreadable")
        .when(col("shape").isNull(), "no_datasets")
        .when(col("shape.row_count") == 0, "empty")
        .otherwise("ok")
    )
    datasets = responses.select(
        "*", posexplode_outer("shapes").alias("dataset_pos", "shape")
    )
    inventory = datasets.select(
        "response_id",
        "dataset_pos",
        "endpoint_name",
        status.alias("status"),
        dataset_suffix(col("dataset_pos")).alias("suffix"),
        "shape.*",
        "source_file",
    )
    target = paths.new_load("landed_datasets", "snapshot")
    inventory.write.parquet(target)
    return spark.read.schema(inventory.schema).parquet(target)


def import_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str,
) -> DataFrame:
    """Append new responses from a landing directory to api_responses for downstream jobs."""
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    new_responses = (
        read_landed_lines(spark, landing_dir)
        .filter(is_response())
        .select(*responses.columns)
        .dropDuplicates(["response_id"])
        .join(responses.select("response_id").distinct(), "response_id", "left_anti")
    )
    target = paths.new_load("api_responses", "append")
    new_responses.write.parquet(target)
    return spark.read.schema(API_RESPONSES_SCHEMA).parquet(target)


def import_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, log_dir: str
) -> DataFrame:
    """Replace worker_logs with the lines of the files `<log_dir>/<worker>/<name>.log`.

    A large file is split into blocks that are read by separate tasks. Line order is restored by
    sorting on the block offset and the position within the block.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    raw_logs = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.log"
    ).text(log_dir)

    lines = raw_logs.select(
        url_decode(element_at(split("_metadata.file_path", "/"), -2)).alias(
            "worker_ip"
        ),
        col("_metadata.file_name").alias("log_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("log_line"),
    )
    numbered = number_rows(
        lines, ["worker_ip", "log_name"], ["block", "place"], "line_no"
    )
    worker_logs = numbered.select("worker_ip", "log_name", "line_no", "log_line")
    worker_logs.write.parquet(paths.new_load("worker_logs", "snapshot"))
    return worker_logs


def import_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoints_file: str,
    leagues_file: str,
) -> DataFrame:
    """Replace the `endpoints` and `leagues` tables with the contents of hand-edited JSON files.

    `endpoints_file` is `{"endpoints": {NAME: SETTINGS, ...}}`, in catalog order, with settings named
    after the table's columns. `parameters` maps names to sources, and `expected_data` maps dataset
    names to headers. `leagues_file` lists each league's name, id, full_name, season_format and
    start_year.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    endpoints = json.loads(Path(endpoints_file).read_text(encoding="utf-8"))[
        "endpoints"
    ]
    leagues = json.loads(Path(leagues_file).read_text(encoding="utf-8"))

    endpoint_rows = [
        {
            **settings,
            "endpoint_name": name,
            "catalog_pos": position,
            "master": MASTER_ALIASES.get(
                settings.get("master"), settings.get("master")
            ),
            "param_sources": [
                (key, str(src)) for key, src in settings.get("parameters", {}).items()
            ],
            "expected_data": list(settings.get("expected_data", {}).items()),
        }
        for position, (name, settings) in enumerate(endpoints.items())
    ]
    league_rows = [
        {**row, "league_name": row["name"], "league_id": row["id"]} for row in leagues
    ]

    catalog = spark.createDataFrame(endpoint_rows, ENDPOINTS_SCHEMA)
    leagues_df = spark.createDataFrame(league_rows, LEAGUES_SCHEMA)
    catalog.write.parquet(paths.new_load("endpoints", "snapshot"))
    leagues_df.write.parquet(paths.new_load("leagues", "snapshot"))
    return catalog


def compact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    cluster_by: Sequence[str] = (),
    log_keys: Sequence[str] = (),
) -> DataFrame:
    """Compact a table's many small loads into one. The table must have no concurrent writers.

    Sorting by `cluster_by` enables data skipping for filters on those columns. For a streaming
    changelog table, `log_keys` also deduplicates to each key's record from its latest batch. A
    partitioned table stays partitioned, and appended rows are merged into their partitions.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    if not paths[table]:
        raise FileNotFoundError(f"No table {table} in {data_dir}")
    if table == "key_index":
        raise ValueError(
            "The key index is always one load, and must stay in its buckets"
        )
    df = spark.read.option("mergeSchema", True).parquet(*paths[table])

    if log_keys:
        latest_entry = max_by(struct(*df.columns), "batch_id").alias("entry")
        df = df.groupBy(*log_keys).agg(latest_entry).select("entry.*")

    schema, partition_cols = df.schema, []
    if any(map(part_of, paths[table])) and table in LARGE_TABLES:
        master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
            *paths["master_games"]
        )
        df = with_part(df, master_games)
        partition_cols = ["part"]
    elif any(map(part_of, paths[table])):
        source_partition = regexp_extract(file_path(), r"/part=([^/]*)/[^/]*\z", 1)
        df = df.withColumn("part", source_partition)
        partition_cols = ["part"]

    if cluster_by:
        # The row hash acts as a salt, so a hot key can be split across range partitions.
        sort_keys = [*partition_cols, *cluster_by, xxhash64(*schema.names)]
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    else:
        df = df.hint("rebalance", *partition_cols)

    target = paths.new_load(table, "part=" if partition_cols else "snapshot")
    df.write.partitionBy(partition_cols).parquet(target)
    refresh_index_after_write(paths, table)
    return spark.read.schema(schema).parquet(target).drop(*partition_cols)
