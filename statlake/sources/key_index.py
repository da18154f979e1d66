"""Index the request keys in game_stats and keyed_stats so that lookups avoid a full table scan.

The `key_index` table has one row per league and combination of key values, listing the endpoints
and datasets that contain it. It is bucketed and sorted by this `request` key, so gap detection can
join it without shuffling the index: only the expected keys are shuffled, once for all endpoints.

Three small metadata tables are committed atomically with it. `key_index_files` lists the indexed
files, `key_index_layout` records the catalog key columns it was built for, and `key_index_sources`
holds per-file statistics. Updates are therefore incremental: they read only new files and retract
the contributions of replaced files. A stale index is detected and ignored.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from statlake.functions.catalog import REQUEST_KEYS, planned_keys, required_keys
from statlake.operators.joins import flag_games
from statlake.operators.sizing import small_tasks, estimate_task_count
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import TABLE_SCHEMAS, ENDPOINTS_SCHEMA, GAME_STATS_SCHEMA
from statlake.sources.stored_files import collect_file_paths, file_id, list_files

log = logging.getLogger(__name__)

INDEXED_TABLES = ("game_stats", "keyed_stats")

# Each bucket is built by one task, so a new index uses the estimated task count for its per-file
# statistics as the bucket count. The index is rebucketed once that estimate doubles.
MIN_BUCKETS = 4

DATASET_STATS_SCHEMA = "endpoint_name string, dataset string, row_count bigint, last_collected_at timestamp_ntz"
KEY_INDEX_SCHEMA = f"request string, holdings array<struct<{DATASET_STATS_SCHEMA}>>"
SOURCES_SCHEMA = f"file_id bigint, request string, {DATASET_STATS_SCHEMA}"

# A file is either fully indexed, or indexed only for rows collected before `covered_until`.
COVERED_FILES_SCHEMA = "file_id bigint, covered_until string"
LAYOUT_SCHEMA = "buckets int, shapes string"

# Maps each endpoint to the sets of key columns it is indexed by.
EndpointKeySets = dict[str, list[list[str]]]


def serialize_request_key(keys: Sequence[str]) -> Column:
    """Serialize a row's league and `keys` as JSON, omitting null fields."""
    values = (
        col(key).cast(REQUEST_KEYS[key]).alias(key)
        for key in REQUEST_KEYS
        if key in keys
    )
    return to_json(struct("league_name", *values), {"ignoreNullFields": "true"})


def _endpoint_key_columns() -> Column:
    """Return an endpoint's key columns: only `game_id` if required, otherwise all required keys."""
    keys = array_intersect(lit(list(REQUEST_KEYS)), required_keys())
    return when(array_contains(keys, "game_id"), lit(["game_id"])).otherwise(keys)


def _get_endpoint_key_sets(paths: TablePaths) -> EndpointKeySets:
    """Return each endpoint's key columns and, if different, the keys used to plan its work."""
    catalog = paths.spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    rows = catalog.select(
        "endpoint_name", array_distinct(array(_endpoint_key_columns(), planned_keys()))
    )
    return {
        name: [keys for keys in key_sets if keys]
        for name, key_sets in sorted(rows.collect())
    }


def _list_stored_files(paths: TablePaths) -> DataFrame:
    files = [
        list_files(paths.spark, paths[table]).withColumn("table_name", lit(table))
        for table in INDEXED_TABLES
    ]
    return reduce(DataFrame.unionByName, files)


def _read_bucketed(spark: SparkSession, folder: str, buckets: int) -> DataFrame:
    """Read the saved index as a bucketed table.

    Spark reads bucketing metadata only from its catalog, so a table is registered temporarily.
    The query plan remains valid after the table is dropped.
    """
    temp_table = f"key_index_{uuid.uuid4().hex}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {temp_table} ({KEY_INDEX_SCHEMA}) USING parquet "
        f"CLUSTERED BY (request) SORTED BY (request) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def _write_bucketed(entries: DataFrame, folder: str, buckets: int) -> None:
    temp_table = f"key_index_{uuid.uuid4().hex}"
    writer = entries.write.bucketBy(buckets, "request").sortBy("request")
    writer.saveAsTable(temp_table, format="parquet", path=folder)
    entries.sparkSession.sql(f"DROP TABLE {temp_table}")


@dataclass(frozen=True)
class KeyIndex:
    """A key index validated against the stored tables and the catalog."""

    entries: DataFrame
    shapes: EndpointKeySets

    def covers(self, endpoints: Sequence[str], keys: Sequence[str]) -> bool:
        """Return whether all `endpoints` are indexed by the given key columns."""
        return all(
            list(keys) in self.shapes.get(endpoint, []) for endpoint in endpoints
        )

    def holders(
        self, requests: DataFrame, keys: Sequence[str], dataset: str | None
    ) -> DataFrame:
        """Add a `holders` column listing the endpoints that have data for each request's keys.

        Only `dataset` is checked, or all datasets if it is None.
        """
        dataset_stats = col("holdings")
        if dataset is not None:
            dataset_stats = F.filter(
                dataset_stats, lambda stats: stats["dataset"] == dataset
            )
        matched_endpoints = coalesce(dataset_stats["endpoint_name"], array()).alias(
            "holders"
        )
        return (
            requests.withColumn("request", serialize_request_key(keys))
            .join(self.entries.hint("merge"), "request", "left")
            .select(*requests.columns, matched_endpoints)
        )

    def missing(
        self,
        requests: DataFrame,
        keys: Sequence[str],
        endpoints: Sequence[str],
        dataset: str | None,
    ) -> DataFrame:
        """Return one row per request and `endpoint_name` that has no data for the request's keys.

        Only `dataset` is checked, or all datasets if it is None.
        """
        missing_endpoints = array_except(
            lit(list(endpoints)).cast("array<string>"), "holders"
        )
        joined = self.holders(requests, keys, dataset)
        return joined.select(
            *requests.columns, explode(missing_endpoints).alias("endpoint_name")
        )


def load_current_index(paths: TablePaths) -> KeyIndex | None:
    """Load the saved index, or return None if it is missing or stale."""
    if not paths["key_index"]:
        return None
    spark = paths.spark
    key_sets = _get_endpoint_key_sets(paths)
    layout = (
        spark.read.schema(LAYOUT_SCHEMA).parquet(*paths["key_index_layout"]).first()
    )
    indexed_files = spark.read.schema(COVERED_FILES_SCHEMA).parquet(
        *paths["key_index_files"]
    )

    stored_files = _list_stored_files(paths).select("file_id")
    counts = (
        indexed_files.unionByName(stored_files, allowMissingColumns=True)
        .groupBy(*indexed_files.columns)
        .count()
    )
    if (
        layout.shapes != json.dumps(key_sets)
        or not counts.filter(col("count") == 1).isEmpty()
    ):
        log.warning("The key index is outdated and not used; run index_stored_keys")
        return None
    return KeyIndex(
        _read_bucketed(spark, paths["key_index"][-1], layout.buckets), key_sets
    )


def _load_covering_index(
    paths: TablePaths, endpoints: Sequence[str], id_column: str
) -> KeyIndex | None:
    index = load_current_index(paths)
    return index if index is not None and index.covers(endpoints, [id_column]) else None


def flag_stored_games(
    paths: TablePaths, games: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Return one row per game and `endpoint_name`, with `stored` true if it is in dataset 'a'.

    `games` must be distinct. Uses a bucketed join if the index is current, or else a table scan.
    """
    if (index := _load_covering_index(paths, endpoints, "game_id")) is None:
        game_stats = paths.spark.read.schema(GAME_STATS_SCHEMA).parquet(
            *paths["game_stats"]
        )
        return flag_games(
            games, endpoints, stored=game_stats.filter(col("dataset") == "a")
        )
    return (
        index.holders(games, ["game_id"], "a")
        .withColumn(
            "endpoint_name", explode(lit(list(endpoints)).cast("array<string>"))
        )
        .withColumn("stored", array_contains("holders", col("endpoint_name")))
        .drop("holders")
    )


def stored_ids(
    paths: TablePaths, endpoints: Sequence[str], id_column: str
) -> DataFrame:
    """Return the non-null ids stored for each league, endpoint and dataset, without deduplicating.

    Reads from the index if it is current, and otherwise falls back to a table scan.
    """
    if (index := _load_covering_index(paths, endpoints, id_column)) is None:
        table = "game_stats" if id_column == "game_id" else "keyed_stats"
        rows = paths.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
    else:
        key = from_json(
            "request", f"league_name string, {id_column} {REQUEST_KEYS[id_column]}"
        )
        keys = index.entries.select(inline(array(key)), "holdings")
        rows = keys.select("league_name", id_column, inline("holdings"))
    predicate = col("endpoint_name").isin(list(endpoints)) & isnotnull(id_column)
    return rows.filter(predicate).select(
        "league_name", "endpoint_name", "dataset", id_column
    )


def _summarise_files(
    rows: DataFrame, table: str, key_sets: EndpointKeySets
) -> DataFrame:
    """Compute the row count and latest collection time per file, request, endpoint and dataset."""
    endpoints_by_keys = {}
    for endpoint, endpoint_key_sets in key_sets.items():
        for keys in endpoint_key_sets:
            if (keys == ["game_id"]) == (table == "game_stats"):
                endpoints_by_keys.setdefault(tuple(keys), []).append(endpoint)

    request_keys = [lit(None).cast("string")]
    for keys, endpoints in endpoints_by_keys.items():
        is_indexable = reduce(
            and_, map(isnotnull, keys), col("endpoint_name").isin(endpoints)
        )
        request_keys.append(when(is_indexable, serialize_request_key(keys)))

    # Aggregate on the raw columns first to avoid serializing a JSON key for every row.
    group_cols = [
        "league_name",
        "endpoint_name",
        "dataset",
        *set().union(*endpoints_by_keys),
    ]
    return (
        rows.groupBy(file_id(), *group_cols)
        .agg(count("*").alias("row_count"), F.max("data_collected_date").alias("last"))
        .select(
            "file_id",
            explode(array_compact(array(*request_keys))).alias("request"),
            "endpoint_name",
            "dataset",
            "row_count",
            col("last").alias("last_collected_at"),
        )
    )


def _merge_dataset_stats(dataset_stats: Column) -> Column:
    """Merge a request's stats by endpoint and dataset: sum row counts and keep the latest time."""

    def get_group_key(stats: Column) -> Column:
        return stats.dropFields("row_count", "last_collected_at")

    def aggregate_group(group_key: Column) -> Column:
        group = F.filter(dataset_stats, lambda stats: get_group_key(stats) == group_key)
        row_count = aggregate(
            group["row_count"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        latest = array_max(group["last_collected_at"])
        return group_key.withField("row_count", row_count).withField(
            "last_collected_at", latest
        )

    return transform(
        array_distinct(transform(dataset_stats, get_group_key)), aggregate_group
    )


def _update_index(paths: TablePaths, until: str | None = None) -> None:
    """Sync the index with the stored files, indexing new files only up to the `until` cutoff."""
    spark = paths.spark
    key_sets = _get_endpoint_key_sets(paths)
    ensure_checkpoint_dir(spark)
    layout = (
        spark.read.schema(LAYOUT_SCHEMA).parquet(*paths["key_index_layout"]).first()
    )
    is_incremental = layout is not None and layout.shapes == json.dumps(key_sets)
    indexed_files, file_stats = (
        spark.read.schema(schema).parquet(*(paths[name] if is_incremental else []))
        for name, schema in (
            ("key_index_files", COVERED_FILES_SCHEMA),
            ("key_index_sources", SOURCES_SCHEMA),
        )
    )

    is_stored = isnotnull("table_name")
    is_new = isnull("is_known")
    known_files = indexed_files.withColumn("is_known", lit(True))
    files = _list_stored_files(paths).join(known_files, "file_id", "full").checkpoint()
    is_pending = is_stored & (
        is_new | (isnotnull("covered_until") & lit(until is None))
    )
    batches = (
        files.filter(is_pending)
        .select("table_name", "covered_until")
        .distinct()
        .collect()
    )
    n_removed, n_stored = files.agg(count_if(~is_stored), count_if(is_stored)).first()
    if is_incremental and not batches and not n_removed:
        return

    def is_undated_or_before(cutoff: str) -> Column:
        collected_at = col("data_collected_date")
        return collected_at.isNull() | (
            collected_at < lit(cutoff).cast("timestamp_ntz")
        )

    new_stats = spark.read.schema(SOURCES_SCHEMA).parquet()
    for table, since in batches:
        in_batch = (col("table_name") == table) & col("covered_until").eqNullSafe(since)
        batch_files = collect_file_paths(files.filter(is_pending & in_batch))
        rows = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*batch_files)
        rows = rows.filter(~is_undated_or_before(since)) if since else rows
        rows = rows.filter(is_undated_or_before(until)) if until else rows
        new_stats = new_stats.unionByName(_summarise_files(rows, table, key_sets))

    index_path = paths.new_load("key_index", "snapshot")
    stats_path = paths.new_load(
        "key_index_sources", "append" if is_incremental else "snapshot", index_path
    )
    with small_tasks(spark):
        new_stats.write.parquet(stats_path)
    new_stats = spark.read.schema(SOURCES_SCHEMA).parquet(stats_path)

    buckets = max(
        MIN_BUCKETS, estimate_task_count(file_stats.unionByName(new_stats).count())
    )
    buckets = (
        layout.buckets if is_incremental and buckets < 2 * layout.buckets else buckets
    )
    old_entries = (
        _read_bucketed(spark, paths["key_index"][-1], layout.buckets)
        if is_incremental
        else None
    )
    if n_removed:
        # A max timestamp cannot be retracted, so recompute the requests affected by removed files.
        stale_keys = file_stats.join(
            files.filter(~is_stored), "file_id", "left_semi"
        ).select("request")
        stale_keys = stale_keys.distinct().checkpoint()
        remaining_stats = file_stats.join(
            files.filter(is_stored), "file_id", "left_semi"
        )
        new_stats = new_stats.unionByName(
            remaining_stats.join(stale_keys, "request", "left_semi")
        )
        old_entries = old_entries.join(stale_keys, "request", "left_anti")

    stats_struct = struct("endpoint_name", "dataset", "row_count", "last_collected_at")
    entries = (
        new_stats.repartition(buckets, "request")
        .groupBy("request", "endpoint_name", "dataset")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("last_collected_at").alias("last_collected_at"),
        )
        .groupBy("request")
        .agg(collect_list(stats_struct).alias("holdings"))
    )
    if is_incremental:
        joined = (
            old_entries.toDF("request", "earlier")
            .hint("merge")
            .join(entries, "request", "full")
        )
        merged_stats = coalesce(
            _merge_dataset_stats(concat("earlier", "holdings")), "earlier", "holdings"
        )
        entries = joined.select("request", merged_stats.alias("holdings"))

    covered_until = when(is_pending, lit(until)).otherwise(col("covered_until"))
    indexed_files = files.filter(is_stored).select(
        "file_id", covered_until.alias("covered_until")
    )
    indexed_files.write.parquet(
        paths.new_load("key_index_files", "snapshot", index_path)
    )
    layout_cols = lit(buckets).alias("buckets"), lit(json.dumps(key_sets)).alias(
        "shapes"
    )
    new_layout = spark.range(1, numPartitions=1).select(*layout_cols)
    new_layout.write.parquet(paths.new_load("key_index_layout", "snapshot", index_path))
    _write_bucketed(entries, index_path, buckets)

    if n_removed > n_stored // 2:
        # Prune the per-file stats: after a large rewrite, most of them refer to replaced files.
        file_stats = spark.read.schema(SOURCES_SCHEMA).parquet(
            *paths.current()["key_index_sources"]
        )
        active_stats = file_stats.join(indexed_files, "file_id", "left_semi")
        active_stats.write.parquet(paths.new_load("key_index_sources", "snapshot"))


def refresh_index_after_write(paths: TablePaths, *written_tables: str) -> None:
    """Update the index, if one exists, after a job has written to any indexed table."""
    if (
        set(written_tables) & set(INDEXED_TABLES)
        and (current_paths := paths.current())["key_index"]
    ):
        _update_index(current_paths)


def _flatten_index_entries(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flatten entries to one row per endpoint and key, using only each endpoint's own key set."""
    key_schema = ", ".join(
        f"{key} {data_type}" for key, data_type in REQUEST_KEYS.items()
    )
    present_keys = array(*(when(isnotnull(key), lit(key)) for key in REQUEST_KEYS))
    endpoint_stats = F.filter(
        "holdings", lambda stats: stats["endpoint_name"] == col("endpoint_name")
    )
    row_count = aggregate(
        "own.row_count", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    endpoint_keys = catalog.select(
        "endpoint_name", _endpoint_key_columns().alias("keys")
    )
    return (
        entries.select(
            inline(array(from_json("request", f"league_name string, {key_schema}"))),
            "holdings",
        )
        .withColumn("endpoint_name", explode(array_distinct("holdings.endpoint_name")))
        .join(broadcast(endpoint_keys), "endpoint_name")
        .filter(array_compact(present_keys) == col("keys"))
        .withColumn("own", endpoint_stats)
        .select(
            "league_name",
            "endpoint_name",
            *REQUEST_KEYS,
            sort_array("own.dataset").alias("datasets"),
            row_count.alias("row_count"),
            array_max("own.last_collected_at").alias("last_collected_at"),
        )
    )


def index_stored_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    history_until: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Build or update the index of stored request keys and return its contents.

    Once built, the index is used for gap detection and maintained by the jobs that write the stored
    tables. The initial build commits rows that are undated or predate `history_until` as a separate
    load, so that work survives an interruption. Rows with a null key, and endpoints with no key
    columns or no catalog entry, are not indexed.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    if not paths["key_index"]:
        _update_index(paths, history_until.isoformat())
    _update_index(paths.current())

    paths = paths.current()
    buckets = (
        spark.read.schema(LAYOUT_SCHEMA)
        .parquet(*paths["key_index_layout"])
        .first()
        .buckets
    )
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    return _flatten_index_entries(
        _read_bucketed(spark, paths["key_index"][-1], buckets), catalog
    )


def look_up_keys(
    spark: SparkSession, data_dir: str, *, league: str, keys: Sequence[str]
) -> DataFrame:
    """Find the endpoints with data for keys such as `game_id=0322400000007`, using only the index.

    Write a composite key as `player_id=7,season=2024-25`. Bucket pruning limits the scan to the
    buckets for these keys. Keys with no stored data are omitted from the result.
    """
    paths = TablePaths(spark, data_dir)
    if (index := load_current_index(paths)) is None:
        raise ValueError("There is no current key index; run index_stored_keys")

    parsed_keys = [
        dict(pair.partition("=")[::2] for pair in key.split(",")) for key in keys
    ]
    if unknown_cols := set().union(*parsed_keys) - set(REQUEST_KEYS):
        raise ValueError(f"Not key columns: {', '.join(sorted(unknown_cols))}")
    key_schema = ", ".join(f"{key} string" for key in REQUEST_KEYS)
    key_cols = inline(
        from_json(lit(json.dumps(parsed_keys)), f"array<struct<{key_schema}>>")
    )
    rows = spark.range(1, numPartitions=1).select(
        lit(league).alias("league_name"), key_cols
    )
    request_keys = [
        request
        for (request,) in rows.select(
            serialize_request_key(list(REQUEST_KEYS))
        ).collect()
    ]

    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    return _flatten_index_entries(
        index.entries.filter(col("request").isin(request_keys)), catalog
    )
