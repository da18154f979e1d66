"""Distribute pending requests across workers and shards, and check endpoint dependencies."""

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce
from graphlib import CycleError, TopologicalSorter
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from statlake.fleet.jobs import JOB_LIMIT_HOURS
from statlake.functions.catalog import (
    CURRENT_SEASON,
    FIRST_SEASON,
    MASTER_TABLES,
    expects_every_game,
    planned_keys,
    required_keys,
    season_shards,
    start_year,
)
from statlake.operators.joins import flag_games
from statlake.operators.ordering import number_all_rows
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import (
    API_RESPONSES_SCHEMA,
    TABLE_SCHEMAS,
    ENDPOINTS_SCHEMA,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
)

log = logging.getLogger(__name__)

GAME_KEYS = ["league_name", "game_id"]

# How long a worker waits after each request.
REQUEST_DELAY_SECONDS = 1.8

# Settings for the Bloom filter of stored games. 24 keys per block gives 21 bits per key and a false
# positive rate of about 1 in 5,000. The filter is built at half capacity and rebuilt once the rate
# exceeds the limit. The limit is conservative because a stored game's block is fuller than average.
BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
KEYS_PER_BLOCK = 24
CAPACITY_GROWTH_FACTOR = 2
MAX_FALSE_POSITIVE_RATE = 0.002


def assign_work_round_robin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workers: int = 8,
) -> DataFrame:
    """Assign the missing high-priority per-game requests to workers round-robin.

    Requests are assigned in catalog, league and game order. `worker_lists` is partitioned by
    worker, with each worker's requests written in processing order.
    """
    if workers < 1:
        raise ValueError("A fleet needs at least one worker")
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    game_endpoints = catalog.filter(expects_every_game()).select(
        "endpoint_name", "catalog_pos"
    )
    endpoints = [row.endpoint_name for row in game_endpoints.collect()]
    games = (
        master_games.filter(col("game_id").isNotNull()).select(*GAME_KEYS).distinct()
    )
    missing_games = (
        flag_games(games, endpoints, stored=game_stats.filter(col("dataset") == "a"))
        .filter(~col("stored"))
        .join(broadcast(game_endpoints), "endpoint_name")
        .select("catalog_pos", *GAME_KEYS, "endpoint_name")
    )

    index = col("item_index")
    assignments = number_all_rows(
        missing_games, missing_games.columns, "item_index", 0
    ).select(
        "endpoint_name",
        *GAME_KEYS,
        index,
        (index % workers).cast("int").alias("worker_no"),
        (floor(index / workers) + 1).alias("worker_pos"),
    )

    output_path = paths.new_load("worker_lists", "snapshot")
    sorted_assignments = assignments.sortWithinPartitions("worker_no", "worker_pos")
    sorted_assignments.write.partitionBy("worker_no").parquet(output_path)
    return (
        spark.read.schema(assignments.schema)
        .parquet(output_path)
        .select(*assignments.columns)
    )


def season_shard_workload(
    spark: SparkSession,
    data_dir: str,
    *,
    since_season: int = FIRST_SEASON,
    until_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Estimate remaining requests and hours per season shard, flagging any over the job time limit.

    Each request is assumed to take the endpoint's mean response time plus the request delay.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    game_endpoints = catalog.filter(expects_every_game())
    endpoints = [row.endpoint_name for row in game_endpoints.collect()]
    shards = season_shards(col("shard_count"), since_season, until_season)
    shard_years = game_endpoints.select(
        "endpoint_name", posexplode(shards).alias("at", "shard")
    ).select(
        "endpoint_name",
        (col("at") + 1).alias("shard_no"),
        "shard.since_season",
        "shard.until_season",
        explode(sequence("shard.first_year", "shard.last_year")).alias("start_year"),
    )

    games = (
        master_games.filter(col("game_id").isNotNull())
        .groupBy(*GAME_KEYS)
        .agg(F.max(start_year(col("season"))).alias("start_year"))
    )
    yearly_counts = (
        flag_games(games, endpoints, stored=game_stats.filter(col("dataset") == "a"))
        .groupBy("endpoint_name", "start_year")
        .agg(count("*").alias("games"), count_if(~col("stored")).alias("missing_games"))
    )
    latency = (
        responses.filter(col("endpoint_name").isin(endpoints))
        .select("response_id", "endpoint_name", "elapsed_ms")
        .distinct()
        .groupBy("endpoint_name")
        .agg((avg("elapsed_ms") / 1000).alias("reply_seconds"))
    )

    hours = col("missing_games") * (REQUEST_DELAY_SECONDS + col("reply_seconds")) / 3600
    return (
        shard_years.join(yearly_counts, ["endpoint_name", "start_year"], "left")
        .groupBy("endpoint_name", "shard_no", "since_season", "until_season")
        .agg(
            F.sum("games").alias("games"), F.sum("missing_games").alias("missing_games")
        )
        .join(latency, "endpoint_name", "left")
        .fillna(0)
        .withColumns({"estimated_hours": hours, "over_limit": hours > JOB_LIMIT_HOURS})
        .drop("reply_seconds")
    )


def approx_missing_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find games missing from high-priority endpoints using a saved Bloom filter of stored IDs.

    Stored games are never returned, but false positives may hide a few missing ones. The first run
    builds the filter; later runs update it incrementally from any new `game_stats` files.

    The filter is a blocked Bloom filter stored as a table, so it can scale beyond one machine. Each
    game hashes to one block of 64-bit words, and each of its endpoints sets eight bits in it.
    Building or updating the filter is then a `bit_or` aggregation, and a lookup is an equi-join on
    the block number with one row per game.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    # This reads only file metadata, not file contents.
    listing = spark.read.format("binaryFile").load(paths["game_stats"])
    files = listing.select(struct("path", "length", "modificationTime").alias("file"))

    key_hash = xxhash64("endpoint_name", *GAME_KEYS).alias("key_hash")
    low_bit = lit(1).cast("bigint")
    bit_masks = {
        word: call_function(
            "shiftleft", low_bit, shiftright("key_hash", 6 * n).bitwiseAND(63)
        )
        for n, word in enumerate(BLOOM_WORD_COLUMNS)
    }

    def hash_to_block(block_count: int) -> Column:
        return pmod(xxhash64(*GAME_KEYS), lit(block_count))

    def read_key_hashes(input_paths: list[str]) -> DataFrame:
        game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*input_paths)
        primary_stats = game_stats.filter(
            (col("dataset") == "a") & col("game_id").isNotNull()
        )
        return primary_stats.select(*GAME_KEYS, key_hash).distinct()

    def save_filter(blocks: DataFrame, block_count: int) -> DataFrame:
        snapshot = (
            blocks.groupBy("block")
            .agg(*(bit_or(word).alias(word) for word in BLOOM_WORD_COLUMNS))
            .unionByName(files, allowMissingColumns=True)
            .withColumn("block_count", lit(block_count).cast("bigint"))
        )
        output_path = paths.new_load("stored_games_summary", "snapshot")
        snapshot.write.parquet(output_path)
        return spark.read.schema(snapshot.schema).parquet(output_path)

    # A saved filter tracks its source files and can be reused only while all of them are unchanged.
    bloom_filter = None
    if paths["stored_games_summary"]:
        saved_filter = spark.read.parquet(*paths["stored_games_summary"])
        indexed_files = saved_filter.select("file").dropna()
        block_count = saved_filter.agg(F.max("block_count")).first()[0]
        if block_count and indexed_files.subtract(files).isEmpty():
            bloom_filter = saved_filter
        if bloom_filter and (
            new_files := files.subtract(indexed_files).select("file.path").collect()
        ):
            hashes = read_key_hashes([row.path for row in new_files])
            new_blocks = hashes.withColumns(
                {"block": hash_to_block(block_count), **bit_masks}
            )
            blocks = saved_filter.filter(isnull("file")).unionByName(
                new_blocks, allowMissingColumns=True
            )
            bloom_filter = save_filter(blocks, block_count)
            false_positive_rate = math.prod(
                bit_count(word) / 64 for word in BLOOM_WORD_COLUMNS
            )
            if (
                bloom_filter.agg(F.sum(false_positive_rate)).first()[0] / block_count
                > MAX_FALSE_POSITIVE_RATE
            ):
                log.info(
                    "The summary of stored games is too full, and is rebuilt at a larger size"
                )
                bloom_filter = None
    if bloom_filter is None:
        hashes = read_key_hashes(paths["game_stats"]).checkpoint()
        block_count = max(
            math.ceil(hashes.count() * CAPACITY_GROWTH_FACTOR / KEYS_PER_BLOCK), 1
        )
        bloom_filter = save_filter(
            hashes.withColumns({"block": hash_to_block(block_count), **bit_masks}),
            block_count,
        )

    endpoints = [
        row.endpoint_name for row in catalog.filter(expects_every_game()).collect()
    ]
    has_unset_bit = reduce(
        or_, [col(word).bitwiseAND(mask) == 0 for word, mask in bit_masks.items()]
    )
    return (
        master_games.filter(col("game_id").isNotNull())
        .select(*GAME_KEYS)
        .distinct()
        .withColumn("block", hash_to_block(block_count))
        .join(bloom_filter, "block", "left")
        .withColumn("endpoint_name", explode(lit(endpoints).cast("array<string>")))
        .select("*", key_hash)
        .filter(coalesce(has_unset_bit, lit(True)))
        .select("endpoint_name", *GAME_KEYS)
    )


def _compute_dependency_depths(
    dependencies: Mapping[str, Sequence[str]],
) -> dict[str, int]:
    """Return each node's maximum dependency depth, omitting nodes in or downstream of a cycle."""
    sorter = TopologicalSorter(dependencies)
    with suppress(CycleError):
        sorter.prepare()
    depths = {}
    depth = 0
    while ready := sorter.get_ready():
        depths.update(dict.fromkeys(ready, depth))
        sorter.done(*ready)
        depth += 1
    return depths


def endpoint_dependency_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependency stage and blocking prerequisites for each league and endpoint.

    A prerequisite is met once it has rows: in its master table for a master endpoint, otherwise in
    the stats tables. Stages come from the catalog alone; tables are scanned only to check for data.
    """
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    direct_deps = array_compact(coalesce("dependencies", array())).alias("dependencies")
    entries = catalog.select("endpoint_name", "master", direct_deps).collect()
    dependencies = {row.endpoint_name: row.dependencies for row in entries}
    master_by_endpoint = {
        row.endpoint_name: row.master for row in entries if row.master in MASTER_TABLES
    }
    stages = _compute_dependency_depths(dependencies)
    transitive_deps = {}
    for name in dependencies:
        visited, frontier = set(), {name}
        while frontier:
            frontier = {
                dep for node in frontier for dep in dependencies.get(node, ())
            } - visited
            visited |= frontier
        transitive_deps[name] = sorted(visited)

    key_columns = ["league_name", "endpoint_name"]
    non_master_deps = sorted(
        set().union(*transitive_deps.values()) - set(master_by_endpoint)
    )
    populated = (
        game_stats.select(*key_columns)
        .union(keyed_stats.select(*key_columns))
        .filter(col("endpoint_name").isin(non_master_deps))
        .distinct()
    )
    for id_column, master_table in MASTER_TABLES.items():
        master = spark.read.schema(TABLE_SCHEMAS[master_table]).parquet(
            *paths[master_table]
        )
        endpoints = lit(
            [
                name
                for name in master_by_endpoint
                if master_by_endpoint[name] == id_column
            ]
        ).cast("array<string>")
        populated = populated.union(
            master.select("league_name").distinct().select("*", explode(endpoints))
        )
    populated_by_league = populated.groupBy("league_name").agg(
        collect_set("endpoint_name").alias("filled")
    )

    endpoint_stages = spark.createDataFrame(
        [(name, stages.get(name), deps) for name, deps in transitive_deps.items()],
        "endpoint_name string, stage int, needs array<string>",
    )
    status = (
        when(col("stage").isNull(), "CYCLE")
        .when(size("blocked_by") > 0, "BLOCKED")
        .otherwise("READY")
    )
    league_names = leagues.agg(collect_list("league_name")).scalar()
    return (
        endpoint_stages.withColumn("league_name", explode(league_names))
        .join(populated_by_league, "league_name", "left")
        .withColumn("blocked_by", coalesce(array_except("needs", "filled"), "needs"))
        .select(*key_columns, "stage", "blocked_by", status.alias("gate"))
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained catalog to catch errors before a run.

    Reports entries that cannot be planned or ordered, plus endpoints referenced by a table but
    missing from the catalog, with the table name in `detail` and the affected `row_count`.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    direct_deps = array_compact(coalesce("dependencies", array()))
    dependencies = dict(catalog.select("endpoint_name", direct_deps).collect())
    known_endpoints = list(dependencies)

    def make_finding(problem: str, detail: Column) -> Column:
        return struct(
            lit(problem).alias("problem"), detail.cast("string").alias("detail")
        )

    master = col("master")
    required_params = array_join(required_keys(), ", ")
    is_unplannable = (
        master.isNull() & (col("priority") != "None") & planned_keys().isNull()
    )
    depends_on_cycle = ~col("endpoint_name").isin(
        list(_compute_dependency_depths(dependencies))
    )
    findings = concat(
        array(
            when(is_unplannable, make_finding("no_planning_rule", required_params)),
            when(~master.isin(*MASTER_TABLES), make_finding("unknown_master", master)),
            when(depends_on_cycle, make_finding("dependency_cycle", lit(None))),
        ),
        transform(
            array_except(direct_deps, lit(known_endpoints).cast("array<string>")),
            lambda name: make_finding("unknown_dependency", name),
        ),
    )
    report = catalog.select("endpoint_name", inline(array_compact(findings)))

    for table in ("api_responses", "game_stats", "keyed_stats", "job_queue"):
        table_df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
        unknown_endpoints = (
            table_df.filter(~col("endpoint_name").isin(known_endpoints))
            .groupBy("endpoint_name")
            .agg(count("*").alias("row_count"))
            .withColumns({"problem": lit("not_in_catalog"), "detail": lit(table)})
        )
        report = report.unionByName(unknown_endpoints, allowMissingColumns=True)
    return report
