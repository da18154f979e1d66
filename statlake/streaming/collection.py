"""Streaming jobs for response ingestion, the games master table, backfill progress and play totals.

Each job resumes from its checkpoint in `<output_dir>/checkpoints`, processes the loads completed
since the last run, and returns its result. Run a job repeatedly to keep its output up to date.

Responses can arrive days late and must still be counted, so no job here sets a watermark. Mutable
tables are stored as changelogs; see `statlake.streaming.logs`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from statlake.functions.names import dataset_suffix
from statlake.functions.replies import parameter, parse_body, parse_params
from statlake.ingest.collection import (
    LOADED_DATASETS,
    append_datasets,
    compact_endpoint_tables,
    parse_for_loading,
    with_canonical_columns,
)
from statlake.masters.tables import GAMES, ROW_ORDER, listed_rows
from statlake.operators.joins import flag_games
from statlake.sources.files import (
    LANDED_LINES_SCHEMA,
    LANDING_OPTIONS,
    compact_table,
    is_response,
)
from statlake.sources.folders import TablePaths, new_scratch_path
from statlake.sources.schemas import (
    API_RESPONSES_SCHEMA,
    ENDPOINTS_SCHEMA,
    GAME_STATS_SCHEMA,
    MASTER_GAMES_SCHEMA,
)
from statlake.streaming.logs import (
    BATCH_BYTES,
    BATCHES_PER_COMPACTION,
    append_batch,
    current_rows,
    near_any,
)

GAME_KEYS = ["league_name", "game_id"]
ENDPOINT_TABLE_KEYS = ["league_name", "endpoint_name"]

# Backfill state of a missing game. The state only advances, and every transition is logged.
UNTOUCHED, TRIED_ONLY, FILLED = 0, 1, 2
BACKFILL_TRANSITIONS_SCHEMA = """
    league_name string, endpoint_name string, game_id string, old int, new int, batch_id bigint"""
BACKFILL_PROGRESS_SCHEMA = """
    league_name string, endpoint_name string, missing_at_start bigint, filled bigint,
    tried_only bigint, untouched bigint, batch_id bigint"""

# A row with a null action number is a correction marker: its batch replaces all of the game's plays.
LIVE_PLAYS_SCHEMA = """
    league_name string, game_id string, action_number int, batch_id bigint,
    version struct<data_collected_date:timestamp_ntz, points:bigint, team_id:bigint>"""
LIVE_PLAY_TOTALS_SCHEMA = """
    league_name string, game_id string, team_id bigint, plays bigint, points bigint,
    last_action int, has_plays boolean, batch_id bigint"""


def stream_land_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest each new response's datasets into `<league>_<endpoint>_<suffix>`, exactly once.

    Streams from `api_responses`, or from the JSON Lines files in `landing_dir` if given. Returns
    the response count, row count and collection time range for each table.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/land_responses"
    if landing_dir is None:
        responses = (
            spark.readStream.schema(API_RESPONSES_SCHEMA)
            .option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(TablePaths(spark, data_dir).arrivals("api_responses", checkpoint))
        )
    else:
        responses = (
            spark.readStream.schema(LANDED_LINES_SCHEMA)
            .options(maxBytesPerTrigger=BATCH_BYTES, **LANDING_OPTIONS)
            .json(landing_dir)
            .withColumn("source_file", col("_metadata.file_path"))
            .filter(is_response())
        )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        paths = TablePaths(spark, data_dir, output_dir)
        catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
        loaded_datasets = spark.read.schema(LOADED_DATASETS).parquet(
            *paths["loaded_datasets"]
        )

        ingested = loaded_datasets.filter(
            (col("route") == "position") & near_any(batch, "response_id")
        )
        new_responses = batch.dropDuplicates(["response_id"]).join(
            ingested, "response_id", "left_anti"
        )

        table_name = concat_ws(
            "_", *ENDPOINT_TABLE_KEYS, dataset_suffix(col("dataset_pos"))
        )
        datasets = (
            parse_for_loading(new_responses)
            .select("*", posexplode_outer("datasets").alias("dataset_pos", "dataset"))
            .withColumns({"route": lit("position"), "table_name": lower(table_name)})
        )
        append_datasets(with_canonical_columns(datasets, catalog), data_dir, output_dir)

        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_endpoint_tables(spark, data_dir, output_dir)
            compact_table(spark, data_dir, output_dir, table="quarantined_responses")

    (
        responses.writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    return (
        spark.read.schema(LOADED_DATASETS)
        .parquet(*TablePaths(spark, data_dir, output_dir)["loaded_datasets"])
        .filter(col("route") == "position")
        .groupBy(
            *ENDPOINT_TABLE_KEYS, dataset_suffix(col("dataset_pos")).alias("suffix")
        )
        .agg(
            count("*").alias("responses"),
            F.sum("row_count").alias("row_count"),
            F.min("fetched_at").alias("first_collected_at"),
            F.max("fetched_at").alias("last_collected_at"),
        )
    )


def stream_master_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed game listings into `live_master_games` and return its current rows.

    The streaming state holds each game's latest listing row by fetch time, so a late or duplicate
    response never overwrites newer values.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/master_games"
    paths = TablePaths(spark, data_dir, output_dir)
    responses = (
        spark.readStream.schema(API_RESPONSES_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(paths.arrivals("api_responses", checkpoint))
    )

    listings = listed_rows(
        responses.filter(col("endpoint_name") == GAMES.listing), GAMES
    )
    values = struct(
        *(name for name in listings.columns if name not in GAME_KEYS + ROW_ORDER)
    )
    games = (
        listings.filter(col("game_id").isNotNull())
        .groupBy(*GAME_KEYS)
        .agg(
            max_by(values, struct(*ROW_ORDER)).alias("last"),
            F.min("fetched_at").alias("created_at"),
            F.max("fetched_at").alias("updated_at"),
        )
        .select(*GAME_KEYS, "last.*", "created_at", "updated_at")
    )

    (
        games.writeStream.outputMode("update")
        .foreachBatch(
            partial(append_batch, output_dir=output_dir, table="live_master_games")
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    output_cols = [
        "season",
        "game_date",
        "home_points",
        "away_points",
        "created_at",
        "updated_at",
    ]
    changelog_paths = TablePaths(spark, output_dir)["live_master_games"]
    changelog = spark.read.schema(f"{games.schema.toDDL()}, batch_id bigint").parquet(
        *changelog_paths
    )
    return current_rows(changelog, "live_master_games").select(*GAME_KEYS, *output_cols)


def stream_coverage_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track how many of a backfill's initially missing games are filled, attempted or unattempted.

    Missing games are computed once, so micro-batches never scan the large `game_stats` table. Each
    batch's state transitions update the counts per league and endpoint in `backfill_progress`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/coverage_progress"
    paths = TablePaths(spark, data_dir, output_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    responses = (
        spark.readStream.schema(API_RESPONSES_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(paths.arrivals("api_responses", checkpoint))
    )

    game_endpoints = catalog.filter(array_contains("required_params", "game_id"))
    endpoint_names = [row.endpoint_name for row in game_endpoints.collect()]
    request_keys = [*ENDPOINT_TABLE_KEYS, "game_id"]

    if not paths["backfill_moves"]:
        # Non-missing games collapse into a placeholder row, so complete tables are still reported.
        games = master_games.select(*GAME_KEYS).distinct()
        is_missing = col("game_id").isNotNull() & ~col("stored")
        (
            flag_games(
                games, endpoint_names, stored=game_stats.filter(col("dataset") == "a")
            )
            .select(
                *ENDPOINT_TABLE_KEYS,
                when(is_missing, col("game_id")).alias("game_id"),
                lit(None).cast("int").alias("old"),
                when(is_missing, UNTOUCHED).alias("new"),
            )
            .distinct()
            .withColumn("batch_id", lit(-1).cast("bigint"))
            .orderBy("game_id")
            .write.parquet(paths.new_load("backfill_moves", "append"))
        )

    def update_progress() -> DataFrame:
        """Apply pending transitions to the counts, including any left by an interrupted batch."""
        current_paths = TablePaths(spark, data_dir, output_dir)
        progress = spark.read.schema(BACKFILL_PROGRESS_SCHEMA).parquet(
            *current_paths["backfill_progress"]
        )
        transitions = spark.read.schema(BACKFILL_TRANSITIONS_SCHEMA).parquet(
            *current_paths["backfill_moves"]
        )
        if (last_batch_id := progress.agg(F.max("batch_id")).first()[0]) is not None:
            transitions = transitions.filter(col("batch_id") > last_batch_id)
        if transitions.isEmpty():
            return progress

        def state_indicator(col_name: str, state: int) -> Column:
            return col(col_name).eqNullSafe(state).cast("bigint")

        states = {"filled": FILLED, "tried_only": TRIED_ONLY, "untouched": UNTOUCHED}
        deltas = {"missing_at_start": state_indicator("new", UNTOUCHED)}
        deltas |= {
            name: state_indicator("new", state) - state_indicator("old", state)
            for name, state in states.items()
        }
        target_path = current_paths.new_load("backfill_progress", "snapshot")
        (
            progress.unionByName(
                transitions.withColumns(deltas).select(*progress.columns)
            )
            .groupBy(*ENDPOINT_TABLE_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in deltas),
                F.max("batch_id").alias("batch_id"),
            )
            .write.parquet(target_path)
        )
        return spark.read.schema(BACKFILL_PROGRESS_SCHEMA).parquet(target_path)

    def record_transitions(attempts: DataFrame, batch_id: int) -> None:
        batch_states = (
            attempts.groupBy(*request_keys)
            .agg(F.max("reached").alias("reached"))
            .persist()
        )
        (
            spark.read.schema(BACKFILL_TRANSITIONS_SCHEMA)
            .parquet(*TablePaths(spark, data_dir, output_dir)["backfill_moves"])
            .filter(near_any(batch_states, "game_id"))
            .join(batch_states, request_keys)
            .groupBy(*request_keys)
            .agg(F.max("new").alias("old"), F.max("reached").alias("new"))
            .filter(col("new") > col("old"))
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
            .write.parquet(paths.new_load("backfill_moves", "append"))
        )
        batch_states.unpersist()
        update_progress()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_table(
                spark,
                data_dir,
                output_dir,
                table="backfill_moves",
                cluster_by=["game_id"],
            )

    has_rows = size(get("datasets", 0)["rows"]) > 0
    (
        responses.filter(col("endpoint_name").isin(endpoint_names))
        .withColumn("parameters", parse_params(col("params")))
        .withColumn("datasets", parse_body(col("body")))
        .select(
            *ENDPOINT_TABLE_KEYS,
            parameter("game_id").alias("game_id"),
            when(has_rows, FILLED).otherwise(TRIED_ONLY).alias("reached"),
        )
        .writeStream.foreachBatch(record_transitions)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return update_progress().drop("batch_id")


def stream_live_play_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoint: str = "GamePlaysV3",
) -> DataFrame:
    """Maintain running team totals in `live_play_totals`, using the latest version of each play.

    A correction can reassign a play to the other team, so each batch's games are reaggregated from
    `live_plays`. A team with no remaining plays is logged with a zero count and not returned. If a
    job has replaced a game's stored rows, the game is reloaded and its earlier plays are ignored.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/live_play_totals"
    paths = TablePaths(spark, data_dir, output_dir)
    game_stats = (
        spark.readStream.schema(f"{GAME_STATS_SCHEMA}, is_correction boolean")
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(paths.arrivals("game_stats", checkpoint, "corrected_games"))
    )

    play_keys = [*GAME_KEYS, "action_number"]
    team_keys = [*GAME_KEYS, "team_id"]
    is_play = (
        (col("endpoint_name") == endpoint)
        & (col("dataset") == "a")
        & isnotnull("game_id")
        & isnotnull("action_number")
    )
    version = struct("data_collected_date", "points", "team_id").alias("version")
    source_paths = TablePaths(spark, data_dir)

    def reload_corrected_games(batch: DataFrame) -> DataFrame:
        correction_markers = batch.filter(isnull("action_number"))
        corrected_games = correction_markers.select(*GAME_KEYS).distinct()
        plays = (
            batch.sparkSession.read.schema(GAME_STATS_SCHEMA)
            .parquet(*source_paths["game_stats"])
            .filter(is_play & near_any(corrected_games, "game_id"))
            .groupBy(*play_keys)
            .agg(F.max(version).alias("version"))
            .join(corrected_games, GAME_KEYS, "left_semi")
        )
        return (
            batch.join(corrected_games, GAME_KEYS, "left_anti")
            .unionByName(correction_markers)
            .unionByName(plays)
        )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        target_path = paths.new_load("live_plays", "append")
        latest_plays = batch.groupBy(*play_keys).agg(F.max("version").alias("version"))
        latest_plays = (
            reload_corrected_games(latest_plays)
            if source_paths["corrected_games"]
            else latest_plays
        )
        batch_plays = latest_plays.withColumn("batch_id", lit(batch_id).cast("bigint"))
        batch_plays.sortWithinPartitions("game_id").write.parquet(target_path)

        affected_games = (
            spark.read.schema(LIVE_PLAYS_SCHEMA).parquet(target_path).select(*GAME_KEYS)
        )
        candidate_plays = (
            spark.read.schema(LIVE_PLAYS_SCHEMA)
            .parquet(*TablePaths(spark, output_dir)["live_plays"])
            .filter(near_any(affected_games, "game_id"))
        )
        versions = (
            candidate_plays.groupBy(*play_keys, "version.team_id", "batch_id")
            .agg(F.max("version").alias("version"))
            .join(affected_games.distinct(), GAME_KEYS, "left_semi")
            .persist()
        )
        is_marker = isnull("action_number")
        correction_markers = versions.filter(is_marker)
        latest_corrections = correction_markers.groupBy(*GAME_KEYS).agg(
            F.max("batch_id").alias("start")
        )
        current_plays = (
            versions.join(latest_corrections, GAME_KEYS, "left")
            .filter(~is_marker & (isnull("start") | (col("batch_id") >= col("start"))))
            .groupBy(*play_keys)
            .agg(F.max("version").alias("version"))
            .select(*play_keys, "version.team_id", "version.points")
        )
        totals = (
            current_plays.unionByName(
                versions.select(*team_keys), allowMissingColumns=True
            )
            .groupBy(*team_keys)
            .agg(
                count("action_number").alias("plays"),
                coalesce(F.sum("points"), lit(0)).alias("points"),
                F.max("action_number").alias("last_action"),
            )
            .withColumn("has_plays", col("plays") > 0)
        )
        append_batch(totals, batch_id, output_dir, "live_play_totals")
        versions.unpersist()

        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_table(
                spark,
                output_dir,
                output_dir,
                table="live_plays",
                cluster_by=["game_id"],
            )

    (
        game_stats.filter(is_play | col("is_correction"))
        .select(*play_keys, version)
        .writeStream.foreachBatch(update_totals)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    changelog_paths = TablePaths(spark, output_dir)["live_play_totals"]
    return current_rows(
        spark.read.schema(LIVE_PLAY_TOTALS_SCHEMA).parquet(*changelog_paths),
        "live_play_totals",
    )
