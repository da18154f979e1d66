"""Data quality checks: referential integrity, seasons, totals, duplicates and column profiles.

A *collection* is the set of a game's rows that share a `data_collected_date`. A later collection
may contain corrections, so it supersedes all earlier ones. Null timestamps sort first.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    sequence,
    stack,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from statlake.functions.catalog import MASTER_TABLES, season_of, start_year
from statlake.operators.joins import HOT_KEY_ROWS, MAX_HOT_KEYS
from statlake.operators.sizing import small_tasks, spread
from statlake.sources.folders import (
    TablePaths,
    ensure_checkpoint_dir,
    get_merged_schema,
    part_of,
    new_scratch_path,
)
from statlake.sources.key_index import refresh_index_after_write
from statlake.sources.partitions import with_part
from statlake.sources.schemas import (
    TABLE_SCHEMAS,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
    MASTER_PLAYERS_SCHEMA,
    PLAYER_GAME_LOGS_SCHEMA,
)

GAME_KEYS = ["league_name", "game_id"]
PLAYER_SEASON_KEYS = ["league_name", "player_id", "season"]
STORED_TABLE_KEYS = ["league_name", "endpoint_name", "dataset"]

# Foreign key columns by table. Each name ends with the id column of the master table it references.
ID_COLUMNS = {
    "game_stats": ["game_id", "player_id", "team_id"],
    "player_game_logs": ["game_id", "player_id", "team_id"],
    "keyed_stats": ["player_id", "team_id"],
    "master_games": ["home_team_id", "away_team_id"],
    "master_players": ["team_id"],
}

# Loaders add these to record a row's source. Rows that differ only in these are duplicates.
LINEAGE_COLUMNS = ["source_response", "row_pos"]

# A sketch of 2**14 hashes is exact up to that many values, with about 0.8% error above that.
SKETCH_BITS = 14


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced game, player and team ids that are missing from their league's master table."""
    paths = TablePaths(spark, data_dir)

    master_id_dfs = []
    for id_column, table in MASTER_TABLES.items():
        master = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
        ids = master.select(
            lit(id_column).alias("id_column"),
            "league_name",
            col(id_column).cast("string").alias("id_value"),
        )
        master_id_dfs.append(ids)
    master_ids = reduce(DataFrame.unionByName, master_id_dfs)

    # Grouping sets count all of a table's id columns in one scan while preserving their types.
    referenced_id_dfs = []
    league = col("league_name")
    for table, names in ID_COLUMNS.items():
        df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
        columns = [col(name) for name in names]
        non_null_column = coalesce(
            *(when(isnotnull(name), lit(name)) for name in names)
        )
        grouped = df.groupingSets(
            [[league, column] for column in columns], league, *columns
        )
        ids = grouped.agg(count("*").alias("row_count")).select(
            lit(table).alias("table_name"),
            non_null_column.alias("column_name"),
            "league_name",
            coalesce(*(column.cast("string") for column in columns)).alias("id_value"),
            "row_count",
        )
        referenced_id_dfs.append(ids)
    referenced_ids = reduce(DataFrame.unionByName, referenced_id_dfs)

    return (
        referenced_ids.filter(col("id_value").isNotNull())
        .withColumn("id_column", substring_index("column_name", "_", -2))
        .join(master_ids.distinct(), master_ids.columns, "left_anti")
        .select(*referenced_ids.columns)
    )


def season_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each game's season label against the season derived from its date."""
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    season = col("season")
    derived_season = col("derived_season")
    verdict = (
        when(derived_season.isNull(), "unknown")
        .when(start_year(season).isNull(), "no_label")
        .when(season == derived_season, "ok")
        .otherwise("differs")
    )
    return (
        master_games.select(*GAME_KEYS, "game_date", "season")
        .distinct()
        .join(broadcast(leagues), "league_name", "left")
        .withColumn("derived_season", season_of(col("game_date"), col("season_format")))
        .select(
            *GAME_KEYS,
            "game_date",
            "season",
            "derived_season",
            verdict.alias("verdict"),
        )
    )


def season_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games, teams and players per league and season; flag missing seasons, drops and spikes."""
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )

    season_keys = ["league_name", "start_year"]
    year = start_year(col("season"))
    valid_games = master_games.withColumn("start_year", year).dropna(
        subset=["start_year", "game_id"]
    )
    game_counts = valid_games.groupBy(*season_keys).agg(
        count_distinct("game_id").alias("games")
    )
    team_counts = (
        valid_games.withColumn(
            "team_id", explode(array("home_team_id", "away_team_id"))
        )
        .groupBy(*season_keys)
        .agg(count_distinct("team_id").alias("teams"))
    )
    player_counts = (
        master_players.withColumn("start_year", year)
        .groupBy(*season_keys)
        .agg(count_distinct("player_id").alias("players"))
    )
    season_spine = (
        valid_games.groupBy("league_name")
        .agg(sequence(F.min("start_year"), F.max("start_year")).alias("years"))
        .select("league_name", explode("years").alias("start_year"))
    )

    games = col("games")
    previous_games = col("previous_games")
    flag = (
        when(games == 0, "absent")
        .when(previous_games.isNull(), "first")
        .when(2 * games < previous_games, "drop")
        .when(games > 2 * previous_games, "jump")
        .otherwise("ok")
    )
    by_year = Window.partitionBy("league_name").orderBy("start_year")
    return (
        season_spine.join(game_counts, season_keys, "left")
        .join(team_counts, season_keys, "left")
        .join(player_counts, season_keys, "left")
        .fillna(0)
        .withColumn("previous_games", lag("games").over(by_year))
        .withColumn("flag", flag)
    )


def box_score_reconciliation(
    spark: SparkSession, data_dir: str, *, endpoint: str = "GameBoxBasicV3"
) -> DataFrame:
    """Check that the player points in each game's latest box score sum to each team's score."""
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    team_keys = [*GAME_KEYS, "team_id"]
    home_and_away = array(
        struct(
            col("home_team_id").alias("team_id"), col("home_points").alias("points")
        ),
        struct(
            col("away_team_id").alias("team_id"), col("away_points").alias("points")
        ),
    )
    scores = (
        master_games.select(*GAME_KEYS, inline(home_and_away))
        .dropna()
        .groupBy(*team_keys)
        .agg(F.max("points").alias("master_points"))
    )

    is_box_score = (col("endpoint_name") == endpoint) & (col("dataset") == "a")
    agg_exprs = count("*").alias("box_rows"), zeroifnull(F.sum("points")).alias(
        "box_points"
    )
    with small_tasks(spark):
        # Checkpoint the box score rows so that the full table is scanned only once.
        _, box_rows = latest_collections(game_stats.filter(is_box_score).checkpoint())
        box_totals = box_rows.groupBy(*team_keys).agg(*agg_exprs).checkpoint()

    verdict = (
        when(col("box_rows") == 0, "no_box")
        .when(col("box_points") == col("master_points"), "match")
        .otherwise("differs")
    )
    return (
        scores.join(box_totals, team_keys, "left")
        .fillna({"box_rows": 0})
        .withColumn("verdict", verdict)
    )


def season_totals_from_logs(
    spark: SparkSession, data_dir: str, *, endpoint: str = "PlayerSplitsDashboard"
) -> DataFrame:
    """Recompute season totals from the latest game logs and reconcile points with the dashboard."""
    paths = TablePaths(spark, data_dir)
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    version = struct(
        "data_collected_date", "points", "minutes_played", "rebounds", "assists"
    )
    metrics = ["minutes_played", "points", "rebounds", "assists"]
    totals = (
        game_logs.dropna(subset=[*PLAYER_SEASON_KEYS, "game_id"])
        .groupBy(*PLAYER_SEASON_KEYS, "game_id")
        .agg(F.max(version).alias("game"))
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            count_if(col("game.minutes_played") > 0).alias("games_played"),
            *(coalesce(F.sum(f"game.{name}"), lit(0)).alias(name) for name in metrics),
        )
    )

    latest_points = F.max(struct("data_collected_date", "points"))["points"]
    dashboards = (
        keyed_stats.filter((col("endpoint_name") == endpoint) & (col("dataset") == "a"))
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(coalesce(latest_points, lit(0)).alias("dashboard_points"))
    )

    dashboard_points = col("dashboard_points")
    verdict = (
        when(dashboard_points.isNull(), "no_dashboard")
        .when(dashboard_points == col("points"), "match")
        .when(dashboard_points < col("points"), "dashboard_behind")
        .otherwise("logs_behind")
    )
    return totals.join(dashboards, PLAYER_SEASON_KEYS, "left").withColumn(
        "verdict", verdict
    )


def latest_collections(
    game_stats: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of each game's collections and the deduplicated rows of the latest one.

    Both exclude rows with a null game id. A game with at least `hot_key_rows` rows is a hot key.
    """
    ensure_checkpoint_dir(game_stats.sparkSession)
    keys = [*STORED_TABLE_KEYS, "game_id"]
    rows_with_id = game_stats.filter(col("game_id").isNotNull())
    with small_tasks(game_stats.sparkSession):
        summary = (
            rows_with_id.groupBy(*keys, "data_collected_date")
            .count()
            .groupBy(*keys)
            .agg(
                F.max("data_collected_date").alias("kept_at"),
                count("*").alias("collections"),
                F.sum("count").alias("rows_before"),
            )
            .checkpoint()
        )
    n_rows = summary.agg(F.sum("rows_before")).first()[0] or 0

    # Broadcast join the hot keys so that their rows stay distributed across tasks.
    # The remaining rows are shuffled once, by game, for both the join and the deduplication. Their
    # lookup table only needs the games that were collected more than once.
    hot_keys = (
        summary.filter(col("rows_before") >= hot_key_rows)
        .orderBy(desc("rows_before"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, "kept_at")
    )
    repeated_games = summary.filter(col("collections") > 1).select(*keys, "kept_at")
    is_latest = col("kept_at").isNull() | (col("data_collected_date") == col("kept_at"))
    dedup_cols = [name for name in game_stats.columns if name not in LINEAGE_COLUMNS]
    latest_hot = (
        rows_with_id.join(broadcast(hot_keys), keys)
        .filter(is_latest)
        .dropDuplicates(dedup_cols)
    )
    non_hot_rows = rows_with_id.join(broadcast(hot_keys), keys, "left_anti")
    latest_non_hot = (
        spread(non_hot_rows, keys, n_rows)
        .join(repeated_games.hint("shuffle_hash"), keys, "left")
        .filter(is_latest)
        .dropDuplicates(dedup_cols)
    )
    return summary, latest_hot.unionByName(latest_non_hot).select(*game_stats.columns)


def compact_repeated_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rewrite game_stats with each game's deduplicated latest collection; return a per-game report.

    Rows with a null game id have no key to deduplicate on, so all are kept. A game with at least
    `hot_key_rows` rows is a hot key. A partitioned table stays partitioned.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    schema = get_merged_schema(spark, GAME_STATS_SCHEMA, paths["game_stats"])
    game_stats = spark.read.schema(schema).parquet(*paths["game_stats"])

    keys = [*STORED_TABLE_KEYS, "game_id"]
    summary_before, latest = latest_collections(game_stats, hot_key_rows)
    compacted = latest.unionByName(game_stats.filter(col("game_id").isNull()))
    with small_tasks(spark):
        if any(map(part_of, paths["game_stats"])):
            master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
                *paths["master_games"]
            )
            partitioned = with_part(compacted.checkpoint(), master_games).hint(
                "rebalance", "part"
            )
            target = paths.new_load("game_stats", "part=")
            partitioned = partitioned.sortWithinPartitions("part", "dataset", "game_id")
            partitioned.write.partitionBy("part").parquet(target)
        else:
            target = paths.new_load("game_stats", "snapshot")
            compacted.sortWithinPartitions(
                "endpoint_name", "dataset", *GAME_KEYS
            ).write.parquet(target)
    refresh_index_after_write(paths, "game_stats")

    summary_after = (
        spark.read.schema(schema)
        .parquet(target)
        .groupBy(*keys)
        .agg(count("*").alias("rows_after"), F.sum("points").alias("points_after"))
    )
    n_games = summary_before.count()
    summary_before, summary_after = (
        spread(df, keys, n_games) for df in (summary_before, summary_after)
    )
    with small_tasks(spark):
        return summary_before.join(summary_after, keys).checkpoint()


def profile_stored_tables(
    spark: SparkSession, data_dir: str, *, table: str = "game_stats"
) -> DataFrame:
    """Profile each endpoint table's columns: row, null, distinct and blank counts, and ranges.

    `table` is game_stats or keyed_stats. A single scan counts the rows per column and value, with
    map-side aggregation, and all metrics are derived from those counts. The stacked tables are
    sparse, so nulls are filtered out and their count is computed by subtraction.
    """
    paths = TablePaths(spark, data_dir)
    stats = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])

    # Unpivot each value into the value column for its type. The sentinel column_no -1 counts rows.
    value_cols = {
        "string": "text",
        "bigint": "whole",
        "double": "fraction",
        "timestamp_ntz": "time",
    }
    types = {
        name: "bigint" if data_type == "int" else data_type
        for name, data_type in stats.drop(*STORED_TABLE_KEYS).dtypes
    }
    stack_args = []
    for column_no, name in enumerate([None, *types], start=-1):
        stack_args.append(lit(column_no))
        for value_type in value_cols:
            value = col(name) if types.get(name) == value_type else lit(None)
            stack_args.append(value.cast(value_type))

    group_keys = ["endpoint_name", "dataset"]
    unpivoted_cols = ["column_no", *value_cols.values()]
    is_row_count = col("column_no") < 0
    value_counts = (
        stats.select(
            *group_keys, stack(lit(len(types) + 1), *stack_args).alias(*unpivoted_cols)
        )
        .filter(
            is_row_count
            | reduce(or_, [col(name).isNotNull() for name in value_cols.values()])
        )
        .groupBy(*group_keys, *unpivoted_cols)
        .agg(count("*").alias("holders"))
    )

    all_columns = lit(list(types))
    column_names = when(is_row_count, all_columns).otherwise(
        array(get(all_columns, "column_no"))
    )
    is_text = col("column_name").isin(
        [name for name in types if types[name] == "string"]
    )
    frequency = col("holders")
    blanks = when(trim("text") == "", frequency).otherwise(0)
    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    return (
        value_counts.withColumn("column_name", explode(column_names))
        .groupBy(*group_keys, "column_name")
        .agg(
            F.sum(when(is_row_count, frequency)).alias("row_count"),
            F.sum(when(is_row_count, frequency).otherwise(-frequency)).alias(
                "null_count"
            ),
            count_if(~is_row_count).alias("distinct_count"),
            when(is_text, F.sum(blanks)).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct games, players and player-games per endpoint table, shuffling only sketches.

    Theta sketches keep the smallest hashes, so an estimate depends only on the set of values and
    is unaffected by row order or duplicates.
    """
    paths = TablePaths(spark, data_dir)
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    def estimate_distinct(has_keys: Column, *keys: str) -> Column:
        sketch = theta_sketch_agg(when(has_keys, xxhash64(*keys)), SKETCH_BITS)
        return theta_sketch_estimate(sketch)

    has_game = col("game_id").isNotNull()
    has_player = col("player_id").isNotNull()
    return game_stats.groupBy(*STORED_TABLE_KEYS).agg(
        count("*").alias("row_count"),
        estimate_distinct(has_game, "game_id").alias("approx_games"),
        estimate_distinct(has_player, "player_id").alias("approx_players"),
        estimate_distinct(has_game & has_player, "game_id", "player_id").alias(
            "approx_player_games"
        ),
    )
