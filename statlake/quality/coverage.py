"""Collection coverage reports: overall, by season, over time, and by gap.

A postponed game appears twice in the master table, so its latest date and season are used.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    format_string,
    lit,
    lower,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from statlake.functions.catalog import (
    AS_OF,
    MASTER_TABLES,
    expects_every_game,
    start_year,
)
from statlake.operators.joins import (
    MAX_BROADCAST_ROWS,
    flag_games,
    join_around_hot_keys,
)
from statlake.operators.ordering import collapse_runs, with_range_slices
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir
from statlake.sources.key_index import flag_stored_games, stored_ids
from statlake.sources.schemas import (
    TABLE_SCHEMAS,
    ENDPOINTS_SCHEMA,
    FAILED_API_CALLS_SCHEMA,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
    PLAYER_GAME_LOGS_SCHEMA,
)

GAME_KEYS = ["league_name", "game_id"]
ENDPOINT_TABLE_KEYS = ["league_name", "endpoint_name"]

# Keyed endpoints checked by the completeness report, grouped by request key.
SEASON_KEYED_ENDPOINTS = ["SeasonDuels"]
TEAM_SEASON_KEYED_ENDPOINTS = ["TeamSquad", "TeamSeasonLogs"]

# Number of sample games per league and category.
SAMPLE_SIZES = {"collected": 5, "failed": 5, "never_attempted": 10}

# Sort order of priorities in reports; unlisted values sort last.
PRIORITY_ORDER = ["high", "medium", "low", "unknown", "None"]


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection completeness, with one row per league, section and name.

    The sections are `master` (row counts), `per_game` (coverage of master_games, which can exceed
    100% if unlisted ids are stored), `keyed` (row and distinct key counts) and `gated` (endpoints
    that cannot be planned until the league has game logs). Missing tables are treated as empty.
    """
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )

    entries = catalog.withColumn("per_game", expects_every_game()).collect()
    names = {
        "master": list(MASTER_TABLES.values()),
        "per_game": [row.endpoint_name for row in entries if row.per_game],
        "keyed": SEASON_KEYED_ENDPOINTS + TEAM_SEASON_KEYED_ENDPOINTS,
        "gated": [
            e.endpoint_name
            for e in entries
            if e.combination_type == "player_team_season"
        ],
    }

    # A null id is counted once on each side but never joins, so it is always reported as missing.
    games = master_games.select(*GAME_KEYS, lit(True).alias("listed")).distinct()
    primary_stats = game_stats.filter(col("dataset") == "a")
    per_game_counts = (
        flag_games(games, names["per_game"], "full", stored=primary_stats)
        .groupBy("league_name", col("endpoint_name").alias("name"))
        .agg(
            count("listed").alias("universe"),
            count_if("stored").alias("present"),
            count_if(col("listed") & ~col("stored")).alias("missing"),
        )
        .withColumn("section", lit("per_game"))
    )

    # As in SQL's COUNT(DISTINCT ...), a null key is ignored but a composite key with nulls counts.
    is_team_keyed = col("endpoint_name").isin(TEAM_SEASON_KEYED_ENDPOINTS)
    request_key = struct(when(is_team_keyed, col("team_id")), "season")
    keyed_counts = (
        keyed_stats.filter(
            col("endpoint_name").isin(names["keyed"]) & (col("dataset") == "a")
        )
        .withColumn("key", when(is_team_keyed | col("season").isNotNull(), request_key))
        .groupBy("league_name", col("endpoint_name").alias("name"))
        .agg(
            count("*").alias("row_count"), count_distinct("key").alias("distinct_keys")
        )
        .withColumn("section", lit("keyed"))
    )

    gated_counts = (
        game_logs.groupBy("league_name")
        .agg(count("*").alias("row_count"))
        .withColumn("name", explode(lit(names["gated"]).cast("array<string>")))
        .withColumn("section", lit("gated"))
    )

    counts = per_game_counts.unionByName(keyed_counts, allowMissingColumns=True)
    counts = counts.unionByName(gated_counts, allowMissingColumns=True)
    for table in names["master"]:
        master = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
        master_counts = (
            master.groupBy("league_name")
            .agg(count("*").alias("row_count"))
            .withColumns({"section": lit("master"), "name": lit(table)})
        )
        counts = counts.unionByName(master_counts, allowMissingColumns=True)

    report_items = lit(
        [[section, name] for section in names for name in names[section]]
    )
    report_keys = leagues.withColumn("line", explode(report_items)).select(
        "league_name", col("line")[0].alias("section"), col("line")[1].alias("name")
    )

    section = col("section")
    is_per_game = section == "per_game"
    coverage_pct = floor(100 * col("present") / col("universe"))
    verdict = (
        when(
            section == "gated", when(col("row_count") > 0, "READY").otherwise("BLOCKED")
        )
        .when(is_per_game & (col("universe") == 0), "EMPTY")
        .when(is_per_game & (col("missing") == 0), "complete")
        .when(is_per_game, format_string("gaps (%d%%)", coverage_pct))
    )
    return (
        report_keys.join(counts, report_keys.columns, "left")
        .fillna(0)
        .select(
            *report_keys.columns,
            when(section.isin("master", "keyed"), col("row_count")).alias("row_count"),
            when(section == "keyed", col("distinct_keys")).alias("distinct_keys"),
            when(is_per_game, col("universe")).alias("universe"),
            when(is_per_game, col("present")).alias("present"),
            when(is_per_game, col("missing")).alias("missing"),
            verdict.alias("verdict"),
        )
    )


def coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master games covered by each high-priority per-game endpoint, per season."""
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    endpoints = [
        row.endpoint_name for row in catalog.filter(expects_every_game()).collect()
    ]
    games = (
        master_games.filter(col("game_id").isNotNull())
        .groupBy(*GAME_KEYS)
        .agg(F.max(start_year(col("season"))).alias("start_year"))
    )

    gap_label = format_string(
        "gaps (%d%%)", floor(100 * col("covered") / col("universe"))
    )
    return (
        flag_stored_games(paths, games, endpoints)
        .groupBy("endpoint_name", "league_name", "start_year")
        .agg(count("*").alias("universe"), count_if("stored").alias("covered"))
        .withColumn("missing", col("universe") - col("covered"))
        .withColumn(
            "verdict", when(col("missing") == 0, "complete").otherwise(gap_label)
        )
    )


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's daily count of newly covered games and its cumulative coverage.

    The running total is computed over daily aggregates rather than individual games.
    """
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    games = (
        master_games.filter(col("game_id").isNotNull()).select(*GAME_KEYS).distinct()
    )
    league_totals = games.groupBy("league_name").agg(count("*").alias("universe"))
    daily_counts = (
        game_stats.filter(
            (col("dataset") == "a") & col("data_collected_date").isNotNull()
        )
        .groupBy("endpoint_name", *GAME_KEYS)
        .agg(F.min("data_collected_date").cast("date").alias("collected_on"))
        .join(games, GAME_KEYS, "left_semi")
        .groupBy(*ENDPOINT_TABLE_KEYS, "collected_on")
        .agg(count("*").alias("new_games"))
    )

    cumulative_window = Window.partitionBy(*ENDPOINT_TABLE_KEYS).orderBy("collected_on")
    return (
        daily_counts.withColumn(
            "covered_games", F.sum("new_games").over(cumulative_window)
        )
        .join(league_totals, "league_name")
        .select(
            *daily_counts.columns,
            "covered_games",
            (col("universe") - col("covered_games")).alias("remaining_games"),
            (100 * col("covered_games") / col("universe")).alias("covered_pct"),
        )
    )


def gap_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of consecutive missing games per league and high-priority endpoint.

    Long runs indicate outages or periods without data; single-game runs are isolated misses. Games
    are range-partitioned once, and the slices are reused for all endpoints.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    endpoints = [
        row.endpoint_name for row in catalog.filter(expects_every_game()).collect()
    ]
    sort_keys = ["game_date", "game_id"]
    games = (
        master_games.dropna(subset=sort_keys)
        .groupBy(*GAME_KEYS)
        .agg(F.max("game_date").alias("game_date"))
    )
    sliced_games = with_range_slices(games, ["league_name", *sort_keys])
    flagged_games = flag_stored_games(paths, sliced_games, endpoints)
    return (
        collapse_runs(flagged_games, ENDPOINT_TABLE_KEYS, sort_keys, "stored")
        .filter(~col("stored"))
        .select(
            "endpoint_name",
            "league_name",
            col("first.game_id").alias("first_game_id"),
            col("last.game_id").alias("last_game_id"),
            col("first.game_date").alias("first_date"),
            col("last.game_date").alias("last_date"),
            col("length").alias("games"),
            col("is_last").alias("ongoing"),
        )
    )


def partial_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games stored in only some of their endpoint's datasets, e.g. after an interrupted load.

    A game is marked `hidden` if it is in the primary dataset, since it won't be requested again.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    datasets = sort_array(collect_set("dataset"))
    games = (
        game_stats.filter(col("game_id").isNotNull())
        .select(*ENDPOINT_TABLE_KEYS, "game_id", "dataset")
        .distinct()
        .groupBy(*ENDPOINT_TABLE_KEYS, "game_id")
        .agg(datasets.alias("present_datasets"))
        .checkpoint()
    )
    expected_datasets = (
        games.select("endpoint_name", explode("present_datasets").alias("dataset"))
        .groupBy("endpoint_name")
        .agg(datasets.alias("expected"))
    )
    if expected_datasets.count() <= MAX_BROADCAST_ROWS:
        games = games.join(broadcast(expected_datasets), "endpoint_name")
    else:
        games = join_around_hot_keys(
            games, expected_datasets, ["endpoint_name"], "inner"
        )

    return games.filter(size("present_datasets") < size("expected")).select(
        *ENDPOINT_TABLE_KEYS,
        "game_id",
        "present_datasets",
        array_except("expected", "present_datasets").alias("absent_datasets"),
        array_contains("present_datasets", "a").alias("hidden"),
    )


def collection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected, failed and never attempted master games for each per-game endpoint.

    Stored data takes precedence over a logged failure, since a successful retry doesn't clear the
    log. `stored_ids` and `failed_ids` are the total sizes of the two id sets, which may overlap and
    may include ids that are not in master_games.
    """
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    per_game_catalog = catalog.filter(array_contains("required_params", "game_id"))
    endpoints = [row.endpoint_name for row in per_game_catalog.collect()]
    tables = leagues.select(
        "league_name",
        explode(lit(endpoints).cast("array<string>")).alias("endpoint_name"),
    )
    prefixes = tables.withColumn(
        "endpoint_prefix", lower(concat_ws("_", *ENDPOINT_TABLE_KEYS))
    )
    failures = (
        failure_log.filter(col("id_column").isin("game_id", "gameid"))
        .join(broadcast(prefixes), "endpoint_prefix")
        .withColumnRenamed("id_value", "game_id")
    )
    games = master_games.select(*GAME_KEYS, lit(True).alias("listed")).distinct()
    stored_games = stored_ids(paths, endpoints, "game_id")

    is_listed = col("listed")
    is_stored = col("stored")
    has_failure = col("logged")
    counts = (
        flag_games(games, endpoints, "full", stored=stored_games, logged=failures)
        .filter(col("game_id").isNotNull())
        .groupBy(*ENDPOINT_TABLE_KEYS)
        .agg(
            count_if(is_listed).alias("universe"),
            count_if(is_stored).alias("stored_ids"),
            count_if(has_failure).alias("failed_ids"),
            count_if(is_listed & is_stored).alias("collected"),
            count_if(is_listed & ~is_stored & has_failure).alias("failed"),
            count_if(is_listed & ~is_stored & ~has_failure).alias("never_attempted"),
            count_if(is_listed & ~is_stored).alias("left_to_pull"),
        )
    )

    numerators = {
        "collected_pct": "collected",
        "failed_pct": "failed",
        "never_pct": "never_attempted",
    }
    percentages = {
        name: F.round(try_divide(100 * col(numerator), "universe"), 1)
        for name, numerator in numerators.items()
    }
    return (
        tables.join(counts, ENDPOINT_TABLE_KEYS, "left")
        .fillna(0)
        .withColumns(percentages)
    )


def breakdown_samples(
    spark: SparkSession, data_dir: str, *, endpoint: str = "GameBoxBasicV3"
) -> DataFrame:
    """Sample collected, failed and never attempted games per league for spot checks.

    The sample is the lowest ids in each category. Spark applies the row number limit within each
    task before the shuffle, which avoids a full sort of any category.
    """
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    stored_games = (
        stored_ids(paths, [endpoint], "game_id")
        .select(*GAME_KEYS, lit("collected").alias("if_stored"))
        .distinct()
    )
    failed_games = (
        failure_log.filter(col("id_column").isin("game_id", "gameid"))
        .filter(col("endpoint_prefix").endswith(f"_{endpoint.lower()}"))
        .select("endpoint_prefix", col("id_value").alias("game_id"))
        .distinct()
        .withColumn("if_logged", lit("failed"))
    )
    group_keys = ["league_name", "category"]
    games = (
        master_games.filter(col("game_id").isNotNull())
        .select(*GAME_KEYS)
        .distinct()
        .join(stored_games, GAME_KEYS, "left")
        .withColumn(
            "endpoint_prefix", lower(concat("league_name", lit(f"_{endpoint}")))
        )
        .join(failed_games, ["endpoint_prefix", "game_id"], "left")
        .withColumn(
            "category", coalesce("if_stored", "if_logged", lit("never_attempted"))
        )
        .select(*group_keys, "game_id")
    )

    category_sizes = games.groupBy(*group_keys).agg(count("*").alias("category_size"))
    sample_window = Window.partitionBy(*group_keys).orderBy("game_id")
    sample_limits = map_from_arrays(
        lit(list(SAMPLE_SIZES)), lit(list(SAMPLE_SIZES.values()))
    )
    return (
        games.withColumn("sample_pos", row_number().over(sample_window))
        .filter(col("sample_pos") <= max(SAMPLE_SIZES.values()))
        .filter(col("sample_pos") <= sample_limits[col("category")])
        .join(category_sizes, group_keys)
    )


def table_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each endpoint table's last write time and its lag in days behind the latest game."""
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    table_keys = [*ENDPOINT_TABLE_KEYS, "dataset"]
    aggs = [
        count("*").alias("row_count"),
        F.max("data_collected_date").alias("collected_at"),
    ]
    games = master_games.groupBy(*GAME_KEYS).agg(F.max("game_date").alias("game_date"))
    watermarks = master_games.groupBy("league_name").agg(
        F.max("game_date").alias("mark")
    )
    stored_games = (
        game_stats.groupBy(*table_keys, "game_id")
        .agg(*aggs)
        .join(games, GAME_KEYS, "left")
    )
    keyed_tables = keyed_stats.groupBy(*table_keys).agg(*aggs)

    age = lit(as_of.isoformat()).cast("timestamp_ntz") - col("last_collected_at")
    return (
        stored_games.unionByName(keyed_tables, allowMissingColumns=True)
        .groupBy(*table_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("collected_at").alias("last_collected_at"),
            F.max("game_date").alias("newest_game_date"),
        )
        .join(watermarks, "league_name", "left")
        .select(
            *table_keys,
            "row_count",
            "last_collected_at",
            (age.cast("decimal(20,6)").cast("double") / 3600).alias("age_hours"),
            "newest_game_date",
            datediff("mark", "newest_game_date").alias("lag_days"),
        )
    )


def catalog_priority_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the endpoint catalog by priority: endpoints, version counts and stored rows."""
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    row_counts = (
        game_stats.select("endpoint_name")
        .union(keyed_stats.select("endpoint_name"))
        .groupBy("endpoint_name")
        .count()
    )
    position = array_position(lit(PRIORITY_ORDER), col("priority")).cast("int")
    return (
        catalog.join(row_counts, "endpoint_name", "left")
        .fillna({"priority": "unknown", "latest_version": False, "count": 0})
        .withColumn(
            "sort_pos", when(position > 0, position).otherwise(len(PRIORITY_ORDER) + 1)
        )
        .groupBy("priority", "sort_pos")
        .agg(
            count("*").alias("endpoint_count"),
            sort_array(collect_list("endpoint_name")).alias("endpoint_names"),
            count_if("latest_version").alias("latest_count"),
            count_if(~col("latest_version")).alias("older_count"),
            F.sum("count").alias("stored_rows"),
        )
    )
