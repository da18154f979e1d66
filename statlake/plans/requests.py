"""Build API request parameters from the endpoint catalog, master tables and game logs."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_add,
    when,
)

from statlake.functions.catalog import (
    AS_OF,
    CURRENT_SEASON,
    FIRST_SEASON,
    MASTER_TABLES,
    NEXT_SEASON,
    season_label,
    season_of,
)
from statlake.operators.joins import flag_games
from statlake.operators.ordering import collapse_runs, with_range_slices
from statlake.sources.folders import TablePaths
from statlake.sources.schemas import (
    TABLE_SCHEMAS,
    ENDPOINTS_SCHEMA,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
    MASTER_PLAYERS_SCHEMA,
    MASTER_TEAMS_SCHEMA,
    PLAYER_GAME_LOGS_SCHEMA,
)

PLAYER_SEASON_KEYS = ["league_name", "player_id", "season"]

# Maps each parameter source backed by a master table to its ID column.
MASTER_SOURCES = {
    "from_mastergames": "game_id",
    "from_masterplayers": "player_id",
    "from_masterteams": "team_id",
}
RECENT_DAYS = 30

# Season types requested from the game listing. IST exists only from 2023 on.
LISTED_SEASON_TYPES = ["Regular Season", "Playoffs", "Pre Season", "All Star", "IST"]
FIRST_IST_SEASON = 2023

# Known-good IDs for probe requests, used when a league has no candidates in the master table.
FALLBACK_IDS = {
    "game_id": "0322400000001",
    "player_id": "90001",
    "team_id": "7300000001",
}

# Test mode limits: requests per kind, and the number of players, teams and seasons to pair.
SAMPLE_SIZE = 10
SAMPLE_PLAYERS = 5
SAMPLE_TEAMS = 3
SAMPLE_SEASONS = 3

YEARS_PER_BLOCK = 50_000


def request_parameter_frame(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a `request` array of 'name=value' parameters for each ID an endpoint is missing.

    Only endpoints that take exactly one parameter from a master table are included. Their other
    parameters resolve to the league's current season, the bounds of the last 30 days, or literals.
    """
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    def has_name_and_source(param: Column) -> Column:
        return param["param_name"].isNotNull() & param["param_source"].isNotNull()

    id_sources = F.filter(
        "entries.param_source", lambda source: source.isin(*MASTER_SOURCES)
    )
    single_id_endpoints = (
        catalog.select(
            "endpoint_name",
            F.filter("param_sources", has_name_and_source).alias("entries"),
        )
        .filter(size(id_sources) == 1)
        .withColumn("id_source", get(id_sources, 0))
    )
    source_by_endpoint = dict(
        single_id_endpoints.select("endpoint_name", "id_source").collect()
    )

    missing_dfs = []
    for source, id_column in MASTER_SOURCES.items():
        endpoints = [
            name for name in source_by_endpoint if source_by_endpoint[name] == source
        ]
        table = MASTER_TABLES[id_column]
        master = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths[table])
        ids = master.select("league_name", id_column).dropna().distinct()
        if id_column == "game_id":
            missing_ids = flag_games(ids, endpoints, stored=game_stats).filter(
                ~col("stored")
            )
        else:
            exploded_endpoints = explode(lit(endpoints).cast("array<string>"))
            expected_ids = ids.withColumn("endpoint_name", exploded_endpoints)
            endpoint_stats = keyed_stats.filter(col("endpoint_name").isin(endpoints))
            stored_ids = endpoint_stats.select(*expected_ids.columns).distinct()
            missing_ids = expected_ids.join(
                stored_ids, expected_ids.columns, "left_anti"
            )
        id_value = col(id_column).cast("string").alias("id_value")
        missing_dfs.append(missing_ids.select("endpoint_name", "league_name", id_value))

    today = as_of.date()
    current_seasons = leagues.select(
        "league_name",
        season_of(lit(today), col("season_format")).alias("current_season"),
    )

    def format_param(param: Column) -> Column:
        name = param["param_name"]
        source = param["param_source"]
        value = (
            when(source.isin(*MASTER_SOURCES), col("id_value"))
            .when(source == "current_season", col("current_season"))
            .when(source != "dynamic_date_range", source)
            .when(
                lower(name).contains("from"), str(today - timedelta(days=RECENT_DAYS))
            )
            .when(lower(name).contains("to"), str(today))
        )
        return concat(name, lit("="), value)

    return (
        reduce(DataFrame.unionByName, missing_dfs)
        .join(broadcast(current_seasons), "league_name")
        .join(broadcast(single_id_endpoints), "endpoint_name")
        .withColumn("request", array_compact(transform("entries", format_param)))
        .select("endpoint_name", "league_name", "id_value", "request")
    )


def master_request_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    since_season: int = FIRST_SEASON,
    until_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Return `master_games` requests by league, season and season type, with stored game counts."""
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    join_keys = ["league_name", "season", "season_type"]
    stored_counts = (
        master_games.replace("Preseason", "Pre Season", "season_type")
        .groupBy(*join_keys)
        .agg(count_distinct("game_id").alias("stored_games"))
    )

    year = col("season_start_year")
    years = lit(list(range(since_season, until_season + 1))).cast("array<int>")
    return (
        leagues.withColumn("season_start_year", explode(years))
        .filter(year >= col("start_year"))
        .withColumn("season", season_label(year, col("season_format")))
        .withColumn("season_type", explode(lit(LISTED_SEASON_TYPES)))
        .filter((col("season_type") != "IST") | (year >= FIRST_IST_SEASON))
        .join(stored_counts, join_keys, "left")
        .fillna({"stored_games": 0})
        .select(*join_keys, "league_id", "season_start_year", "stored_games")
    )


def career_season_requests(
    spark: SparkSession, data_dir: str, *, since_season: int = 2020
) -> DataFrame:
    """Return one request per player and career season, from `since_season` on."""
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )

    # Explode year ranges in blocks so that an outlier `to_year` cannot create an oversized array.
    block_end = least(try_add("block", lit(YEARS_PER_BLOCK - 1)), "to_year")
    return (
        master_players.dropna(subset=["player_id", "from_year", "to_year"])
        .withColumn("from_year", greatest("from_year", lit(since_season)))
        .filter(col("from_year") <= col("to_year"))
        .withColumn(
            "block", explode(sequence("from_year", "to_year", lit(YEARS_PER_BLOCK)))
        )
        .withColumn("start_year", explode(sequence("block", block_end)))
        .select("league_name", "player_id", "start_year")
        .distinct()
        .join(broadcast(leagues.select("league_name", "season_format")), "league_name")
        .withColumn("season", season_label(col("start_year"), col("season_format")))
        .drop("season_format")
    )


def player_team_seasons(
    spark: SparkSession, data_dir: str, *, endpoint: str = "PlayerShotMotion"
) -> DataFrame:
    """Return the (player, team, season) combinations for endpoints that require a player's team.

    Each row has a game count and a `collected` flag, set if it is already stored for `endpoint`.
    """
    paths = TablePaths(spark, data_dir)
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    join_keys = ["league_name", "player_id", "team_id", "season"]
    stored_keys = (
        keyed_stats.filter((col("endpoint_name") == endpoint) & (col("dataset") == "a"))
        .select(*join_keys, lit(True).alias("collected"))
        .distinct()
    )
    return (
        game_logs.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count_distinct("game_id").alias("games"))
        .join(stored_keys, join_keys, "left")
        .fillna({"collected": False})
    )


def meaningful_minutes_players(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str = "PlayerSplitsDashboard",
    min_games: int = 5,
    min_minutes: int = 15,
) -> DataFrame:
    """Return player-seasons that meet the games and mean minutes thresholds for a dashboard call.

    Game logs are deduplicated to the latest record per player and game. Minutes are summed as
    decimals so that a mean exactly at the threshold doesn't depend on summation order.
    """
    paths = TablePaths(spark, data_dir)
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    stored_keys = (
        keyed_stats.filter((col("endpoint_name") == endpoint) & (col("dataset") == "a"))
        .select(*PLAYER_SEASON_KEYS, lit(True).alias("stored"))
        .distinct()
    )
    games = col("games_played")
    minutes = col("minutes")
    return (
        game_logs.dropna(subset=[*PLAYER_SEASON_KEYS, "game_id"])
        .groupBy(*PLAYER_SEASON_KEYS, "game_id")
        .agg(F.max(struct("data_collected_date", "minutes_played")).alias("latest"))
        .withColumn("minutes", col("latest.minutes_played").try_cast("decimal(18,1)"))
        .filter(minutes > 0)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(count("*").alias("games_played"), F.sum("minutes").alias("minutes"))
        .filter((games >= min_games) & (minutes >= games * min_minutes))
        .join(stored_keys, PLAYER_SEASON_KEYS, "left")
        .select(
            *PLAYER_SEASON_KEYS,
            "games_played",
            minutes.cast("double").alias("total_minutes"),
            (minutes.cast("double") / games).alias("mean_minutes"),
            col("stored").isNull().alias("needs_dashboard"),
        )
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive games by team. Each stint after the first marks a trade."""
    paths = TablePaths(spark, data_dir)
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )

    player_keys = ["league_name", "player_id"]
    sort_keys = ["game_date", "game_id", "team_id"]
    games = game_logs.select(*player_keys, *sort_keys).dropna().distinct()
    stints = collapse_runs(
        with_range_slices(games, player_keys + sort_keys),
        player_keys,
        sort_keys,
        "team_id",
    )
    return stints.select(
        *player_keys,
        col("run_no").cast("int").alias("stint_no"),
        "team_id",
        col("first.game_date").alias("first_date"),
        col("last.game_date").alias("last_date"),
        col("length").alias("games"),
        col("previous").alias("previous_team_id"),
    )


def probe_parameters(
    spark: SparkSession, data_dir: str, *, current_season: int = CURRENT_SEASON
) -> DataFrame:
    """Select one game, player and team ID per league for probe requests.

    Takes the lowest ID among games from the previous two seasons, players from the previous
    season, and all teams. Falls back to `FALLBACK_IDS` when there are no candidates.
    """
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )
    master_teams = spark.read.schema(MASTER_TEAMS_SCHEMA).parquet(
        *paths["master_teams"]
    )

    last_year = current_season - 1
    candidates = {
        "game_id": master_games.filter(
            col("season_id").rlike(f"{last_year - 1}|{last_year}")
        ),
        "player_id": master_players.filter(col("season").contains(str(last_year))),
        "team_id": master_teams,
    }
    probe_dfs = []
    for id_column, candidate_df in candidates.items():
        min_ids = candidate_df.groupBy("league_name").agg(
            F.min(id_column).cast("string").alias("lowest"),
            count_distinct(id_column).alias("candidates"),
        )
        probe_df = leagues.join(min_ids, "league_name", "left").select(
            "league_name",
            lit(id_column).alias("param_name"),
            coalesce("lowest", lit(FALLBACK_IDS[id_column])).alias("param_value"),
            coalesce("candidates", lit(0)).alias("candidates"),
            col("lowest").isNull().alias("is_fallback"),
        )
        probe_dfs.append(probe_df)
    return reduce(DataFrame.unionByName, probe_dfs)


def test_mode_sample(
    spark: SparkSession, data_dir: str, *, until_season: int = NEXT_SEASON
) -> DataFrame:
    """Return a small sample of each request kind for a test run.

    The sample is deterministic: it takes the lowest IDs and the latest seasons. Spark applies the
    `row_number` limit in each task before the shuffle, which avoids a full sort of any league.
    """
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )
    master_teams = spark.read.schema(MASTER_TEAMS_SCHEMA).parquet(
        *paths["master_teams"]
    )
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )

    games = master_games.select("league_name", "game_id", lit("game").alias("kind"))
    players = master_players.select(
        "league_name", "player_id", lit("player").alias("kind")
    )
    teams = master_teams.select("league_name", "team_id", lit("team").alias("kind"))
    player_teams = game_logs.select(
        *PLAYER_SEASON_KEYS, "team_id", lit("player_team_season").alias("kind")
    )
    candidates = (
        games.dropna()
        .unionByName(players.dropna(), allowMissingColumns=True)
        .unionByName(teams.dropna(), allowMissingColumns=True)
        .unionByName(player_teams.dropna(), allowMissingColumns=True)
        .distinct()
    )

    id_columns = ["game_id", "player_id", "team_id"]
    rank_window = Window.partitionBy("league_name", "kind").orderBy(
        desc("season"), *id_columns
    )
    sampled_ids = (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= SAMPLE_SIZE)
        .join(broadcast(leagues), "league_name")
    )

    # Emit each sampled ID once with a null year, and also pair the top-ranked ones with seasons.
    kind = col("kind")
    rank = col("place")
    year = col("year")
    years = range(until_season - SAMPLE_SEASONS + 1, until_season + 1)
    max_paired_rank = when(kind == "player", SAMPLE_PLAYERS).when(
        kind == "team", SAMPLE_TEAMS
    )
    pair_index = (rank - 1) * SAMPLE_SEASONS + year - years.start
    season = season_label(year, col("season_format"))
    keyed_requests = (
        sampled_ids.withColumn("year", explode(lit([None, *years])))
        .filter(
            year.isNull() | ((rank <= max_paired_rank) & (pair_index < SAMPLE_SIZE))
        )
        .select(
            "league_name",
            when(year.isNull(), kind)
            .otherwise(concat(kind, lit("_season")))
            .alias("kind"),
            *id_columns,
            coalesce(season, "season").alias("season"),
        )
    )
    league_requests = leagues.withColumn("year", explode(lit(list(years[-2:])))).select(
        "league_name",
        lit("season_type").alias("kind"),
        season.alias("season"),
        explode(lit(["Regular Season", "Playoffs"])).alias("season_type"),
    )
    return keyed_requests.unionByName(league_requests, allowMissingColumns=True)
