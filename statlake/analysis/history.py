"""Curated historical tables: player stats per game and daily standings."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    avg,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    rank,
    regexp_substr,
    signum,
    size,
    sort_array,
    split,
    struct,
    trim,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from statlake.functions.catalog import start_year
from statlake.operators.joins import (
    GAME_KEY,
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    join_around_hot_keys,
)
from statlake.operators.sizing import small_tasks, spread
from statlake.quality.soundness import STORED_TABLE_KEYS, latest_collections
from statlake.sources.folders import (
    TablePaths,
    ensure_checkpoint_dir,
    build_partition_name,
    new_scratch_path,
)
from statlake.sources.schemas import (
    GAME_STATS_SCHEMA,
    MASTER_GAMES_SCHEMA,
    MASTER_PLAYERS_SCHEMA,
)

log = logging.getLogger(__name__)

PLAYER_KEY = ["league_name", "player_id"]
BOX_SCORE_ENDPOINT = "GameBoxBasicV3"
RATING_ENDPOINTS = {
    "advanced_rating": "GameBoxAdvancedV3",
    "motion_rating": "GameBoxMotionV3",
}

# A game's master rows are deduplicated by taking the maximum, ordered by these columns.
GAME_DETAIL_COLUMNS = [
    "game_date",
    "home_points",
    "away_points",
    "home_team_id",
    "away_team_id",
    "season",
]


def _take_last(values: Column, count: int) -> Column:
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def with_recent_points(
    stats: DataFrame, games: int, *, by_month: bool = True
) -> DataFrame:
    """Add each player's rolling average of points over the previous `games` games to dated rows.

    Windows are partitioned by player and month, with trailing rows carried over from earlier
    months, so a heavily skewed placeholder id is still spread over many tasks. If `by_month` is
    false, the window spans the whole career, which needs no shuffle when the input is already
    partitioned by player.
    """
    if not by_month:
        career_window = Window.partitionBy(*PLAYER_KEY).orderBy("game_date", "game_id")
        # Null dates sort first, so they never displace a dated row from the window frame.
        mean = avg(when(isnotnull("game_date"), F.col("points")))
        return stats.withColumn(
            "recent_points", mean.over(career_window.rowsBetween(-games, -1))
        )

    dated = stats.filter(isnotnull("game_date")).withColumn(
        "month", trunc("game_date", "month")
    )
    month_window = Window.partitionBy(*PLAYER_KEY, "month").orderBy(
        "game_date", "game_id"
    )
    # collect_list skips nulls, so wrap points in a struct to count games with null points too.
    preceding = collect_list(struct("points")).over(
        month_window.rowsBetween(-games, -1)
    )
    is_last = lead("game_id").over(month_window).isNull()
    windowed = dated.withColumns({"before": preceding, "is_last": is_last}).checkpoint()

    lookback_window = (
        Window.partitionBy(*PLAYER_KEY).orderBy("month").rowsBetween(-games, -1)
    )
    month_tail = array_append("before", struct("points"))
    prior_tails = flatten(collect_list(month_tail).over(lookback_window)).alias(
        "carried"
    )
    carryover = windowed.filter(F.col("is_last")).select(
        *PLAYER_KEY, "month", prior_tails
    )

    scores = array_compact(_take_last(concat("carried", "before"), games)["points"])
    mean = try_divide(aggregate(scores, lit(0.0), lambda acc, x: acc + x), size(scores))
    return (
        windowed.join(carryover, [*PLAYER_KEY, "month"])
        .select(*stats.columns, mean.alias("recent_points"))
        .unionByName(stats.filter(isnull("game_date")), allowMissingColumns=True)
    )


def _find_skewed_games(source: DataFrame, summary: DataFrame) -> DataFrame:
    """Return games that are hot keys in their latest collections alone, with their row `count`."""
    stored_game_key = [*STORED_TABLE_KEYS, "game_id"]
    candidates = (
        summary.filter(F.col("rows_before") >= HOT_KEY_ROWS)
        .orderBy(desc("rows_before"), *stored_game_key)
        .limit(MAX_HOT_KEYS)
    )
    return (
        source.join(broadcast(candidates), stored_game_key)
        .filter(F.col("data_collected_date").eqNullSafe(F.col("kept_at")))
        .groupBy(*GAME_KEY)
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS)
    )


def _join_box_scores_with_games(game_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Take the maximum box score and ratings per player and game, then left join `games`."""
    endpoint = F.col("endpoint_name")
    is_source = (F.col("dataset") == "a") & endpoint.isin(
        BOX_SCORE_ENDPOINT, *RATING_ENDPOINTS.values()
    )
    box_score = struct(
        "points", "rebounds", "assists", "turnovers", "team_id", "time_played"
    )
    box_score = when(endpoint == BOX_SCORE_ENDPOINT, box_score).alias("line")
    source = game_stats.filter(is_source).select(
        *STORED_TABLE_KEYS,
        "game_id",
        "data_collected_date",
        "player_id",
        box_score,
        "rating",
    )
    summary, latest = latest_collections(source)
    ratings = (
        when(endpoint == endpoint_name, latest["rating"]).alias(name)
        for name, endpoint_name in RATING_ENDPOINTS.items()
    )
    latest = latest.dropna(subset="player_id").select(
        *GAME_KEY, "player_id", "line", *ratings
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*GAME_KEY, "player_id")
            .agg(*(F.max(name).alias(name) for name in ["line", *RATING_ENDPOINTS]))
            .filter(isnotnull("line"))
            .select(*GAME_KEY, "player_id", "line.*", *RATING_ENDPOINTS)
        )

    # The aggregation and the join share one shuffle by game, unless skew would overload a task.
    skewed_games = _find_skewed_games(source, summary).checkpoint()
    if skewed_games.isEmpty():
        stats = deduplicate(
            spread(latest, GAME_KEY, summary.agg(F.sum("rows_before")).first()[0] or 0)
        )
    else:
        stats = deduplicate(latest).checkpoint()
    games = games.join(skewed_games, GAME_KEY, "full")
    return join_around_hot_keys(stats, games, GAME_KEY, "left", counted_in="count")


def _with_recent_points_and_names(
    stats: DataFrame, players: DataFrame, recent_games: int
) -> DataFrame:
    """Add `recent_points` and left join `players`, which holds each player's row `count`.

    The window and the join share one shuffle by player. Only hot keys are partitioned by month too.
    """
    hot_keys = (
        players.filter(F.col("count") >= HOT_KEY_ROWS)
        .orderBy(desc("count"), *PLAYER_KEY)
        .limit(MAX_HOT_KEYS)
    )
    non_skewed = stats.join(broadcast(hot_keys), PLAYER_KEY, "left_anti")
    non_skewed = spread(
        non_skewed, PLAYER_KEY, players.agg(F.sum("count")).first()[0] or 0
    )
    subsets = [with_recent_points(non_skewed, recent_games, by_month=False)]
    if not hot_keys.isEmpty():
        skewed = stats.join(broadcast(hot_keys), PLAYER_KEY, "left_semi")
        subsets.append(with_recent_points(skewed, recent_games))
    return reduce(
        DataFrame.unionByName,
        (
            join_around_hot_keys(df, players, PLAYER_KEY, "left", counted_in="count")
            for df in subsets
        ),
    )


def build_player_game_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    recent_games: int = 5
) -> DataFrame:
    """Rebuild `player_games`: box scores with ratings, opponent, result and rolling average points.

    Rows come from each game's latest collection. Duplicate stats and master records are resolved by
    taking the maximum. `recent_points` averages the player's previous `recent_games` games. Rows
    with no master record get nulls, and their counts are logged. The table is partitioned by league
    and season.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )

    games = master_games.groupBy(*GAME_KEY).agg(
        F.max(struct(*GAME_DETAIL_COLUMNS)).alias("game")
    )
    player_name = F.max(nullif(trim("player_name"), lit(""))).alias("player_name")
    players = master_players.groupBy(*PLAYER_KEY).agg(
        player_name, lit(True).alias("is_listed")
    )

    is_home = F.col("team_id") == F.col("game.home_team_id")
    is_away = F.col("team_id") == F.col("game.away_team_id")
    at_home = when(is_home, True).when(is_away, False)
    home_points = F.col("game.home_points")
    away_points = F.col("game.away_points")
    time_parts = split(regexp_substr("time_played", lit(r"\A[0-9]+:[0-9]{2}\z")), ":")
    partition = build_partition_name(
        lit(None), F.col("league_name"), start_year(F.col("season"))
    )

    def choose_by_side(if_home: Column, if_away: Column) -> Column:
        return when(at_home, if_home).when(~at_home, if_away)

    game_columns = {
        "has_game": isnotnull("game"),
        "game_date": F.col("game.game_date"),
        "season": F.col("game.season"),
        "at_home": at_home,
        "opponent_id": choose_by_side(
            F.col("game.away_team_id"), F.col("game.home_team_id")
        ),
        "won": choose_by_side(home_points > away_points, away_points > home_points),
    }
    with small_tasks(spark):
        stats = _join_box_scores_with_games(game_stats, games)
        stats = stats.withColumns(game_columns).drop("game", "count").checkpoint()
        players = (
            stats.groupBy(*PLAYER_KEY)
            .agg(
                F.count("*").alias("count"),
                count_if(~F.col("has_game")).alias("without_game"),
            )
            .join(players, PLAYER_KEY, "left")
            .checkpoint()
        )
    without_player = when(isnull("is_listed"), F.col("count"))
    unmatched_counts = players.agg(
        *(zeroifnull(F.sum(col)) for col in ("without_game", without_player))
    )
    log.info(
        "%d lines have no master game, and %d no master player",
        *unmatched_counts.first(),
    )

    player_games = _with_recent_points_and_names(stats, players, recent_games).select(
        *GAME_KEY,
        "player_id",
        "player_name",
        "team_id",
        "game_date",
        "season",
        "at_home",
        "opponent_id",
        "won",
        (time_parts[0].cast("double") + time_parts[1].cast("double") / 60).alias(
            "minutes_played"
        ),
        "points",
        "rebounds",
        "assists",
        "turnovers",
        *RATING_ENDPOINTS,
        "recent_points",
    )
    partitioned = player_games.withColumn("part", partition).hint("rebalance", "part")
    partitioned.write.partitionBy("part").parquet(
        paths.new_load("player_games", "part=")
    )
    return spark.read.schema(player_games.schema).parquet(
        *paths.current()["player_games"]
    )


def build_daily_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `daily_standings`: each league's regular-season standings after every game day.

    A team appears from its first game onward. A tie is neither a win nor a loss. `streak` counts
    the latest consecutive identical results; it is negative for losses and 0 after a tie. Teams are
    ranked by win percentage, then `point_diff`, and tied teams share a position. Duplicate master
    rows are resolved by taking the maximum. Windows process only one row per team and day.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    home_margin = F.col("home_points") - F.col("away_points")
    team_margins = [
        struct(F.col(team_col).alias("team_id"), margin.alias("margin"))
        for team_col, margin in (
            ("home_team_id", home_margin),
            ("away_team_id", -home_margin),
        )
    ]
    season_key = ["league_name", "season"]
    team_key = ["league_name", "season", "team_id"]
    team_day_key = [*team_key, "standing_date"]
    result = F.col("result")
    results = (
        master_games.filter(F.col("season_type") == "Regular Season")
        .filter(start_year(F.col("season")).isNotNull())
        .filter(F.col("home_team_id") != F.col("away_team_id"))
        .dropna(subset=["game_id", *GAME_DETAIL_COLUMNS])
        .groupBy(*GAME_KEY)
        .agg(F.max(struct(*GAME_DETAIL_COLUMNS)).alias("game"))
        .select(*GAME_KEY, "game.*")
        .withColumnRenamed("game_date", "standing_date")
        .select(*season_key, "standing_date", "game_id", inline(array(*team_margins)))
        .withColumn("result", signum("margin").cast("int"))
        .checkpoint()
    )

    # A day's final streak consists of the games after the last one with a different result.
    def get_last_game(outcome: int) -> Column:
        game_id = F.max(when(result == outcome, F.col("game_id")))
        return struct(game_id.alias("game_id"), lit(outcome).alias("result"))

    last_games = sort_array(array(*map(get_last_game, (-1, 0, 1))), asc=False)
    daily_last_games = results.groupBy(*team_day_key).agg(last_games.alias("lasts"))
    streak_boundary = F.col("lasts")[1]["game_id"]
    last_result = F.col("lasts")[0]["result"]
    daily_stats = (
        join_around_hot_keys(results, daily_last_games, team_day_key, "inner")
        .groupBy(*team_day_key, last_result.alias("closing"))
        .agg(
            F.count("*").alias("games"),
            count_if(result > 0).alias("wins"),
            count_if(result < 0).alias("losses"),
            F.sum("margin").alias("point_diff"),
            count_if(
                streak_boundary.isNull() | (F.col("game_id") > streak_boundary)
            ).alias("run"),
        )
    )

    team_window = Window.partitionBy(*team_key).orderBy("standing_date")
    same_last_result = F.col("closing").eqNullSafe(lag("closing").over(team_window))
    extends_streak = same_last_result & (F.col("run") == F.col("games"))
    next_date = lead("standing_date").over(team_window)
    running_totals = {
        name: F.sum(name).over(team_window)
        for name in ("games", "wins", "losses", "point_diff")
    }
    games_before_streak = F.max(
        when(~F.col("goes_on"), F.col("games") - F.col("run"))
    ).over(team_window)
    calendars = results.groupBy(*season_key).agg(
        collect_set("standing_date").alias("calendar")
    )

    def is_effective_on(date: Column) -> Column:
        return (date >= F.col("standing_date")) & coalesce(
            date < F.col("next_date"), lit(True)
        )

    rank_window = Window.partitionBy(*season_key, "standing_date").orderBy(
        desc(F.col("wins") / F.col("games")), desc("point_diff")
    )
    standings = (
        daily_stats.withColumns(
            {"goes_on": extends_streak, "next_date": next_date, **running_totals}
        )
        .withColumn("streak", F.col("closing") * (F.col("games") - games_before_streak))
        .join(calendars, season_key)
        .select(
            *season_key,
            explode(F.filter("calendar", is_effective_on)).alias("standing_date"),
            "team_id",
            *running_totals,
            "streak",
        )
        .withColumn("position", rank().over(rank_window))
    )
    output_path = paths.new_load("daily_standings", "snapshot")
    standings.write.parquet(output_path)
    return spark.read.schema(standings.schema).parquet(output_path)
