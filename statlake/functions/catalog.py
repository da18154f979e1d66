"""Catalog rules for league season labels and endpoint request parameters.

A season label is `YYYY-YY` if the league's season spans two calendar years and `YYYY` otherwise.
The two formats don't sort consistently together, so jobs take season ranges as start years.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    lpad,
    month,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
)

# Default reference time for jobs. Only the CLI reads the system clock, which keeps runs
# reproducible.
AS_OF = datetime(2026, 3, 1)
FIRST_SEASON = 1996
CURRENT_SEASON = 2025
NEXT_SEASON = CURRENT_SEASON + 1

# All season types that can be requested. The spelling of preseason varies by endpoint.
SEASON_TYPES = [
    "Regular Season",
    "Playoffs",
    "Pre Season",
    "Preseason",
    "All Star",
    "IST",
]

# The columns that can identify a request, with their types.
REQUEST_KEYS = {
    "game_id": "string",
    "player_id": "bigint",
    "team_id": "bigint",
    "season": "string",
    "season_type": "string",
}

# Maps each ID column to its master table.
MASTER_TABLES = {
    "game_id": "master_games",
    "player_id": "master_players",
    "team_id": "master_teams",
}


def start_year(season: Column) -> Column:
    """Extract the start year from a season label; null for other strings, such as a season ID."""
    return when(
        season.rlike(r"\A[0-9]{4}(-[0-9]{2})?\z"), season.substr(1, 4).try_cast("int")
    )


def season_label(year: Column, season_format: Column) -> Column:
    """Format a start year as a label: 1999 becomes `1999-00`, or `1999` in a single-year league."""
    yyyy = when(year < 1000, lpad(year, 4, "0")).otherwise(year.cast("string"))
    yyyy_yy = concat(yyyy, lit("-"), lpad((year % 100 + 1) % 100, 2, "0"))
    return when(season_format == "two_year", yyyy_yy).when(
        season_format.isNotNull(), yyyy
    )


def season_of(day: Column, season_format: Column) -> Column:
    """Return the season label for `day`. Two-year seasons start in October, others in May."""
    start_month = when(season_format == "two_year", 10).otherwise(5)
    return season_label(
        F.year(day) - (month(day) < start_month).cast("int"), season_format
    )


def season_shards(shard_count: Column, since_season: int, until_season: int) -> Column:
    """Split a season range into at most `shard_count` equal shards; only the last may be smaller.

    Each shard is a struct of `first_year`, `last_year` and their two-year season labels.
    """
    n_seasons = until_season - since_season + 1
    if n_seasons < 1:
        raise ValueError(f"There are no seasons from {since_season} to {until_season}")
    shard_size = ceil(n_seasons / greatest(shard_count, lit(1))).cast("int")

    def build_shard(first_year: Column) -> Column:
        last_year = least(first_year + shard_size - 1, lit(until_season))
        return struct(
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            season_label(first_year, lit("two_year")).alias("since_season"),
            season_label(last_year, lit("two_year")).alias("until_season"),
        )

    return transform(
        sequence(lit(since_season), lit(until_season), shard_size), build_shard
    )


def required_keys() -> Column:
    """Return an endpoint's distinct required parameters, with any `_nullable` suffix removed."""
    required = array_compact(coalesce("required_params", array()))
    keys = transform(required, lambda name: regexp_replace(name, r"_nullable\z", ""))
    return array_distinct(keys)


def planned_keys() -> Column:
    """Return the keys used to plan an endpoint's requests; null if its parameters match no rule."""
    keys = required_keys()

    def intersect_keys(*candidates: str) -> Column:
        return array_intersect(lit(list(candidates)), keys)

    has_no_required_params = coalesce(array_size("required_params"), lit(0)) == 0
    is_player_team_season = col("combination_type") == "player_team_season"
    return (
        when(has_no_required_params, array())
        .when(is_player_team_season, lit(["player_id", "team_id", "season"]))
        .when(array_contains(keys, "game_id"), intersect_keys("game_id"))
        .when(array_contains(keys, "player_id"), intersect_keys("player_id", "season"))
        .when(array_contains(keys, "team_id"), intersect_keys("team_id", "season"))
        .when(array_contains(keys, "season"), intersect_keys("season", "season_type"))
    )


def expects_every_game() -> Column:
    """Check if an endpoint must cover all games: per-game, high priority and the latest version."""
    is_per_game = array_contains("required_params", "game_id")
    return is_per_game & (col("priority") == "high") & col("latest_version")
