"""Find missing data for each endpoint. Failed calls retry when a later run finds the same gap.

Every job takes the difference between the expected keys and the stored keys. Stored tables have
many rows per key and can be heavily skewed, so both sides are deduplicated on the join keys before
they are joined. Null keys never generate requests.

If the collection has an up-to-date key index, lookups use it instead of scanning the stored tables.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    lit,
    lower,
    pmod,
    row_number,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from statlake.functions.catalog import (
    FIRST_SEASON,
    MASTER_TABLES,
    NEXT_SEASON,
    REQUEST_KEYS,
    SEASON_TYPES,
    expects_every_game,
    planned_keys,
    required_keys,
    season_label,
    start_year,
)
from statlake.operators.joins import flag_games, join_around_hot_keys
from statlake.operators.ordering import number_rows
from statlake.sources.folders import TablePaths, new_scratch_path
from statlake.sources.key_index import load_current_index, stored_ids
from statlake.sources.schemas import (
    TABLE_SCHEMAS,
    ENDPOINTS_SCHEMA,
    FAILED_API_CALLS_SCHEMA,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
    MASTER_PLAYERS_SCHEMA,
    MASTER_TEAMS_SCHEMA,
)

log = logging.getLogger(__name__)

GAME_KEY = ["league_name", "game_id"]
ENDPOINT_TABLE_KEY = ["league_name", "endpoint_name"]

# A *bundle* groups requests that differ only by season into one row. It has at least one season,
# which is null for requests without one. ID-by-season combinations make up most of a plan.
BUNDLE_KEYS = ["seasons" if key == "season" else key for key in REQUEST_KEYS]


class StoredKeys:
    """Look up stored keys in the key index if it is up to date, otherwise scan the tables."""

    def __init__(self, paths: TablePaths) -> None:
        self._index = load_current_index(paths)
        self.game_stats = paths.spark.read.schema(GAME_STATS_SCHEMA).parquet(
            *paths["game_stats"]
        )
        self.keyed_stats = paths.spark.read.schema(KEYED_STATS_SCHEMA).parquet(
            *paths["keyed_stats"]
        )

    def is_indexed(self, endpoints: Sequence[str], keys: Sequence[str]) -> bool:
        """Return whether the index covers these endpoints and `keys`, avoiding a table scan."""
        return self._index is not None and self._index.covers(endpoints, keys)

    def missing(
        self,
        expected: DataFrame,
        keys: Sequence[str],
        endpoints: list[str],
        dataset: str | None = "a",
    ) -> DataFrame:
        """Return each `expected` row once per `endpoint_name` that lacks its keys in `dataset`.

        If `dataset` is None, the keys must be missing from every dataset.
        """
        if self.is_indexed(endpoints, keys):
            return self._index.missing(expected, keys, endpoints, dataset)

        dataset_filter = lit(True) if dataset is None else col("dataset") == dataset
        if list(keys) == ["game_id"]:
            flagged = flag_games(
                expected, endpoints, stored=self.game_stats.filter(dataset_filter)
            )
            return flagged.filter(~col("stored")).drop("stored")
        join_keys = [*ENDPOINT_TABLE_KEY, *keys]
        stored = self.keyed_stats.filter(
            dataset_filter & col("endpoint_name").isin(endpoints)
        )
        candidates = expected.withColumn(
            "endpoint_name", explode(lit(endpoints).cast("array<string>"))
        )
        return candidates.join(
            stored.select(*join_keys).distinct(), join_keys, "left_anti"
        )


def missing_games_in_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    since_season: int = 2020,
    until_season: int = 2024,
) -> DataFrame:
    """Return the missing games in a season range for each high-priority per-game endpoint.

    Master rows with a null ID are reported as one null game per league so that they get noticed.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    endpoints = [
        row.endpoint_name for row in catalog.filter(expects_every_game()).collect()
    ]
    games = (
        master_games.filter(
            start_year(col("season")).between(since_season, until_season)
        )
        .select(*GAME_KEY)
        .distinct()
    )
    return (
        StoredKeys(paths)
        .missing(games, ["game_id"], endpoints)
        .select("endpoint_name", *GAME_KEY)
    )


def missing_games_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each high-priority per-game endpoint's backlog by game date descending, nulls first.

    Games stored in any of the endpoint's datasets or recorded in the failure log are excluded.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    endpoints = [
        row.endpoint_name for row in catalog.filter(expects_every_game()).collect()
    ]
    games = (
        master_games.filter(col("game_id").isNotNull())
        .groupBy(*GAME_KEY)
        .agg(F.max("game_date").alias("game_date"))
    )
    failed_keys = (
        failure_log.filter(col("id_column").isin("game_id", "gameid"))
        .select("endpoint_prefix", col("id_value").alias("game_id"))
        .distinct()
    )
    backlog = (
        StoredKeys(paths)
        .missing(games, ["game_id"], endpoints, dataset=None)
        .withColumn("endpoint_prefix", lower(concat_ws("_", *ENDPOINT_TABLE_KEY)))
        .join(failed_keys, ["endpoint_prefix", "game_id"], "left_anti")
        .select("endpoint_name", *GAME_KEY, "game_date")
    )
    newest_first = [desc_nulls_first("game_date"), desc("game_id")]
    return number_rows(backlog, ENDPOINT_TABLE_KEY, newest_first, "work_rank")


def next_game_batch(
    spark: SparkSession, data_dir: str, *, size: int = 1000, first_size: int = 100
) -> DataFrame:
    """Return the `size` lowest missing game IDs per league and endpoint, excluding failed ones.

    An empty table gets an initial batch of `first_size` instead, including earlier failures.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    stored = StoredKeys(paths)
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    per_game_catalog = catalog.filter(array_contains("required_params", "game_id"))
    endpoints = [row.endpoint_name for row in per_game_catalog.collect()]
    games = master_games.filter(col("game_id").isNotNull()).select(*GAME_KEY).distinct()
    primary_stats = stored.game_stats.filter(col("dataset") == "a")
    failed_keys = (
        failure_log.filter(col("id_column").isin("game_id", "gameid"))
        .select(
            "endpoint_prefix",
            col("id_value").alias("game_id"),
            lit(True).alias("failed"),
        )
        .distinct()
    )
    candidates = (
        stored.missing(games, ["game_id"], endpoints)
        .withColumn("endpoint_prefix", lower(concat_ws("_", *ENDPOINT_TABLE_KEY)))
        .join(failed_keys, ["endpoint_prefix", "game_id"], "left")
    )

    # Take the lowest failed and non-failed IDs separately, first per salt bucket and then overall,
    # so that no task sorts a whole backlog and the final ranking sees only two batches per table.
    for salt in (pmod(xxhash64("game_id"), lit(64)), lit(0)):
        window = Window.partitionBy(*ENDPOINT_TABLE_KEY, "failed", salt).orderBy(
            "game_id"
        )
        candidates = candidates.withColumn("place", row_number().over(window))
        candidates = candidates.filter(col("place") <= max(size, first_size))

    non_empty_tables = primary_stats.select(
        *ENDPOINT_TABLE_KEY, lit(False).alias("first_run")
    ).distinct()
    window = Window.partitionBy(*ENDPOINT_TABLE_KEY).orderBy("game_id")
    return (
        candidates.join(non_empty_tables, ENDPOINT_TABLE_KEY, "left")
        .fillna({"first_run": True})
        .filter(col("first_run") | col("failed").isNull())
        .withColumn("batch_pos", row_number().over(window))
        .filter(col("batch_pos") <= when(col("first_run"), first_size).otherwise(size))
        .select(*ENDPOINT_TABLE_KEY, "game_id", "batch_pos", "first_run")
    )


def missing_players_and_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each single-key endpoint's missing IDs in descending order, excluding failed ones."""
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )
    master_teams = spark.read.schema(MASTER_TEAMS_SCHEMA).parquet(
        *paths["master_teams"]
    )
    stored = StoredKeys(paths)
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    def find_missing_ids(master: DataFrame, id_column: str) -> DataFrame:
        filtered_catalog = catalog.filter(col("required_params") == lit([id_column]))
        endpoints = [row.endpoint_name for row in filtered_catalog.collect()]
        expected = master.select("league_name", id_column).dropna().distinct()
        missing = stored.missing(expected, [id_column], endpoints, dataset=None)
        entity_id = col(id_column).alias("entity_id")
        return missing.select(
            *ENDPOINT_TABLE_KEY, entity_id, lit(id_column).alias("id_column")
        )

    failed_keys = (
        failure_log.filter(
            col("id_column").isin("player_id", "playerid", "team_id", "teamid")
        )
        .replace({"playerid": "player_id", "teamid": "team_id"}, subset="id_column")
        .select("endpoint_prefix", "id_column", "id_value")
        .distinct()
    )

    backlog = (
        find_missing_ids(master_players, "player_id")
        .union(find_missing_ids(master_teams, "team_id"))
        .withColumn("endpoint_prefix", lower(concat_ws("_", *ENDPOINT_TABLE_KEY)))
        .withColumn("id_value", col("entity_id").cast("string"))
        .join(failed_keys, failed_keys.columns, "left_anti")
        .select("endpoint_name", "league_name", "entity_id", "id_column")
    )
    return number_rows(backlog, ENDPOINT_TABLE_KEY, [desc("entity_id")], "work_rank")


def master_rows_without_data(
    spark: SparkSession,
    data_dir: str,
    *,
    game_endpoints: Sequence[str] = ("GameBoxBasicV3", "GameBoxWorkloadV3"),
    player_endpoints: Sequence[str] = ("PlayerCareer",),
) -> DataFrame:
    """Return master game and player rows whose ID is missing from an endpoint's primary dataset.

    Duplicates are preserved. As with SQL's NOT IN, a row with a null ID is returned only if its
    league has nothing stored. This is done by emitting a null ID alongside every stored ID and
    joining on structs, whose fields are compared null-safely.
    """
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )

    def find_unmatched_rows(
        master: DataFrame, endpoints: list[str], id_column: str
    ) -> DataFrame:
        id_string = col(id_column).cast("string").alias("id_value")
        expected = master.select(
            explode(lit(endpoints).cast("array<string>")).alias("endpoint_name"),
            "league_name",
            struct(id_string).alias("id"),
            "season",
        )
        stored_keys = (
            stored_ids(paths, endpoints, id_column)
            .filter(col("dataset") == "a")
            .select(
                *ENDPOINT_TABLE_KEY,
                explode(array(id_string, lit(None))).alias("id_value"),
            )
            .distinct()
            .select(*ENDPOINT_TABLE_KEY, struct("id_value").alias("id"))
        )
        unmatched = join_around_hot_keys(
            expected, stored_keys, stored_keys.columns, "left_anti"
        )
        return unmatched.select("endpoint_name", "league_name", "id.id_value", "season")

    games = find_unmatched_rows(master_games, list(game_endpoints), "game_id")
    players = find_unmatched_rows(master_players, list(player_endpoints), "player_id")
    return games.unionByName(players)


def _find_missing_season_bundles(
    master: DataFrame,
    stored: StoredKeys,
    leagues: DataFrame,
    endpoints: list[str],
    id_column: str,
    years: range,
) -> DataFrame:
    """Return bundles of the missing `seasons` within `years` for each endpoint and master ID.

    Both sides are aggregated to one row per ID, with a set of seasons bounded by the year range.
    Unless the key index is used, the ID-by-season combinations are generated after the join, so
    they are never shuffled.
    """
    entity_keys = ["league_name", id_column]
    in_range = start_year(col("season")).between(years.start, years.stop - 1)
    listed_season = (
        when(in_range, col("season")) if "season" in master.columns else lit("")
    )
    entities = (
        master.filter(col(id_column).isNotNull())
        .groupBy(*entity_keys)
        .agg(collect_set(listed_season).alias("listed_in"))
    )

    def format_season(year: Column) -> Column:
        return season_label(year, col("season_format"))

    all_years = lit(list(years)).cast("array<int>")
    calendars = leagues.select(
        "league_name", transform(all_years, format_season).alias("calendar")
    )
    if stored.is_indexed(endpoints, [id_column, "season"]):
        expected = entities.join(broadcast(calendars), "league_name")
        expected = expected.select(
            *entities.columns, explode("calendar").alias("season")
        )
        missing = stored.missing(expected, [id_column, "season"], endpoints)
        bundles = missing.withColumn("seasons", array("season"))
    else:
        stored_seasons = (
            stored.keyed_stats.filter(col("endpoint_name").isin(endpoints))
            .filter((col("dataset") == "a") & in_range)
            .groupBy(*entity_keys)
            .agg(collect_set(struct("endpoint_name", "season")).alias("held"))
        )
        endpoint_entries = F.filter(
            "held", lambda entry: entry["endpoint_name"] == col("endpoint_name")
        )
        missing_seasons = array_except(
            "calendar", coalesce(endpoint_entries["season"], array())
        )
        bundles = (
            entities.join(stored_seasons, entity_keys, "left")
            .join(broadcast(calendars), "league_name")
            .withColumn("endpoint_name", explode(lit(endpoints).cast("array<string>")))
            # Explode a one-element array so Catalyst cannot inline the expression into the filter.
            .withColumn("seasons", explode(array(missing_seasons)))
            .filter(F.size("seasons") > 0)
        )
    return bundles.select("endpoint_name", *entity_keys, "listed_in", "seasons")


def _find_missing_seasons(
    master: DataFrame,
    stored: StoredKeys,
    leagues: DataFrame,
    endpoints: list[str],
    id_column: str,
    years: range,
) -> DataFrame:
    """Return one row per missing season within `years` for each endpoint and master ID.

    Rows include `season`, `start_year` and `listed`, which is true if the master table has the ID
    in that season.
    """
    bundles = _find_missing_season_bundles(
        master, stored, leagues, endpoints, id_column, years
    )
    return bundles.withColumn("season", explode("seasons")).select(
        "endpoint_name",
        "league_name",
        id_column,
        "season",
        substring("season", 1, 4).cast("int").alias("start_year"),
        array_contains("listed_in", col("season")).alias("listed"),
    )


def missing_player_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    since_season: int = FIRST_SEASON,
    until_season: int = NEXT_SEASON,
) -> DataFrame:
    """Return all missing player-by-season combinations per prioritised player-season endpoint."""
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )

    requires_player_season = col("required_params") == lit(["player_id", "season"])
    filtered_catalog = catalog.filter(
        requires_player_season & (col("priority") != "None")
    )
    endpoints = [row.endpoint_name for row in filtered_catalog.collect()]
    years = range(since_season, until_season + 1)
    return _find_missing_seasons(
        master_players, StoredKeys(paths), leagues, endpoints, "player_id", years
    )


def missing_listed_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player seasons that are missing from every dataset of a prioritised endpoint.

    Only seasons that a player actually played are checked, a small subset of all player-by-season
    combinations. `failed` flags those recorded in the failure log.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    requires_player_season = col("required_params") == lit(["player_id", "season"])
    filtered_catalog = catalog.filter(
        requires_player_season & (col("priority") != "None")
    )
    endpoints = [row.endpoint_name for row in filtered_catalog.collect()]

    request_columns = ["endpoint_name", "league_name", "player_id", "season"]
    expected = (
        master_players.select("league_name", "player_id", "season").dropna().distinct()
    )
    failed_keys = (
        failure_log.filter(col("id_column") == "player_season_combinations")
        .select("endpoint_prefix", "id_value", lit(True).alias("failed"))
        .distinct()
    )
    return (
        StoredKeys(paths)
        .missing(expected, ["player_id", "season"], endpoints, dataset=None)
        .withColumn("endpoint_prefix", lower(concat_ws("_", *ENDPOINT_TABLE_KEY)))
        .withColumn("id_value", concat_ws("_", "player_id", "season"))
        .join(failed_keys, ["endpoint_prefix", "id_value"], "left")
        .select(*request_columns, col("failed").isNotNull().alias("failed"))
    )


def missing_team_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    since_season: int = FIRST_SEASON,
    until_season: int = NEXT_SEASON,
) -> DataFrame:
    """Return each team-season endpoint's missing team seasons, with the number of games played."""
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_teams = spark.read.schema(MASTER_TEAMS_SCHEMA).parquet(
        *paths["master_teams"]
    )
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    filtered_catalog = catalog.filter(
        col("required_params") == lit(["team_id", "season"])
    )
    endpoints = [row.endpoint_name for row in filtered_catalog.collect()]
    years = range(since_season, until_season + 1)

    team_season_keys = ["league_name", "team_id", "season"]
    game_counts = (
        master_games.withColumn(
            "team_id", explode(array("home_team_id", "away_team_id"))
        )
        .groupBy(*team_season_keys)
        .agg(count_distinct("game_id").alias("listed_games"))
    )
    return (
        _find_missing_seasons(
            master_teams, StoredKeys(paths), leagues, endpoints, "team_id", years
        )
        .join(game_counts, team_season_keys, "left")
        .fillna({"listed_games": 0})
        .select("endpoint_name", *team_season_keys, "listed_games")
    )


def _find_missing_league_seasons(
    stored: StoredKeys,
    leagues: DataFrame,
    endpoints: list[str],
    season_type_endpoints: list[str],
    years: range,
) -> DataFrame:
    """Return league-wide endpoints' missing seasons, by season type for `season_type_endpoints`."""
    seasons = leagues.withColumn(
        "year", explode(lit(list(years)).cast("array<int>"))
    ).select(
        "league_name",
        season_label(col("year"), col("season_format")).alias("season"),
        "league_id",
    )
    seasons_with_type = seasons.withColumn("season_type", explode(lit(SEASON_TYPES)))
    season_only_endpoints = [
        endpoint for endpoint in endpoints if endpoint not in season_type_endpoints
    ]
    return (
        stored.missing(
            seasons_with_type, ["season", "season_type"], season_type_endpoints
        )
        .unionByName(
            stored.missing(seasons, ["season"], season_only_endpoints),
            allowMissingColumns=True,
        )
        .select("endpoint_name", "league_name", "season", "season_type", "league_id")
    )


def missing_season_types(
    spark: SparkSession,
    data_dir: str,
    *,
    since_season: int = FIRST_SEASON,
    until_season: int = NEXT_SEASON,
) -> DataFrame:
    """Return the missing season and season-type requests for league-wide endpoints."""
    paths = TablePaths(spark, data_dir)
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    league_wide_rows = (
        catalog.filter(col("master").isNull())
        .select("endpoint_name", required_keys().alias("required"))
        .filter(array_contains("required", "season"))
        .filter(~arrays_overlap("required", lit(list(MASTER_TABLES))))
        .collect()
    )
    endpoints = [row.endpoint_name for row in league_wide_rows]
    season_type_endpoints = [
        row.endpoint_name for row in league_wide_rows if "season_type" in row.required
    ]
    league_id_endpoints = [
        row.endpoint_name for row in league_wide_rows if "league_id" in row.required
    ]

    years = range(since_season, until_season + 1)
    return _find_missing_league_seasons(
        StoredKeys(paths), leagues, endpoints, season_type_endpoints, years
    ).withColumn(
        "league_id",
        when(col("endpoint_name").isin(league_id_endpoints), col("league_id")),
    )


def get_pending_requests(
    spark: SparkSession,
    paths: TablePaths,
    league: str | None = None,
    only_endpoints: Sequence[str] = (),
    since_season: int = FIRST_SEASON,
    until_season: int = NEXT_SEASON,
    games_in_range: bool = False,
    *,
    bundled: bool = False,
) -> DataFrame:
    """Return all pending requests for prioritised endpoints, based on the tables in `paths`.

    An endpoint's required parameters determine its request keys. Endpoints with the same keys
    share one join, and unused keys are null. The season range applies to games only if
    `games_in_range` is set, since some games have no season. If `bundled` is set, the same
    requests are returned as bundles, with a `seasons` array in place of `season`.
    """
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    stored = StoredKeys(paths)

    if league is not None:
        leagues = leagues.filter(col("league_name") == league)
        if leagues.isEmpty():
            raise ValueError(f"Not a configured league: {league}")
    if only_endpoints:
        catalog = catalog.filter(col("endpoint_name").isin(list(only_endpoints)))
        if unknown := set(only_endpoints) - {
            row.endpoint_name for row in catalog.collect()
        }:
            raise ValueError(
                f"Not in the endpoint catalog: {', '.join(sorted(unknown))}"
            )

    filtered_catalog = catalog.filter(
        col("master").isNull() & (col("priority") != "None")
    )
    endpoints_by_keys = defaultdict(list)
    for name, keys in filtered_catalog.select(
        "endpoint_name", planned_keys()
    ).collect():
        if keys is None:
            log.warning("No rule plans %s by its required parameters", name)
        else:
            endpoints_by_keys[tuple(keys)].append(name)

    # Requests without keys are always made.
    keyless_endpoints = lit(endpoints_by_keys.pop((), [])).cast("array<string>")
    requests = leagues.select(
        "league_name",
        explode(keyless_endpoints).alias("endpoint_name"),
        *(
            lit(None).cast(data_type).alias(key)
            for key, data_type in REQUEST_KEYS.items()
        ),
        lit(None).cast("array<string>").alias("seasons"),
    )

    years = range(since_season, until_season + 1)
    is_configured = col("league_name").isin(
        [row.league_name for row in leagues.collect()]
    )
    for keys, endpoints in endpoints_by_keys.items():
        if keys[0] == "season":
            season_type_endpoints = endpoints if "season_type" in keys else []
            missing = _find_missing_league_seasons(
                stored, leagues, endpoints, season_type_endpoints, years
            )
            requests = requests.unionByName(missing, allowMissingColumns=True)
            continue

        # The game logs are the only source of the player-to-team mapping.
        table = "player_game_logs" if len(keys) == 3 else MASTER_TABLES[keys[0]]
        source = (
            spark.read.schema(TABLE_SCHEMAS[table])
            .parquet(*paths[table])
            .filter(is_configured)
        )
        if keys == ("game_id",) and games_in_range:
            source = source.filter(
                start_year(col("season")).between(since_season, until_season)
            )
        if len(keys) == 2:
            find_missing = (
                _find_missing_season_bundles if bundled else _find_missing_seasons
            )
            missing = find_missing(source, stored, leagues, endpoints, keys[0], years)
        else:
            expected = source.select("league_name", *keys).dropna().distinct()
            missing = stored.missing(expected, keys, endpoints)
        requests = requests.unionByName(missing, allowMissingColumns=True)

    requests = requests.withColumn("seasons", coalesce("seasons", array("season")))
    return requests.select(
        *ENDPOINT_TABLE_KEY, *(BUNDLE_KEYS if bundled else REQUEST_KEYS)
    )


def limit_test_requests(requests: DataFrame, max_items: int) -> DataFrame:
    """Limit a test run to the first `max_items` requests per league and endpoint, in key order."""
    ranked = number_rows(requests, ENDPOINT_TABLE_KEY, list(REQUEST_KEYS), "place")
    return ranked.filter(col("place") <= max_items).drop("place")


def plan_missing_work(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    league: str | None = None,
    endpoints: Sequence[str] = (),
    since_season: int = FIRST_SEASON,
    until_season: int = NEXT_SEASON,
    games_in_range: bool = False,
    test_mode: bool = False,
    max_items: int = 10,
) -> DataFrame:
    """Replace `work_plan` with a snapshot of all pending requests for prioritised endpoints.

    Keys that an endpoint doesn't use are null. `league` and `endpoints` filter the plan. Games are
    planned regardless of season unless `games_in_range` is set. A test run plans only the first
    `max_items` requests per league and endpoint.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    requests = get_pending_requests(
        spark, paths, league, endpoints, since_season, until_season, games_in_range
    )
    if test_mode:
        requests = limit_test_requests(requests, max_items)

    output_path = paths.new_load("work_plan", "snapshot")
    requests.write.parquet(output_path)
    return spark.read.schema(requests.schema).parquet(output_path)
