"""Ingest endpoint responses into game_stats and keyed_stats, which feed planning and reports.

In both tables, each (league, endpoint, dataset) is one logical endpoint table. A job finds the keys
missing from it, extracts their rows from the landed responses and writes them as a single load.
Missing keys are always derived from the stored data, so an interrupted job is safe to rerun, and a
request whose calls all failed is retried.

State that cannot be derived from the stored rows is tracked in ledgers committed atomically with
them: `keyless_answers` records every response stored for a keyless request, `refreshed_replies`
those evaluated by a refresh, and `logged_replies` those processed by the game log load.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    forall,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    when,
)

from statlake.calls.failures import FAILURE_KEY, log_failures
from statlake.functions.catalog import (
    AS_OF,
    CURRENT_SEASON,
    FIRST_SEASON,
    NEXT_SEASON,
    REQUEST_KEYS,
    planned_keys,
    required_keys,
    season_of,
    start_year,
)
from statlake.functions.names import dataset_suffix, plain_name
from statlake.functions.replies import (
    parameter,
    parse_body,
    parse_params,
    cast_cell,
    total_rows,
    explode_typed_rows,
)
from statlake.ingest.arrivals import get_unprocessed_responses
from statlake.masters.tables import collect_master_endpoints
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.plans.backlog import (
    ENDPOINT_TABLE_KEY,
    limit_test_requests,
    get_pending_requests,
    plan_missing_work,
)
from statlake.sources.folders import (
    TablePaths,
    ensure_checkpoint_dir,
    get_merged_schema,
    new_scratch_path,
)
from statlake.sources.key_index import refresh_index_after_write
from statlake.sources.partitions import replace_files
from statlake.sources.schemas import (
    API_RESPONSES_SCHEMA,
    ENDPOINTS_SCHEMA,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
    MASTER_PLAYERS_SCHEMA,
    PLAYER_GAME_LOGS_SCHEMA,
)
from statlake.sources.stored_files import collect_file_paths, file_path

log = logging.getLogger(__name__)

GAME_KEY = ["league_name", "game_id"]
PLAYER_SEASON_KEY = ["league_name", "player_id", "season"]

CALL_SCHEMA = "league_name string, endpoint_name string, fetched_at timestamp_ntz, response_id bigint"
REQUEST_SCHEMA = ", ".join(
    f"{key} {data_type}" for key, data_type in REQUEST_KEYS.items()
)
REFRESHED_RESPONSES_SCHEMA = (
    f"{CALL_SCHEMA}, refresh string, request struct<{REQUEST_SCHEMA}>, is_good boolean"
)
LOGGED_RESPONSES_SCHEMA = f"{CALL_SCHEMA}, game_id string, has_rows boolean"


def _build_stacked_rows(
    responses: DataFrame, columns: list[tuple[str, str]], *extra_cols: str
) -> DataFrame:
    """Explode the responses' `datasets` into a stacked table's typed columns, plus `extra_cols`.

    Columns already in `responses`, such as the request keys, take precedence over those in the
    payload. Cells that map to no column are preserved in `other_cells`.
    """
    datasets = (
        responses.select("*", posexplode("datasets").alias("dataset_pos", "reply"))
        .filter(size("reply.rows") > 0)
        .select(
            *(name for name in responses.columns if name not in ("body", "datasets")),
            dataset_suffix(col("dataset_pos")).alias("dataset"),
            col("fetched_at").alias("data_collected_date"),
            "reply.headers",
            "reply.rows",
        )
    )
    payload_types = {
        name: data_type for name, data_type in columns if name not in datasets.columns
    }
    normalized_names = {name: name.replace("_", "") for name in payload_types}
    header_aliases = {
        name: [header, f"{header}nullable"] for name, header in normalized_names.items()
    }
    rows = explode_typed_rows(datasets, payload_types, header_aliases)
    return rows.select(*dict(columns), *extra_cols, "row_pos", "other_cells")


def _build_request_key() -> Column:
    """Build a struct of the `parameters` listed in the endpoint's `keys`, with other fields null.

    Null struct fields compare as equal, so the struct works as a join key for any set of keys.
    """
    return struct(
        *(
            when(
                array_contains("keys", key), cast_cell(parameter(key), data_type)
            ).alias(key)
            for key, data_type in REQUEST_KEYS.items()
        )
    )


def _matches_player_season(
    dataset: Column, player_id: Column, season: Column, header_suffix: str = ""
) -> Column:
    """Check that every row of a dataset matches the given player and season.

    Each check is skipped if the expected value is null or the dataset has no such column. Headers
    may optionally end in `header_suffix`.
    """

    def column_matches(
        headers: Column, name: str, expected: Column, data_type: str
    ) -> Column:
        position = array_position(headers, name).cast("int")
        return (expected.isNull() | (position == 0)) | forall(
            dataset["rows"],
            lambda row: cast_cell(get(row, position - 1), data_type).eqNullSafe(
                expected
            ),
        )

    def normalize_header(header: Column) -> Column:
        return regexp_replace(plain_name(header), rf"{header_suffix}\z", "")

    return forall(
        array(
            transform(
                dataset["headers"], normalize_header if header_suffix else plain_name
            )
        ),
        lambda headers: column_matches(headers, "playerid", player_id, "bigint")
        & column_matches(headers, "season", season, "string"),
    )


def collect_game_endpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoint: str = "GameBoxBasicV3",
    since_season: int = FIRST_SEASON,
    until_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Append the earliest valid response for each game missing from a per-game endpoint.

    All datasets in the response are stored. Returns the new rows of the primary dataset.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    existing_rows = game_stats.filter(
        (col("endpoint_name") == endpoint) & (col("dataset") == "a")
    )
    missing_games = (
        master_games.filter(
            start_year(col("season")).between(since_season, until_season)
        )
        .select(*GAME_KEY)
        .distinct()
        .join(existing_rows.select(*GAME_KEY).distinct(), GAME_KEY, "left_anti")
    )

    response_struct = struct("endpoint_name", "fetched_at", "datasets")
    earliest_responses = (
        responses.filter(col("endpoint_name") == endpoint)
        .withColumn("parameters", parse_params(col("params")))
        .withColumn("datasets", parse_body(col("body")))
        .filter(size(get("datasets", 0)["rows"]) > 0)
        .groupBy("league_name", parameter("game_id").alias("game_id"))
        .agg(
            min_by(response_struct, struct("fetched_at", "response_id")).alias("first")
        )
        .join(missing_games, GAME_KEY, "left_semi")
        .select(*GAME_KEY, "first.*")
    )

    rows = _build_stacked_rows(earliest_responses, game_stats.dtypes)
    target_path = paths.new_load("game_stats", "append")
    rows.sortWithinPartitions("dataset", *GAME_KEY).write.parquet(target_path)
    refresh_index_after_write(paths, "game_stats")

    appended = spark.read.schema(rows.schema).parquet(target_path)
    return appended.filter(col("dataset") == "a").select(
        *GAME_KEY,
        "row_pos",
        "team_id",
        "player_id",
        "time_played",
        "points",
        "rebounds",
        "assists",
        "turnovers",
        "data_collected_date",
    )


def _append_valid_responses(requests: DataFrame, paths: TablePaths) -> DataFrame:
    """Append the earliest valid response per request; return response and row counts per table.

    A response is valid if its first dataset is non-empty and every dataset matches the requested
    player and season. Requests with only mismatched responses are written to the failure log.
    Keyless requests stay in every plan and only accept a response newer than any already loaded.
    `requests` may be bundled, with an array of `seasons` per row.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])

    # Match responses to the plan on their parameters so that only candidate bodies are parsed. The
    # plan compresses so well that, without a merge hint, Spark would underestimate and broadcast it.
    seasons = col("seasons") if "seasons" in requests.columns else array("season")
    bundle_key = struct(*(key for key in REQUEST_KEYS if key != "season"))
    plan = requests.select(
        *ENDPOINT_TABLE_KEY, bundle_key.alias("bundle"), seasons.alias("seasons")
    )
    endpoint_keys = catalog.select(
        "endpoint_name", planned_keys().alias("keys")
    ).dropna()
    call_order = struct("fetched_at", "response_id")
    keyless_ledger = spark.read.schema(CALL_SCHEMA).parquet(*paths["keyless_answers"])
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    # Safe to broadcast: there is one high-water mark per configured league and keyless endpoint.
    high_water_marks = (
        keyless_ledger.join(broadcast(leagues), "league_name", "left_semi")
        .groupBy(*ENDPOINT_TABLE_KEY)
        .agg(F.max(call_order).alias("last_loaded"))
    )
    calls = (
        responses.join(broadcast(endpoint_keys), "endpoint_name")
        .join(broadcast(high_water_marks), ENDPOINT_TABLE_KEY, "left")
        .filter(
            isnull("last_loaded")
            | (call_order > col("last_loaded"))
            | (size("keys") > 0)
        )
        .withColumn("parameters", parse_params(col("params")))
        .select(
            *ENDPOINT_TABLE_KEY, _build_request_key().alias("request"), "response_id"
        )
    )
    player_id = col("request.player_id")
    season = col("request.season")
    matched_calls = (
        calls.distinct()
        .withColumn("bundle", col("request").dropFields("season"))
        .join(plan.hint("merge"), [*ENDPOINT_TABLE_KEY, "bundle"])
        .filter(
            array_contains("seasons", season) | get("seasons", 0).eqNullSafe(season)
        )
        .select(*calls.columns)
        .distinct()
        .checkpoint()
    )
    if matched_calls.count() <= MAX_BROADCAST_ROWS:
        matched_calls = broadcast(matched_calls)

    request_cols = [*ENDPOINT_TABLE_KEY, "request"]
    is_valid = forall(
        "datasets", lambda dataset: _matches_player_season(dataset, player_id, season)
    )
    response_struct = struct(
        "fetched_at", col("response_id").alias("source_response"), "datasets"
    )
    outcomes = (
        responses.select("response_id", "fetched_at", "body")
        .join(matched_calls, "response_id")
        .withColumn("datasets", parse_body(col("body")))
        .filter(size(get("datasets", 0)["rows"]) > 0)
        .withColumn("is_good", is_valid)
        .groupBy(*request_cols)
        .agg(
            min_by(response_struct, when(col("is_good"), call_order)).alias("answer"),
            F.max(call_order).alias("last_call"),
            count_if(~col("is_good")).alias("rejected"),
        )
        .checkpoint()
    )

    valid_responses = outcomes.filter(isnotnull("answer")).select(
        *request_cols, "answer.*"
    )
    keyless_responses = (
        valid_responses.join(
            broadcast(endpoint_keys.filter(size("keys") == 0)), "endpoint_name"
        )
        .withColumnRenamed("source_response", "response_id")
        .select(*keyless_ledger.columns)
    )

    is_per_game = col("request.game_id").isNotNull()
    for table_name, stats, table_filter in (
        ("game_stats", game_stats, is_per_game),
        ("keyed_stats", keyed_stats, ~is_per_game),
    ):
        target_path = paths.new_load(table_name, "append")
        if stats is keyed_stats:
            keyless_responses.write.parquet(
                paths.new_load("keyless_answers", "append", along_with=target_path)
            )
        # Populate key columns from the request, falling back to the row's own values.
        key_cols = [key for key in REQUEST_KEYS if key in stats.columns]
        (
            _build_stacked_rows(
                valid_responses.filter(table_filter),
                stats.dtypes,
                "request",
                "source_response",
            )
            .withColumns({key: coalesce(f"request.{key}", key) for key in key_cols})
            .drop("request")
            .sortWithinPartitions("endpoint_name", "dataset")
            .write.parquet(target_path)
        )
    refresh_index_after_write(paths, "game_stats", "keyed_stats")

    if rejected_count := outcomes.agg(F.sum("rejected")).first()[0]:
        log.warning(
            "Rejected %d replies that were about another player or season",
            rejected_count,
        )
        # The failure log has no key for requests that have a season but no player.
        id_column = when(season.isNull(), "player_id").otherwise(
            "player_season_combinations"
        )
        failures = outcomes.filter(isnull("answer") & player_id.isNotNull()).select(
            lower(concat_ws("_", *ENDPOINT_TABLE_KEY)).alias("endpoint_prefix"),
            id_column.alias("id_column"),
            concat_ws("_", player_id, season).alias("id_value"),
            "last_call",
        )
        latest_failures = (
            failures.groupBy(*FAILURE_KEY)
            .agg(F.max("last_call").alias("call"))
            .select(
                *FAILURE_KEY,
                "call.response_id",
                col("call.fetched_at").alias("failed_at"),
            )
            .withColumn(
                "error_message", lit("The reply was about another player or season")
            )
        )
        log_failures(latest_failures, paths)

    return valid_responses.groupBy(*ENDPOINT_TABLE_KEY).agg(
        F.count("*").alias("answered"),
        F.sum(total_rows(col("datasets"))).alias("rows_added"),
    )


def collect_planned_work(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    league: str | None = None,
    endpoints: Sequence[str] = (),
    since_season: int = FIRST_SEASON,
    until_season: int = NEXT_SEASON,
    test_mode: bool = False,
    max_items: int = 10,
) -> DataFrame:
    """Write a new work plan and store the earliest valid response to each request exactly once.

    Responses with a mismatched player or season are never stored. Returns the `planned`,
    `collected` and `still_open` request counts and `rows_stored` per league and endpoint. See
    `plan_missing_work` for the options.
    """
    output_dir = output_dir or new_scratch_path(spark)
    plan = plan_missing_work(
        spark,
        data_dir,
        output_dir,
        league=league,
        endpoints=endpoints,
        since_season=since_season,
        until_season=until_season,
        test_mode=test_mode,
        max_items=max_items,
    )
    load_counts = _append_valid_responses(plan, TablePaths(spark, data_dir, output_dir))
    return (
        plan.groupBy(*ENDPOINT_TABLE_KEY)
        .agg(F.count("*").alias("planned"))
        .join(
            load_counts.toDF(*ENDPOINT_TABLE_KEY, "collected", "rows_stored"),
            ENDPOINT_TABLE_KEY,
            "left",
        )
        .fillna(0)
        .withColumn("still_open", col("planned") - col("collected"))
    )


def close_collection_gaps(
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
    """Run a full backfill cycle: update the master tables, plan, load responses and replan.

    Every step is append-only, so no history is lost, and a failure aborts the later steps. Returns,
    per league and endpoint, the pending request counts before and after the master update, the
    number `answered`, the rows added, and the number `remaining` in the new `work_plan`. Keyless
    requests always stay pending, and each run stores their next response. Test mode loads only the
    first `max_items` requests per league and endpoint; see `plan_missing_work` for other options.
    """
    output_dir = output_dir or new_scratch_path(spark)
    ensure_checkpoint_dir(spark)
    scope = league, endpoints, since_season, until_season, games_in_range

    # Each path lookup pins a snapshot of the tables at that step; later writes do not affect it.
    pending_before = get_pending_requests(
        spark, TablePaths(spark, data_dir, output_dir), *scope, bundled=True
    )
    collect_master_endpoints(spark, data_dir, output_dir, league=league)

    paths = TablePaths(spark, data_dir, output_dir)
    planned = get_pending_requests(
        spark, paths, *scope, bundled=not test_mode
    ).checkpoint()
    load_counts = _append_valid_responses(
        limit_test_requests(planned, max_items) if test_mode else planned, paths
    )

    paths = TablePaths(spark, data_dir, output_dir)
    target_path = paths.new_load("work_plan", "snapshot")
    new_plan = get_pending_requests(spark, paths, *scope)
    new_plan.write.parquet(target_path)
    remaining = spark.read.schema(new_plan.schema).parquet(target_path)

    def count_requests(plan: DataFrame, alias: str) -> DataFrame:
        request_count = (
            F.sum(size("seasons")) if "seasons" in plan.columns else F.count("*")
        )
        return plan.groupBy(*ENDPOINT_TABLE_KEY).agg(request_count.alias(alias))

    return (
        count_requests(pending_before, "planned_before")
        .join(count_requests(planned, "planned"), ENDPOINT_TABLE_KEY, "right")
        .join(load_counts, ENDPOINT_TABLE_KEY, "left")
        .join(count_requests(remaining, "remaining"), ENDPOINT_TABLE_KEY, "left")
        .fillna(0)
    )


def load_game_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    league: str | None = None,
    endpoint: str = "GameBoxBasicV3",
) -> DataFrame:
    """Append the player-game rows missing from `player_game_logs` and return them.

    Endpoints that require a player's team are planned from the logs, so a league without logs is
    blocked. Rows come from the first dataset of `endpoint`. For a per-game endpoint, the earliest
    response per game is used, with season and date from `master_games`. For a per-season endpoint,
    rows include their game and date, and each is taken from the earliest response that contains it.
    Responses parsed by an earlier run are skipped.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_logs = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(
        *paths["player_game_logs"]
    )
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])

    is_source = col("endpoint_name") == endpoint
    is_per_game = catalog.filter(
        is_source & ~array_contains(required_keys(), "game_id")
    ).isEmpty()
    if league is not None:
        responses = responses.filter(col("league_name") == league)
    request_key = "game_id" if is_per_game else "season"
    ledger = (
        spark.read.schema(LOGGED_RESPONSES_SCHEMA)
        .parquet(*paths["logged_replies"])
        .filter(is_source)
    )
    player_game_key = [*GAME_KEY, "player_id"]
    if (
        new_responses := get_unprocessed_responses(responses.filter(is_source), ledger)
    ) is None:
        empty_result = game_logs.limit(0).withColumn("league_was_blocked", lit(False))
        return empty_result.select(
            *player_game_key, *empty_result.drop(*player_game_key).columns
        )

    parsed = (
        new_responses.withColumn("parameters", parse_params(col("params")))
        .withColumn("datasets", parse_body(col("body")))
        .select(
            *ENDPOINT_TABLE_KEY,
            *(parameter(key).alias(key) for key in ("game_id", "season")),
            "fetched_at",
            "response_id",
            inline_outer(F.slice("datasets", 1, 1)),
        )
        .withColumn("has_rows", array_size("rows") > 0)
        .checkpoint()
    )
    candidates = parsed.filter(col("has_rows"))
    if is_per_game:
        # Previously processed responses count when picking the earliest, but contribute no rows.
        response_struct = struct("fetched_at", "response_id", "headers", "rows")
        candidates = (
            candidates.unionByName(
                ledger.filter(col("has_rows")), allowMissingColumns=True
            )
            .groupBy(*GAME_KEY)
            .agg(
                min_by(response_struct, struct("fetched_at", "response_id")).alias(
                    "reply"
                )
            )
            .select(*GAME_KEY, "reply.*")
        )
    order_cols = ["data_collected_date", "response_id"]
    candidates = candidates.withColumnRenamed("fetched_at", "data_collected_date")
    candidates = candidates.select(
        "league_name", request_key, *order_cols, "headers", "rows"
    )

    column_types = dict.fromkeys(
        ["player_id", "team_id", "points", "rebounds", "assists"], "bigint"
    )
    column_types |= {"time_played": "string"}
    if not is_per_game:
        column_types |= {
            "game_id": "string",
            "game_date": "date",
            "minutes_played": "double",
        }
    time_parts = split(regexp_substr("time_played", lit(r"\A[0-9]+:[0-9]{2}\z")), ":")
    minutes, seconds = (time_parts[index].cast("double") for index in (0, 1))
    rows = (
        explode_typed_rows(candidates, column_types)
        .drop("other_cells")
        .dropna(subset=player_game_key)
    )
    new_logs = (
        rows.groupBy(*player_game_key)
        .agg(
            min_by(struct(*rows.columns), struct(*order_cols, -col("row_pos"))).alias(
                "last"
            )
        )
        .join(
            game_logs.select(*player_game_key).distinct(), player_game_key, "left_anti"
        )
        .select("last.*")
    )

    season = col("season")
    games = master_games.groupBy(*GAME_KEY).agg(
        F.max(when(start_year(season).isNotNull(), season)).alias("listed_season"),
        F.max("game_date").alias("listed_date"),
    )
    derived_cols = {
        "season": col("listed_season"),
        "game_date": col("listed_date"),
        "minutes_played": minutes + seconds / 60,
    }
    if not is_per_game:
        derived_cols = {
            name: coalesce(name, fallback) for name, fallback in derived_cols.items()
        }
    target_path = paths.new_load("player_game_logs", "append")
    parsed.select(*ledger.columns).write.parquet(
        paths.new_load("logged_replies", "append", target_path)
    )
    enriched_logs = new_logs.join(games, GAME_KEY, "left").withColumns(derived_cols)
    enriched_logs.select(*game_logs.columns).write.parquet(target_path)
    appended = spark.read.schema(PLAYER_GAME_LOGS_SCHEMA).parquet(target_path)

    league_statuses = (
        game_logs.select("league_name", lit(False).alias("is_new"))
        .unionByName(appended.select("league_name", lit(True).alias("is_new")))
        .groupBy("league_name")
        .agg(bool_and("is_new").alias("league_was_blocked"))
        .checkpoint()
    )
    for status in leagues.join(league_statuses, "league_name", "left").collect():
        was_ready, is_ready = (
            status.league_was_blocked is False,
            status.league_was_blocked is not None,
        )
        states = ["READY" if ready else "BLOCKED" for ready in (was_ready, is_ready)]
        log.info("The game logs of %s were %s and are %s", status.league_name, *states)

    flagged_logs = join_around_hot_keys(
        appended, league_statuses, ["league_name"], "inner"
    )
    return flagged_logs.select(
        *player_game_key, *flagged_logs.drop(*player_game_key).columns
    )


def collect_player_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoint: str = "PlayerSplitsDashboard",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the latest response for each master player-season not yet stored; return each outcome.

    The API sometimes returns data for the wrong player or season; those datasets are dropped.
    Player-seasons that yield no data are written to the failure log.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    master_players = spark.read.schema(MASTER_PLAYERS_SCHEMA).parquet(
        *paths["master_players"]
    )
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    existing_keys = (
        keyed_stats.filter(col("endpoint_name") == endpoint)
        .select(*PLAYER_SEASON_KEY)
        .distinct()
    )
    master_keys = master_players.select(*PLAYER_SEASON_KEY).dropna().distinct()
    call_struct = struct("fetched_at", "response_id", "error_message", "body")
    latest_calls = (
        responses.filter(col("endpoint_name") == endpoint)
        .withColumn("parameters", parse_params(col("params")))
        .groupBy(
            "league_name",
            cast_cell(parameter("player_id"), "bigint").alias("player_id"),
            parameter("season").alias("season"),
        )
        .agg(max_by(call_struct, struct("fetched_at", "response_id")).alias("call"))
        .select(*PLAYER_SEASON_KEY, "call.*")
    )

    # Replace invalid datasets with null so that the valid ones keep their positions.
    def nullify_if_invalid(dataset: Column) -> Column:
        matches_request = _matches_player_season(
            dataset, col("player_id"), col("season")
        )
        return when((size(dataset["rows"]) > 0) & matches_request, dataset)

    valid_datasets = transform("reply", nullify_if_invalid)
    outcome = (
        when(col("player_id") <= 0, "invalid")
        .when(col("fetched_at").isNull(), "not_fetched")
        .when(col("error_message").isNotNull(), "error")
        .when(coalesce(total_rows(col("reply")), lit(0)) == 0, "empty")
        .when(size(array_compact("valid")) == 0, "rejected")
        .otherwise("stored")
    )
    is_stored = col("outcome") == "stored"
    has_failed = ~col("outcome").isin("stored", "not_fetched")
    results = (
        master_keys.join(existing_keys, PLAYER_SEASON_KEY, "left_anti")
        .join(latest_calls, PLAYER_SEASON_KEY, "left")
        .withColumn("reply", parse_body(col("body")))
        .withColumns({"endpoint_name": lit(endpoint), "valid": valid_datasets})
        .withColumn("outcome", outcome)
        .withColumn("datasets", when(is_stored, col("valid")).otherwise(array()))
        .drop("body", "reply", "valid")
        .checkpoint()
    )

    timestamped_results = results.withColumn("collected_at", col("fetched_at"))
    rows = _build_stacked_rows(timestamped_results, keyed_stats.dtypes, "collected_at")
    rows.sortWithinPartitions("dataset").write.parquet(
        paths.new_load("keyed_stats", "append")
    )
    refresh_index_after_write(paths, "keyed_stats")

    error_message = (
        when(col("outcome") == "invalid", "Invalid player id: not a positive number")
        .when(col("outcome") == "empty", "The reply had no rows")
        .when(
            col("outcome") == "rejected",
            "Every dataset was about another player or season",
        )
        .otherwise(col("error_message"))
    )
    failures = results.filter(has_failed).select(
        lower(concat_ws("_", "league_name", "endpoint_name")).alias("endpoint_prefix"),
        lit("player_season_combinations").alias("id_column"),
        concat_ws("_", "player_id", "season").alias("id_value"),
        error_message.alias("error_message"),
        coalesce("fetched_at", lit(as_of.isoformat()).cast("timestamp_ntz")).alias(
            "failed_at"
        ),
        "response_id",
    )
    log_failures(failures, paths)

    stored_count, failed_count = results.agg(
        count_if(is_stored), count_if(has_failed)
    ).first()
    success_rate = 100 * stored_count / max(stored_count + failed_count, 1)
    log.info(
        "%s: %d processed, %d failed, %.1f%% good",
        endpoint,
        stored_count,
        failed_count,
        success_rate,
    )

    stored_datasets = array_compact("datasets")
    return results.select(
        *PLAYER_SEASON_KEY,
        "outcome",
        size(stored_datasets).cast("bigint").alias("datasets_stored"),
        total_rows(stored_datasets).alias("rows_stored"),
    )


def _upsert_keyed_stats(
    paths: TablePaths,
    incoming: DataFrame,
    endpoint_keys: DataFrame,
    is_target: Column,
    ledgers: Mapping[str, DataFrame],
) -> None:
    """Upsert `incoming` rows into keyed_stats, rewriting only files that contain replaced rows.

    Rows with `replaces` set overwrite their request's target rows across all datasets. Other rows
    are inserted only if their dataset has no rows for that request.
    """
    spark = paths.spark
    merge_key = [*ENDPOINT_TABLE_KEY, "request"]
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])
    key_fields = (
        when(array_contains("keys", key), col(key)).alias(key) for key in REQUEST_KEYS
    )
    request_key = when(is_target & isnotnull("keys"), struct(*key_fields))

    def add_request_key(df: DataFrame) -> DataFrame:
        with_keys = df.join(broadcast(endpoint_keys), "endpoint_name", "left")
        if "game_id" not in df.columns:
            with_keys = with_keys.withColumn("game_id", lit(None).cast("string"))
        return with_keys.select(*df.columns, request_key.alias("request"))

    incoming_endpoints = [
        name for (name,) in incoming.select("endpoint_name").distinct().collect()
    ]
    matched_keys = (
        add_request_key(
            keyed_stats.filter(col("endpoint_name").isin(incoming_endpoints)).select(
                "*", file_path()
            )
        )
        .select(*merge_key, "dataset", "file_path")
        .distinct()
        .join(incoming.select(*merge_key, "replaces").distinct(), merge_key)
        .checkpoint()
    )
    replaced_keys = matched_keys.filter(col("replaces"))
    files = collect_file_paths(replaced_keys)
    existing = spark.read.schema(
        get_merged_schema(spark, KEYED_STATS_SCHEMA, files)
    ).parquet(*files)
    retained = join_around_hot_keys(
        add_request_key(existing),
        replaced_keys.select(*merge_key).distinct(),
        merge_key,
        "anti",
    )
    inserts = incoming.join(
        matched_keys.filter(~col("replaces")), [*merge_key, "dataset"], "left_anti"
    )

    # Cluster by endpoint and season so that the next refresh touches few files.
    merged = retained.unionByName(inserts, allowMissingColumns=True).drop(
        "request", "replaces"
    )
    merged = merged.select(*existing.columns, *merged.drop(*existing.columns).columns)
    clustered = merged.hint("rebalance", "endpoint_name", "season")
    replace_files(paths, "keyed_stats", files, clustered, ledgers)


def _refresh_keyed_stats(
    paths: TablePaths,
    responses: DataFrame,
    endpoint_keys: DataFrame,
    as_of: datetime,
    policy: str = "replacing",
    primary_only: bool = False,
) -> DataFrame:
    """Upsert the latest valid response per request, unless already processed; return keyed_stats.

    `endpoint_keys` maps each endpoint to its `keys`. With `primary_only`, only the first dataset is
    read and replaced, and it is not validated against the request.
    """
    spark = paths.spark
    merge_key = [*ENDPOINT_TABLE_KEY, "request"]
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])
    refresh_mode = lit(f"{policy} {'primary' if primary_only else 'all'}")
    ledger = spark.read.schema(REFRESHED_RESPONSES_SCHEMA).parquet(
        *paths["refreshed_replies"]
    )
    ledger = ledger.filter(col("refresh") == refresh_mode)

    endpoints = [row.endpoint_name for row in endpoint_keys.collect()]
    new_responses = get_unprocessed_responses(
        responses.filter(col("endpoint_name").isin(endpoints)), ledger
    )
    if new_responses is None:
        if not paths["keyed_stats"]:
            keyed_stats.write.parquet(paths.new_load("keyed_stats", "append"))
        return keyed_stats

    player_id = col("request.player_id")
    season = col("request.season")
    non_null_key_count = sum(
        isnotnull(f"request.{key}").cast("int") for key in REQUEST_KEYS
    )
    has_keys_and_rows = (non_null_key_count == size("keys")) & (
        size(get("datasets", 0)["rows"]) > 0
    )
    matches_request = lit(primary_only) | forall(
        "datasets",
        lambda dataset: _matches_player_season(dataset, player_id, season, "nullable"),
    )
    parsed = (
        new_responses.join(broadcast(endpoint_keys), "endpoint_name")
        .withColumn("parameters", parse_params(col("params")))
        .withColumn("datasets", parse_body(col("body")))
        .withColumns({"request": _build_request_key(), "refresh": refresh_mode})
        .withColumn("is_good", when(has_keys_and_rows, matches_request))
        .withColumn(
            "datasets", F.slice("datasets", 1, 1) if primary_only else col("datasets")
        )
        .select(*ledger.columns, "keys", "datasets")
        .checkpoint()
    )
    rejected_counts = parsed.filter(~col("is_good")).groupBy("endpoint_name").count()
    for endpoint, count in sorted(rejected_counts.collect()):
        log.warning(
            "%s: %d replies were about another player or season", endpoint, count
        )

    # Previously processed responses count when picking the latest, but contribute no rows.
    current_season = season_of(
        lit(as_of.date()), coalesce("season_format", lit("two_year"))
    )
    is_current = season.isNull() | start_year(season).eqNullSafe(
        start_year(current_season)
    )
    response_struct = struct(
        "fetched_at", col("response_id").alias("source_response"), "datasets"
    )
    latest_responses = (
        parsed.unionByName(ledger, allowMissingColumns=True)
        .filter(col("is_good"))
        .groupBy(*merge_key)
        .agg(
            max_by(response_struct, struct("fetched_at", "response_id")).alias("answer")
        )
        .join(
            broadcast(leagues.select("league_name", "season_format")),
            "league_name",
            "left",
        )
        .select(
            *merge_key,
            (is_current & lit(policy == "replacing")).alias("replaces"),
            "answer.*",
        )
    )
    key_cols = [key for key in REQUEST_KEYS if key in keyed_stats.columns]
    incoming = (
        _build_stacked_rows(
            latest_responses,
            keyed_stats.dtypes,
            "request",
            "replaces",
            "source_response",
        )
        .withColumns({key: coalesce(f"request.{key}", key) for key in key_cols})
        .checkpoint()
    )

    keyless_responses = parsed.filter(col("is_good") & (size("keys") == 0))
    ledgers = {
        "refreshed_replies": parsed.select(*ledger.columns),
        "keyless_answers": keyless_responses.select(
            *ENDPOINT_TABLE_KEY, "fetched_at", "response_id"
        ),
    }
    is_target = (col("dataset") == "a") | lit(not primary_only)
    _upsert_keyed_stats(paths, incoming, endpoint_keys, is_target, ledgers)
    return spark.read.schema(KEYED_STATS_SCHEMA).parquet(
        *paths.current()["keyed_stats"]
    )


def apply_refresh_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoint: str = "PlayerClutchDashboard",
    policy: str = "replacing",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load a player-season endpoint that reports running totals; return its primary dataset.

    Totals for a league's current season still change, so under the `replacing` policy the latest
    response overwrites a key's existing rows. Other seasons are final and only missing keys are
    inserted, as for every season under `stacking`. Only files with replaced rows are rewritten.
    """
    if policy not in ("replacing", "stacking"):
        raise ValueError("The policy must be replacing or stacking")
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    endpoint_keys = spark.range(1, numPartitions=1).select(
        lit(endpoint).alias("endpoint_name"), lit(["player_id", "season"]).alias("keys")
    )
    refreshed = _refresh_keyed_stats(
        paths, responses, endpoint_keys, as_of, policy, primary_only=True
    )
    return refreshed.filter(
        (col("endpoint_name") == endpoint) & (col("dataset") == "a")
    ).select(
        *PLAYER_SEASON_KEY,
        "group_value",
        "games_played",
        "minutes_played",
        "points",
        "data_collected_date",
    )


def refresh_replacing_endpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    league: str | None = None,
    endpoints: Sequence[str] = (),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh every endpoint whose catalog policy is `replacing`; return all of keyed_stats.

    An endpoint's key consists of whichever of player, team, season and season type it requires. If
    a key has no season, or its season is the league's current one at `as_of`, the latest valid
    response overwrites its rows in all datasets. Other seasons are final and are only inserted into
    datasets missing the key. Responses with a mismatched player or season are ignored.

    All endpoints are committed atomically. Only files with replaced rows are rewritten, existing
    partitioning is preserved, and responses parsed by an earlier run are skipped.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    if league is not None:
        responses = responses.filter(col("league_name") == league)
    if endpoints:
        catalog = catalog.filter(col("endpoint_name").isin(list(endpoints)))
    key_names = [key for key in REQUEST_KEYS if key != "game_id"]
    endpoint_keys = catalog.filter(
        (col("policy") == "replacing")
        & col("master").isNull()
        & (col("priority") != "None")
    ).select(
        "endpoint_name", array_intersect(lit(key_names), required_keys()).alias("keys")
    )
    if unknown_endpoints := set(endpoints) - {
        row.endpoint_name for row in endpoint_keys.collect()
    }:
        raise ValueError(
            f"Not replacing endpoints of the catalog: {', '.join(sorted(unknown_endpoints))}"
        )
    return _refresh_keyed_stats(paths, responses, endpoint_keys, as_of)
