"""Validate requests, classify errors, and maintain the log that lets later runs skip failing ids.

The failure log is keyed by `endpoint_prefix` (lowercase `<league>_<endpoint>`), `id_column` and
`id_value`. A player's season is logged as `<player_id>_<season>`.

The `logged_failures` ledger tracks the responses already merged into the log, so a purged or
released entry reappears only if a new call fails.
"""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_filter,
    map_keys,
    max_by,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from statlake.functions.catalog import AS_OF
from statlake.functions.replies import parameter, parse_params
from statlake.operators.joins import join_around_hot_keys
from statlake.operators.merges import Batch, KeyedMerge, KeyedTable
from statlake.operators.ordering import number_all_rows
from statlake.operators.updates import rewrite_files
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import (
    API_RESPONSES_SCHEMA,
    FAILED_API_CALLS_SCHEMA,
    GAME_STATS_SCHEMA,
    KEYED_STATS_SCHEMA,
)
from statlake.sources.stored_files import file_path

FAILURE_KEY = ["endpoint_prefix", "id_column", "id_value"]
FAILURE_LOG = KeyedTable(
    "failed_api_calls",
    FAILED_API_CALLS_SCHEMA,
    ["endpoint_prefix", "id_value", "id_column"],
    mark="id",
)

# Maximum error message length, in characters, for storage and for reports.
STORED_ERROR_LENGTH = 500
SHOWN_ERROR_LENGTH = 60

POSITIVE_ID_PATTERN = r"\A0*+[1-9][0-9]*\z"

# Substrings that identify non-retryable errors: first those shared by both of the collector's
# lists, then those specific to the narrow or the broad list.
PERMANENT_ERROR_KEYWORDS = [
    "invalid game id",
    "invalid player id",
    "invalid team id",
    "bad request",
    "400",
    "401",
    "403",
    "unauthorized",
    "forbidden",
    "parameter",
    "missing required",
    "list index out of range",
    "expecting value",
]
NARROW_ERROR_KEYWORDS = [
    *PERMANENT_ERROR_KEYWORDS,
    "'nonetype' object has no attribute",
]
BROAD_ERROR_KEYWORDS = [
    *PERMANENT_ERROR_KEYWORDS,
    "nonetype",
    "keys",
    "missing 1 required positional argument",
]

# Substrings that attribute an error to the request parameters or to the response data.
PARAMETER_ERROR_KEYWORDS = ["invalid", "parameter", "required"]
DATA_ERROR_KEYWORDS = ["nonetype", "keys"]


def _contains_any(message: Column, keywords: Iterable[str]) -> Column:
    """Check whether a message contains any of the keywords, ignoring the message's case."""
    return lower(message).rlike("|".join(rf"\Q{keyword}\E" for keyword in keywords))


def _classify_error(message: Column) -> Column:
    return (
        when(_contains_any(message, PARAMETER_ERROR_KEYWORDS), "parameter")
        .when(_contains_any(message, DATA_ERROR_KEYWORDS), "data")
        .otherwise("system")
    )


def validate_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate distinct requests against the strict and legacy loose rules; list invalid params.

    Both rule sets reject nulls and require player and team ids to be positive integers. The strict
    rules match parameter names exactly and require a game id to be a string of at least ten
    characters. The loose rules match names by substring and accept a game id that is unquoted or
    consists of at least eight digits. Each distinct string is parsed once, after aggregation.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    def is_string(name: Column) -> Column:
        return schema_of_variant(try_element_at("typed", name)) == "STRING"

    def violates_strict_rules(name: Column, value: Column) -> Column:
        invalid_game_id = (name == "game_id") & ~(
            is_string(name) & (length(value) >= 10)
        )
        invalid_id = name.isin("player_id", "team_id") & ~value.rlike(
            POSITIVE_ID_PATTERN
        )
        return value.isNull() | invalid_game_id | invalid_id

    def violates_loose_rules(name: Column, value: Column) -> Column:
        invalid_game_id = (
            name.contains("game_id") & is_string(name) & ~value.rlike(r"\A[0-9]{8,}\z")
        )
        invalid_id = name.rlike("player_id|team_id") & ~value.rlike(POSITIVE_ID_PATTERN)
        return value.isNull() | invalid_game_id | invalid_id

    def find_invalid_params(is_invalid: Callable[[Column, Column], Column]) -> Column:
        return sort_array(
            array_distinct(map_keys(map_filter("parameters", is_invalid)))
        )

    return (
        responses.groupBy("endpoint_name", "params")
        .agg(count_distinct("request_id").alias("requests"))
        .withColumn("parameters", parse_params(col("params")))
        .withColumn("typed", from_json("params", "map<string, variant>"))
        .withColumn("strict_bad", find_invalid_params(violates_strict_rules))
        .withColumn("loose_bad", find_invalid_params(violates_loose_rules))
        .select(
            "endpoint_name",
            "params",
            "requests",
            (size("strict_bad") == 0).alias("strict_valid"),
            "strict_bad",
            ((size("loose_bad") == 0) & (size("parameters") > 0)).alias("loose_valid"),
            "loose_bad",
        )
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed call by likely cause and whether each keyword list marks it permanent.

    The broad list also treats any missing-data error as permanent.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    message = col("error_message")
    return (
        responses.filter(message.isNotNull())
        .select(
            "response_id",
            "endpoint_name",
            _contains_any(message, NARROW_ERROR_KEYWORDS).alias("permanent"),
            _contains_any(message, BROAD_ERROR_KEYWORDS).alias("permanent_broad"),
            _classify_error(message).alias("cause"),
        )
        .distinct()
    )


def log_failures(
    failures: DataFrame, paths: TablePaths, logged_as: Batch | None = None
) -> None:
    """Upsert one failure per key into the log, skipping any `response_id` already merged.

    Existing rows are deduplicated to the latest per key and keep their ids. New rows get the next
    sequential ids. Only files with affected keys are rewritten, and a no-op merge writes nothing.
    """
    merge = KeyedMerge(paths, FAILURE_LOG, logged_as)
    if paths["logged_failures"]:
        ledger = merge.ledger("logged_failures", "response_id bigint")
        failures = failures.join(ledger, "response_id", "left_anti")
    failures = failures.withColumn("has_failed", lit(True))
    affected_keys = failures.unionByName(
        merge.repeated_keys(), allowMissingColumns=True
    ).checkpoint()
    if affected_keys.isEmpty() and paths[FAILURE_LOG.name]:
        return
    failure_log = merge.stored_rows(affected_keys)
    failures = affected_keys.filter(col("has_failed"))

    # Combine both sides in a single aggregation, which tolerates heavily duplicated keys.
    message = substring("error_message", 1, STORED_ERROR_LENGTH).alias("error_message")
    value_columns = [name for name in failure_log.columns if name not in FAILURE_KEY]
    entries = (
        failure_log.select(*FAILURE_KEY, struct(*value_columns).alias("old"))
        .unionByName(
            failures.select(
                *FAILURE_KEY, struct(message, "failed_at", "response_id").alias("new")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*FAILURE_KEY)
        .agg(
            max_by("old", struct("old.failed_at", "old.id")).alias("old"),
            F.max("new").alias("new"),
        )
        .checkpoint()
    )

    update_exprs = {
        name: when(isnull("new"), col(name)).otherwise(col(f"new.{name}"))
        for name in ("error_message", "failed_at")
    }
    updates = entries.filter(isnotnull("old")).select(*FAILURE_KEY, "old.*", "new")
    inserts = entries.filter(isnull("old")).select(*FAILURE_KEY, "new.*")
    next_id = (merge.marks().agg(F.max("mark")).first()[0] or 0) + 1
    merged = updates.withColumns(update_exprs).unionByName(
        number_all_rows(inserts, FAILURE_KEY, "id", next_id), allowMissingColumns=True
    )

    clustered = merge.clustered(merged.select(*failure_log.columns))
    ledgers = {"logged_failures": failures.select("response_id").dropna()}
    merge.commit(clustered, failures, ledgers)


def get_final_failures(responses: DataFrame) -> DataFrame:
    """Return the latest request whose final attempt failed, for each failure log key."""
    # Only shuffle the details of failed attempts.
    prefix = lower(concat_ws("_", "league_name", "endpoint_name")).alias(
        "endpoint_prefix"
    )
    details = struct(prefix, "params", "fetched_at", "response_id", "error_message")
    failure = when(col("error_message").isNotNull(), details)
    failed_requests = (
        responses.groupBy("request_id")
        .agg(max_by(failure, struct("attempt", "response_id")).alias("failure"))
        .filter(col("failure").isNotNull())
        .select("failure.*")
    )

    player_season = concat(parameter("player_id"), lit("_"), parameter("season"))
    ids = {
        "player_season_combinations": player_season,
        "game_id": parameter("game_id"),
        "player_id": parameter("player_id"),
        "team_id": parameter("team_id"),
    }
    id_column = coalesce(*(when(col(name).isNotNull(), lit(name)) for name in ids))
    return (
        failed_requests.withColumn("parameters", parse_params(col("params")))
        .withColumns(ids)
        .withColumn("id_column", id_column)
        .withColumn("id_value", coalesce(*ids))
        .filter(col("id_value").isNotNull())
        .groupBy(*FAILURE_KEY)
        .agg(
            F.max(struct("fetched_at", "response_id", "error_message")).alias("latest")
        )
        .select(*FAILURE_KEY, "latest.*")
        .withColumnRenamed("fetched_at", "failed_at")
    )


def upsert_failure_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert requests whose final attempt failed into the failure log, and return the full log.

    A request is keyed by player and season, falling back to game, player, then team id. Requests
    with none of these are skipped. Each entry holds its latest failure.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    log_failures(get_final_failures(responses), paths)

    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths.current()["failed_api_calls"]
    )
    return failure_log.select(*FAILURE_KEY, "id", "error_message", "failed_at")


def purge_resolved_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete log entries whose id now exists in any of the endpoint's datasets.

    Returns all original entries with a `resolved` flag. Only files containing deleted entries are
    rewritten.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    keyed_stats = spark.read.schema(KEYED_STATS_SCHEMA).parquet(*paths["keyed_stats"])
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    table_key = ["league_name", "endpoint_name"]
    game_ids = game_stats.select(*table_key, "game_id").distinct()
    entity_ids = keyed_stats.select(
        *table_key, "player_id", "team_id", "season"
    ).distinct()
    stored_ids = (
        game_ids.unionByName(entity_ids, allowMissingColumns=True)
        .select(
            lower(concat_ws("_", *table_key)).alias("endpoint_prefix"),
            "game_id",
            col("player_id").cast("string"),
            col("team_id").cast("string"),
            concat("player_id", lit("_"), "season").alias("player_season_combinations"),
        )
        .unpivot("endpoint_prefix", None, "id_kind", "id_value")
        .dropna()
        .distinct()
        .withColumn("resolved", lit(True))
    )

    # Normalize id column names, which are logged both with and without the underscore.
    id_kind = regexp_replace("id_column", r"\A(game|player|team)id\z", "$1_id")
    entries = failure_log.select(
        "id", *FAILURE_KEY, id_kind.alias("id_kind"), file_path()
    )
    flagged = (
        join_around_hot_keys(
            entries, stored_ids, ["endpoint_prefix", "id_kind", "id_value"], "left"
        )
        .fillna({"resolved": False})
        .checkpoint()
    )

    resolved = flagged.filter(col("resolved"))

    def drop_resolved(df: DataFrame) -> DataFrame:
        resolved_keys = resolved.select(*FAILURE_KEY).distinct()
        return join_around_hot_keys(df, resolved_keys, FAILURE_KEY, "left_anti")

    rewrite_files(paths, "failed_api_calls", resolved, drop_resolved)
    return flagged.select("id", *FAILURE_KEY, "resolved")


def release_retryable_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rest_days: float = 7,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Delete log entries with transient errors so that their ids are retried.

    An entry is `released` once it is older than the `rest_days` cooldown, or if `failed_at` is
    null. Errors that the narrow list marks permanent are kept. Returns all original entries. Only
    files containing deleted entries are rewritten.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    cutoff = lit((as_of - timedelta(days=rest_days)).isoformat()).cast("timestamp_ntz")
    cooldown_elapsed = col("failed_at").isNull() | (col("failed_at") < cutoff)
    is_permanent = _contains_any(
        coalesce("error_message", lit("")), NARROW_ERROR_KEYWORDS
    )
    is_released = cooldown_elapsed & ~is_permanent

    released = failure_log.filter(is_released).select(file_path())
    rewrite_files(
        paths, "failed_api_calls", released, lambda df: df.filter(~is_released)
    )
    return failure_log.select("id", *FAILURE_KEY, is_released.alias("released"))


def failure_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log entries by endpoint, cause and `retryable` flag, with the latest error message.

    Every logged id is skipped, even after a mere timeout; this report shows how many are affected.
    """
    paths = TablePaths(spark, data_dir)
    failure_log = spark.read.schema(FAILED_API_CALLS_SCHEMA).parquet(
        *paths["failed_api_calls"]
    )

    message = coalesce("error_message", lit(""))
    truncated_message = substring("error_message", 1, SHOWN_ERROR_LENGTH)
    return failure_log.groupBy(
        "endpoint_prefix",
        _classify_error(message).alias("cause"),
        (~_contains_any(message, NARROW_ERROR_KEYWORDS)).alias("retryable"),
    ).agg(
        count("*").alias("entries"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        max_by(truncated_message, struct("failed_at", "id")).alias("last_error"),
    )
