"""API traffic metrics: response quality, latency, rate limit usage and redundant calls.

Bodies make up most of the response data, so each is reduced to a few metrics before any shuffle.
Duplicate deliveries of a response are counted once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    hour,
    lit,
    make_dt_interval,
    min_by,
    minute,
    percentile_approx,
    posexplode,
    struct,
    weekday,
    when,
)

from statlake.functions.replies import parameter, parse_body, parse_params, total_rows
from statlake.operators.joins import join_around_hot_keys
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir
from statlake.sources.schemas import (
    API_RESPONSES_SCHEMA,
    ENDPOINTS_SCHEMA,
    GAME_STATS_SCHEMA,
    LEAGUES_SCHEMA,
)

ENDPOINT_TABLE_KEY = ["league_name", "endpoint_name"]

SUCCESS_PERCENT_TARGET = 99.5
REDUNDANT_PERCENT_TARGET = 10

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def endpoint_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per league and endpoint that returned data, retried, or succeeded on retry."""
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    successful_attempt = when(total_rows(col("datasets")) > 0, col("attempt"))
    counts = (
        responses.withColumn("datasets", parse_body(col("body")))
        .groupBy(*ENDPOINT_TABLE_KEY, "request_id")
        .agg(
            F.max("attempt").alias("last_try"),
            F.min(successful_attempt).alias("first_success"),
        )
        .groupBy(*ENDPOINT_TABLE_KEY)
        .agg(
            count("*").alias("attempted"),
            count("first_success").alias("processed"),
            count_if(col("first_success").isNull()).alias("failed"),
            count_if(col("last_try") > 1).alias("retried"),
            count_if(col("first_success") > 1).alias("rescued"),
        )
        .withColumn(
            "success_rate", F.round(100 * col("processed") / col("attempted"), 1)
        )
    )

    # Configured endpoints are reported even if they were never called.
    endpoints = catalog.agg(collect_list("endpoint_name")).scalar()
    configured = leagues.select(
        "league_name", explode(endpoints).alias("endpoint_name")
    )
    return configured.join(counts, ENDPOINT_TABLE_KEY, "full").fillna(0)


def weekly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unparseable, empty, late and duplicate responses per week and endpoint.

    Each week also has a subtotal row with a null endpoint.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    fetch_date = col("fetched_at").cast("date")
    has_error = col("error_message").isNotNull()
    delay = col("landed_at") - col("fetched_at")
    calls = (
        responses.withColumn("datasets", parse_body(col("body")))
        .groupBy(
            "response_id",
            date_sub(fetch_date, weekday(fetch_date)).alias("week_start"),
            "endpoint_name",
            has_error.alias("failed"),
            when(~has_error, total_rows(col("datasets"))).alias("row_count"),
            (delay > make_dt_interval(hours=lit(1))).alias("late"),
        )
        .agg(count("*").alias("deliveries"))
    )

    week = col("week_start")
    endpoint = col("endpoint_name")
    row_count = col("row_count")
    return (
        calls.groupingSets([[week, endpoint], [week]], week, endpoint)
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("errors"),
            count_if(~col("failed") & row_count.isNull()).alias("unreadable"),
            count_if(row_count == 0).alias("empty_replies"),
            count_if(row_count > 0).alias("good"),
            coalesce(F.sum(row_count), lit(0)).alias("data_rows"),
            count_if("late").alias("late_calls"),
            F.sum(col("deliveries") - 1).alias("repeated_rows"),
        )
        .withColumn("good_pct", 100 * col("good") / col("calls"))
        .withColumn("meets_target", col("good_pct") >= SUCCESS_PERCENT_TARGET)
    )


def response_size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parseable responses with no rows, or under half or over twice the endpoint's median.

    Listing endpoints are excluded because their row counts are expected to vary.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    endpoints = [
        row.endpoint_name for row in catalog.filter(col("master").isNull()).collect()
    ]
    sizes = (
        responses.filter(col("endpoint_name").isin(endpoints))
        .withColumn("datasets", parse_body(col("body")))
        .filter(col("datasets").isNotNull())
        .withColumn("row_count", total_rows(col("datasets")))
        .select("response_id", "endpoint_name", "league_name", "row_count")
        .distinct()
        .checkpoint()
    )

    # Compute the exact lower median from a histogram, so the window has one row per distinct size.
    row_count = col("row_count")
    median = col("median_rows")
    endpoint_window = Window.partitionBy("endpoint_name")
    medians = (
        sizes.filter(row_count > 0)
        .groupBy("endpoint_name", "row_count")
        .count()
        .withColumn(
            "up_to_here", F.sum("count").over(endpoint_window.orderBy("row_count"))
        )
        .withColumn("total", F.sum("count").over(endpoint_window))
        .filter(2 * col("up_to_here") >= col("total"))
        .groupBy("endpoint_name")
        .agg(F.min("row_count").alias("median_rows"))
    )

    anomaly = (
        when(row_count == 0, "empty")
        .when(2 * row_count < median, "small")
        .when(row_count > 2 * median, "large")
    )
    # Safe to broadcast: there is at most one median per catalog entry.
    return (
        sizes.join(broadcast(medians), "endpoint_name")
        .select(*sizes.columns, "median_rows", anomaly.alias("anomaly"))
        .filter(col("anomaly").isNotNull())
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per endpoint and outcome, for tuning delays and timeouts."""
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    return (
        responses.filter(col("elapsed_ms").isNotNull())
        .withColumn("failed", col("error_message").isNotNull())
        .select("response_id", "endpoint_name", "failed", "elapsed_ms")
        .distinct()
        .groupBy("endpoint_name", "failed")
        .agg(
            count("*").alias("calls"),
            percentile_approx(
                "elapsed_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
            ).alias("at"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        .select(
            "endpoint_name",
            "failed",
            "calls",
            col("at")[0].alias("p50_ms"),
            col("at")[1].alias("p95_ms"),
            col("at")[2].alias("p99_ms"),
            "max_ms",
        )
    )


def rate_limit_usage(
    spark: SparkSession, data_dir: str, *, calls_per_minute: int = 33
) -> DataFrame:
    """Compare each worker's daily peak call count in a 60-second sliding window to the rate limit.

    Each call emits two events: one when it is made and one when it expires a minute later. The
    calls expiring during a clock minute are exactly those active at its start, so the running sum
    can be partitioned by worker and minute. Each window partition covers at most two minutes of one
    worker's calls.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    expires_at = col("fetched_at") + make_dt_interval(mins=lit(1))
    events = (
        responses.filter(col("worker_ip").isNotNull())
        .select("response_id", "worker_ip", "fetched_at")
        .distinct()
        .select(
            "worker_ip",
            posexplode(array("fetched_at", expires_at)).alias("entry", "instant"),
        )
        .groupBy("worker_ip", "instant")
        .agg(
            count_if(col("entry") == 0).alias("calls"),
            count_if(col("entry") == 1).alias("expiring"),
        )
        .withColumn("call_date", col("instant").cast("date"))
        .withColumn("minute", hour("instant") * 60 + minute("instant"))
    )

    minute_window = Window.partitionBy("worker_ip", "minute", "call_date")
    net_change = F.sum(col("calls") - col("expiring")).over(
        minute_window.orderBy("instant")
    )
    calls_over_limit = when(col("load") > calls_per_minute, col("calls")).otherwise(0)
    return (
        events.withColumn("load", F.sum("expiring").over(minute_window) + net_change)
        .filter(col("calls") > 0)
        .groupBy("worker_ip", "call_date")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("load").alias("peak_load"),
            min_by("instant", struct(-col("load"), "instant")).alias("peak_at"),
            F.sum(calls_over_limit).alias("calls_over_limit"),
        )
    )


def redundant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of calls for games already stored or returned by an earlier call."""
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    game_key = [*ENDPOINT_TABLE_KEY, "game_id"]
    calls = (
        responses.withColumn("parameters", parse_params(col("params")))
        .withColumn("game_id", parameter("game_id"))
        .filter(col("game_id").isNotNull())
        .withColumn("datasets", parse_body(col("body")))
        .select(
            *game_key,
            struct("fetched_at", "response_id").alias("place"),
            (total_rows(col("datasets")) > 0).alias("has_data"),
        )
        .distinct()
        .checkpoint()
    )

    stored_games = game_stats.filter(col("dataset") == "a").select(*game_key).distinct()
    games = (
        calls.groupBy(*game_key)
        .agg(F.min(when(col("has_data"), col("place"))).alias("first_answer"))
        .join(stored_games.withColumn("stored", lit(True)), game_key, "left")
    )

    already_fetched = col("stored").isNull() & (col("place") > col("first_answer"))
    redundant_count = col("already_stored") + col("already_answered")
    return (
        join_around_hot_keys(calls, games, game_key, "left")
        .groupBy(*ENDPOINT_TABLE_KEY)
        .agg(
            count("*").alias("calls"),
            count("stored").alias("already_stored"),
            count_if(already_fetched).alias("already_answered"),
        )
        .withColumn("redundant_pct", 100 * redundant_count / col("calls"))
        .withColumn("meets_target", col("redundant_pct") < REDUNDANT_PERCENT_TARGET)
    )


def frequent_requests(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find requests that exceed `min_share` of all first attempts, such as those for a fallback id.

    Deduplicating deliveries already requires a shuffle, after which exact counts are as cheap as a
    sketch, so `approx_calls` is exact.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    first_attempts = responses.filter((col("attempt") == 1) & col("params").isNotNull())
    total_calls = first_attempts.agg(count_distinct("response_id")).scalar()
    return (
        first_attempts.groupBy(*ENDPOINT_TABLE_KEY, "params")
        .agg(count_distinct("response_id").alias("approx_calls"))
        .withColumn("total_calls", total_calls)
        .filter(col("approx_calls") > col("total_calls") * min_share)
    )
