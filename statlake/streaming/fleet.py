"""Streaming jobs for worker fleet monitoring: failure alerts, sessionization and stale jobs.

Each job resumes from its checkpoint in `<output_dir>/checkpoints`, processes the loads completed
since the last run, and returns its result. Run a job repeatedly to keep its output up to date.

Late-arriving calls must always be counted, so no job sets a watermark and the state store retains
every response ID. All result tables are changelogs; see `statlake.streaming.logs`.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    max_by,
    struct,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from statlake.calls.failures import SHOWN_ERROR_LENGTH
from statlake.fleet.jobs import JOB_LIMIT_HOURS, SUCCESS_MESSAGE, job_events
from statlake.functions.catalog import AS_OF
from statlake.operators.joins import join_around_hot_keys
from statlake.operators.ordering import with_min_following
from statlake.sources.files import compact_table
from statlake.sources.folders import TablePaths, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA, WORKER_LOGS_SCHEMA
from statlake.streaming.logs import (
    BATCH_BYTES,
    BATCHES_PER_COMPACTION,
    append_batch,
    current_rows,
    near_any,
)

ALERT_MIN_CALLS = 5
SESSION_GAP = timedelta(minutes=5)

# A timeout is logged shortly after the job reaches its time limit, so allow a grace period.
OUTCOME_WINDOW = timedelta(hours=JOB_LIMIT_HOURS + 1)

WORKER_SESSIONS_SCHEMA = """
    worker_ip string, first_call_at timestamp_ntz, last_call_at timestamp_ntz, calls bigint,
    failures bigint, busy_ms bigint, stands_alone boolean, batch_id bigint"""
JOB_STATES_SCHEMA = """
    worker_ip string, line_no bigint, job_id bigint, endpoint_name string,
    claimed_at timestamp_ntz, ended_at timestamp_ntz, state string, batch_id bigint"""


def _deduplicate_calls(responses: DataFrame) -> DataFrame:
    """Return worker calls deduplicated by response ID, without their response bodies.

    Time windows need an instant, so `event_time` is the timezone-naive `fetched_at` read as UTC. A
    cast would use the session time zone and shift timestamps around DST transitions.
    """
    since_epoch = col("fetched_at") - lit("1970-01-01").cast("timestamp_ntz")
    calls = responses.filter(col("worker_ip").isNotNull()).select(
        "response_id",
        "worker_ip",
        "fetched_at",
        timestamp_seconds(since_epoch.cast("decimal(20,6)")).alias("event_time"),
        "elapsed_ms",
        substring("error_message", 1, SHOWN_ERROR_LENGTH).alias("error_text"),
    )
    return calls.dropDuplicates(["response_id"])


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a worker makes five or more calls in a ten-minute window and at least half fail.

    Windows slide every five minutes. Late calls count toward their event-time windows and can raise
    or retract an alert; `failure_alerts` records both through the `is_alarming` column.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/failure_alerts"
    paths = TablePaths(spark, data_dir, output_dir)
    responses = (
        spark.readStream.schema(API_RESPONSES_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(paths.arrivals("api_responses", checkpoint))
    )

    epoch = lit("1970-01-01").cast("timestamp_ntz")
    failure_order = when(
        col("error_text").isNotNull(), struct("fetched_at", "response_id")
    )
    call_count = col("calls")
    failure_count = col("failures")
    window_stats = (
        _deduplicate_calls(responses)
        .groupBy("worker_ip", window("event_time", "10 minutes", "5 minutes"))
        .agg(
            count("*").alias("calls"),
            count("error_text").alias("failures"),
            max_by("error_text", failure_order).alias("last_error"),
        )
        # Counts only increase, so a window filtered out here has no earlier alert to retract.
        .filter(
            (call_count >= ALERT_MIN_CALLS) & (2 * failure_count >= ALERT_MIN_CALLS)
        )
        .select(
            "worker_ip",
            (epoch + make_dt_interval(secs=unix_seconds("window.start"))).alias(
                "window_start"
            ),
            (epoch + make_dt_interval(secs=unix_seconds("window.end"))).alias(
                "window_end"
            ),
            "calls",
            "failures",
            "last_error",
            (2 * failure_count >= call_count).alias("is_alarming"),
        )
    )

    (
        window_stats.writeStream.outputMode("update")
        .foreachBatch(
            partial(append_batch, output_dir=output_dir, table="failure_alerts")
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    changelog_paths = TablePaths(spark, output_dir)["failure_alerts"]
    changelog = spark.read.schema(
        f"{window_stats.schema.toDDL()}, batch_id bigint"
    ).parquet(*changelog_paths)
    return current_rows(changelog, "failure_alerts")


def stream_worker_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each worker's calls, starting a new session after a gap of over five minutes.

    A late call can merge two sessions, in which case `worker_sessions` retracts the later one.
    `session_window` would cause skew by sending all of a busy worker's calls to one task. Calls in
    the same five-minute tumbling window always share a session, so they are pre-aggregated, and
    the window function below processes at most a few hundred rows per worker per day.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/worker_sessions"
    paths = TablePaths(spark, data_dir, output_dir)
    responses = (
        spark.readStream.schema(API_RESPONSES_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(paths.arrivals("api_responses", checkpoint))
    )

    metric_cols = ["calls", "failures", "busy_ms"]
    gap = lit(SESSION_GAP)

    def merge_sessions(new_calls: DataFrame, batch_id: int) -> None:
        partial_sessions = (
            new_calls.groupBy(
                "worker_ip", window("event_time", f"{SESSION_GAP.seconds} seconds")
            )
            .agg(
                F.min("fetched_at").alias("first_call_at"),
                F.max("fetched_at").alias("last_call_at"),
                count("*").alias("calls"),
                count("error_text").alias("failures"),
                coalesce(F.sum("elapsed_ms"), lit(0)).alias("busy_ms"),
            )
            .drop("window")
            .persist()
        )

        # Only sessions within one gap of the batch's time range can change. Sessions only grow, so
        # if any version of a session overlaps that range, its latest version does too.
        time_range = partial_sessions.agg(
            F.min("first_call_at") - gap, F.max("last_call_at") + gap
        ).first()
        start, end = (
            lit(ts and ts.isoformat()).cast("timestamp_ntz") for ts in time_range
        )
        candidate_sessions = (
            spark.read.schema(WORKER_SESSIONS_SCHEMA)
            .parquet(*TablePaths(spark, output_dir)["worker_sessions"])
            .filter((col("last_call_at") >= start) & (col("first_call_at") <= end))
        )
        stored_sessions = current_rows(candidate_sessions, "worker_sessions")
        stored_sessions = stored_sessions.withColumn(
            "stored_start", col("first_call_at")
        )

        worker_window = Window.partitionBy("worker_ip").orderBy(
            "first_call_at", "stored_start"
        )
        previous_end = F.max("last_call_at").over(
            worker_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_starts = array_union(array("start"), "stored_starts")
        session_updates = (
            partial_sessions.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("after_gap", col("first_call_at") > previous_end + gap)
            .withColumn("session_no", count_if("after_gap").over(worker_window))
            .groupBy("worker_ip", "session_no")
            .agg(
                F.min("first_call_at").alias("start"),
                collect_list("stored_start").alias("stored_starts"),
                F.max("last_call_at").alias("last_call_at"),
                *(F.sum(name).alias(name) for name in metric_cols),
                bool_or(col("stored_start").isNull()).alias("has_new_calls"),
            )
            .filter(col("has_new_calls"))
            .withColumn("first_call_at", explode(session_starts))
            .select(
                *partial_sessions.columns,
                (col("first_call_at") == col("start")).alias("stands_alone"),
            )
        )
        append_batch(session_updates, batch_id, output_dir, "worker_sessions")
        partial_sessions.unpersist()

    (
        _deduplicate_calls(responses)
        .writeStream.foreachBatch(merge_sessions)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    changelog_paths = TablePaths(spark, output_dir)["worker_sessions"]
    return current_rows(
        spark.read.schema(WORKER_SESSIONS_SCHEMA).parquet(*changelog_paths),
        "worker_sessions",
    )


def stream_job_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Track every job claim in the streamed worker logs as completed, failed, running or stale.

    A claim ends at its worker's next outcome for the job, if that falls within `OUTCOME_WINDOW`.
    An outcome can arrive before its claim, so `job_events` stores both and each batch rematches all
    events of the affected jobs. A dead worker logs nothing, so staleness is computed at read time.
    """
    output_dir = output_dir or new_scratch_path(spark)
    checkpoint = f"{output_dir}/checkpoints/job_tracking"
    paths = TablePaths(spark, data_dir, output_dir)
    worker_logs = (
        spark.readStream.schema(WORKER_LOGS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(paths.arrivals("worker_logs", checkpoint))
    )

    job_keys = ["worker_ip", "job_id"]
    line_keys = ["worker_ip", "line_no"]

    def match_claims(batch: DataFrame, batch_id: int) -> None:
        target_path = paths.new_load("job_events", "append")
        batch.sortWithinPartitions("job_id").write.parquet(target_path)

        affected_jobs = (
            spark.read.schema(batch.schema).parquet(target_path).select(*job_keys)
        )
        candidate_events = (
            spark.read.schema(batch.schema)
            .parquet(*TablePaths(spark, output_dir)["job_events"])
            .filter(near_any(affected_jobs, "job_id"))
        )
        events = (
            join_around_hot_keys(
                candidate_events, affected_jobs.distinct(), job_keys, "left_semi"
            )
            .distinct()
            .withColumn("slice", window("logged_at", "1 hour")["start"])
            .withColumn("is_outcome", ~col("is_claim"))
        )

        # A range join would be quadratic for a repeatedly claimed job, so find the next outcome
        # with an ordered scan. On timestamp ties, claims sort before outcomes.
        state = (
            when(col("outcome") == SUCCESS_MESSAGE, "completed")
            .otherwise("failed")
            .alias("state")
        )
        outcome = when(col("is_outcome"), struct("logged_at", "line_no", state))
        is_within_window = col("next.logged_at") - col("logged_at") <= lit(
            OUTCOME_WINDOW
        )
        claims = (
            with_min_following(
                events, job_keys, ["logged_at", "is_outcome"], outcome, "next"
            )
            .filter(col("is_claim"))
            .select(
                *line_keys,
                "job_id",
                "endpoint_name",
                col("logged_at").alias("claimed_at"),
                when(is_within_window, col("next.logged_at")).alias("ended_at"),
                when(is_within_window, col("next.state"))
                .otherwise("running")
                .alias("state"),
            )
        )
        append_batch(claims, batch_id, output_dir, "job_states")

        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_table(
                spark, output_dir, output_dir, table="job_events", cluster_by=["job_id"]
            )

    (
        job_events(worker_logs)
        .writeStream.foreachBatch(match_claims)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    stale_cutoff = lit((as_of - timedelta(hours=JOB_LIMIT_HOURS)).isoformat()).cast(
        "timestamp_ntz"
    )
    is_stale = (col("state") == "running") & (col("claimed_at") < stale_cutoff)
    changelog = spark.read.schema(JOB_STATES_SCHEMA).parquet(
        *TablePaths(spark, output_dir)["job_states"]
    )
    claims = current_rows(changelog, "job_states")
    return claims.withColumn("state", when(is_stale, "stale").otherwise(col("state")))
