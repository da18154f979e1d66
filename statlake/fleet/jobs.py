"""Manage the fleet's job queue (one row per endpoint run) and parse worker logs.

Each worker writes two logs. `worker.log` records the jobs it claims from the queue and their
outcomes; `runner.log` records the start and end of each endpoint in its assigned list. Log lines
may arrive duplicated, out of order or truncated.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    format_string,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substring,
    transform,
    translate,
    when,
)

from statlake.calls.failures import SHOWN_ERROR_LENGTH, STORED_ERROR_LENGTH
from statlake.functions.catalog import (
    AS_OF,
    CURRENT_SEASON,
    FIRST_SEASON,
    season_shards,
)
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.operators.ordering import number_all_rows, with_min_following
from statlake.operators.updates import rewrite_files
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import (
    ENDPOINTS_SCHEMA,
    JOB_QUEUE_SCHEMA,
    WORKER_LOGS_SCHEMA,
)
from statlake.sources.stored_files import file_path

# Per-job timeout enforced by the workers.
JOB_LIMIT_HOURS = 24

STATUS_ICONS = {"pending": " ", "running": ">", "completed": "+", "failed": "X"}

# Log line formats.
RUNNER_LINE_PATTERN = (
    r"\A\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] \[-?\d+/-?\d+\] "
    r"(?=(?:Starting|Completed) \S+\z|FAILED \S+ \(exit code -?\d+\)\z)"
    r"(\w+) (\S+)(?: \(exit code (-?\d+)\))?"
)
WORKER_PREFIX_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - [A-Z]+ - "
CLAIM_LINE_PATTERN = rf"{WORKER_PREFIX_PATTERN}Claimed job #(-?\d+): (.+)\z"
OUTCOME_LINE_PATTERN = rf"{WORKER_PREFIX_PATTERN}Job #(-?\d+) \((.+?)\) (.*)\z"
SUCCESS_MESSAGE = "completed successfully."


def get_job_argument(option: str) -> Column:
    """The value that follows an option such as `--since-season` in `extra_args`, or null."""
    return nullif(regexp_extract("extra_args", rf"{option}\s+(\S+)", 1), lit(""))


def job_events(worker_logs: DataFrame) -> DataFrame:
    """Parse job claim and outcome events from worker.log, dropping malformed lines.

    Returns worker_ip, line_no, logged_at, job_id, is_claim, endpoint_name (claims only) and
    `outcome` (the trailing message, outcomes only). Lines are not deduplicated.
    """
    line = col("log_line")
    is_claim = line.rlike(CLAIM_LINE_PATTERN)
    timestamp = translate(regexp_extract(line, WORKER_PREFIX_PATTERN, 1), ",", ".")
    return (
        worker_logs.filter(col("log_name") == "worker.log")
        .filter(is_claim | line.rlike(OUTCOME_LINE_PATTERN))
        .select(
            "worker_ip",
            "line_no",
            timestamp.try_cast("timestamp_ntz").alias("logged_at"),
            regexp_extract(line, r"#(-?\d+)", 1).try_cast("bigint").alias("job_id"),
            is_claim.alias("is_claim"),
            when(is_claim, regexp_extract(line, CLAIM_LINE_PATTERN, 3)).alias(
                "endpoint_name"
            ),
            when(~is_claim, regexp_extract(line, OUTCOME_LINE_PATTERN, 4)).alias(
                "outcome"
            ),
        )
        .dropna(subset=["logged_at", "job_id"])
    )


def enqueue_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoints: Sequence[str] = (),
    extra_args: str = "",
    shard_count: int | None = None,
    since_season: int = FIRST_SEASON,
    until_season: int = CURRENT_SEASON,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Enqueue one job per endpoint and season shard, skipping any already pending or running.

    `endpoints` defaults to the latest versions of the high-priority endpoints. `shard_count`
    overrides the catalog value. Returns each candidate with its `active_jobs` count and the
    `action` taken.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    queue = spark.read.schema(JOB_QUEUE_SCHEMA).parquet(*paths["job_queue"])

    if endpoints:
        selected = catalog.filter(col("endpoint_name").isin(list(endpoints)))
        if unknown := set(endpoints) - {
            row.endpoint_name for row in selected.collect()
        }:
            raise ValueError(
                f"Not in the endpoint catalog: {', '.join(sorted(unknown))}"
            )
    else:
        selected = catalog.filter((col("priority") == "high") & col("latest_version"))

    def format_shard_args(shard: Column) -> Column:
        season_args = format_string(
            "--since-season %s --until-season %s",
            shard["since_season"],
            shard["until_season"],
        )
        return concat_ws(" ", lit(extra_args or None), season_args)

    n_shards = col("shard_count") if shard_count is None else lit(shard_count)
    job_args = when(
        n_shards > 1,
        transform(
            season_shards(n_shards, since_season, until_season), format_shard_args
        ),
    ).otherwise(lit([extra_args]))

    job_keys = ["endpoint_name", "extra_args"]
    active_counts = (
        queue.filter(col("status").isin("pending", "running"))
        .groupBy(*job_keys)
        .agg(count("*").alias("active_jobs"))
    )
    candidates = (
        selected.select(
            "catalog_pos", "endpoint_name", explode(job_args).alias("extra_args")
        )
        .join(active_counts, job_keys, "left")
        .fillna({"active_jobs": 0})
        .withColumn(
            "action", when(col("active_jobs") == 0, "added").otherwise("skipped")
        )
    )

    next_id = (queue.agg(F.max("id")).first()[0] or 0) + 1
    numbered = number_all_rows(
        candidates, ["action", "catalog_pos", *job_keys], "id", next_id
    )
    inserts = numbered.filter(col("action") == "added").select(
        "id",
        *job_keys,
        lit("pending").alias("status"),
        lit(as_of.isoformat()).cast("timestamp_ntz").alias("created_at"),
    )
    new_jobs = queue.limit(0).unionByName(inserts, allowMissingColumns=True)
    new_jobs.write.parquet(paths.new_load("job_queue", "append"))
    return numbered.select(*job_keys, "active_jobs", "action")


def reset_stale_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_hours: float = JOB_LIMIT_HOURS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reset timed-out running jobs to pending to recover from dead workers.

    Only files containing stale jobs are rewritten, which avoids rewriting the queue's history.
    Returns the updated queue.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    queue = spark.read.schema(JOB_QUEUE_SCHEMA).parquet(*paths["job_queue"])

    cutoff = lit((as_of - timedelta(hours=timeout_hours)).isoformat()).cast(
        "timestamp_ntz"
    )
    is_timed_out = (col("status") == "running") & (col("started_at") < cutoff)
    is_stale = is_timed_out.eqNullSafe(True)
    updates = {
        "status": when(is_stale, "pending").otherwise(col("status")),
        "worker_ip": when(~is_stale, col("worker_ip")),
        "started_at": when(~is_stale, col("started_at")),
    }
    affected_files = queue.filter(is_timed_out).select(file_path())
    rewrite_files(
        paths, "job_queue", affected_files, lambda jobs: jobs.withColumns(updates)
    )

    audit_cols = {
        "was_reset": is_stale,
        "previous_worker": when(is_stale, col("worker_ip")),
    }
    return queue.withColumns(updates | audit_cols).select(
        "id", "endpoint_name", *updates, *audit_cols
    )


def apply_job_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each running job with the latest outcome logged by its assigned worker.

    Only files containing updated jobs are rewritten, which avoids rewriting the queue's history.
    Returns the updated queue.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    queue = spark.read.schema(JOB_QUEUE_SCHEMA).parquet(*paths["job_queue"])
    worker_logs = spark.read.schema(WORKER_LOGS_SCHEMA).parquet(*paths["worker_logs"])

    outcome = col("outcome")
    has_exit_code = outcome.rlike(r"\Afailed with exit code -?\d+\z")
    error_text = outcome.substr(len("error: ") + 1, STORED_ERROR_LENGTH)
    error_message = (
        when(outcome == "timed out", f"Timed out after {JOB_LIMIT_HOURS} hours")
        .when(has_exit_code, regexp_replace(outcome, "failed with exit", "Exit"))
        .when(outcome.startswith("error: "), error_text)
    )
    final_state = struct(
        when(outcome == SUCCESS_MESSAGE, "completed")
        .otherwise("failed")
        .alias("status"),
        col("logged_at").alias("completed_at"),
        error_message.alias("error_message"),
    )
    latest_outcomes = (
        job_events(worker_logs)
        .filter((outcome == SUCCESS_MESSAGE) | error_message.isNotNull())
        .groupBy(col("job_id").alias("id"), "worker_ip")
        .agg(max_by(final_state, "line_no").alias("ending"))
    )

    updates = {
        name: when(col("changed"), col(f"ending.{name}")).otherwise(col(name))
        for name in ("status", "completed_at", "error_message")
    }
    join_keys = ["id", "worker_ip"]
    is_running = col("status") == "running"
    finished_jobs = (
        queue.filter(is_running)
        .select(*join_keys, file_path())
        .join(latest_outcomes, join_keys)
        .checkpoint()
    )

    def apply_outcomes(jobs: DataFrame) -> DataFrame:
        return (
            jobs.join(finished_jobs.drop("file_path").distinct(), join_keys, "left")
            .withColumn("changed", is_running & col("ending").isNotNull())
            .withColumns(updates)
        )

    rewrite_files(paths, "job_queue", finished_jobs, apply_outcomes)
    return apply_outcomes(queue).select("id", *updates, "changed")


def queue_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's season range, duration and truncated error, with job counts by status."""
    paths = TablePaths(spark, data_dir)
    queue = spark.read.schema(JOB_QUEUE_SCHEMA).parquet(*paths["job_queue"])

    status_counts = queue.groupBy("status").agg(count("*").alias("jobs_in_status"))
    if status_counts.count() <= MAX_BROADCAST_ROWS:
        jobs_with_counts = queue.join(broadcast(status_counts), "status")
    else:
        jobs_with_counts = join_around_hot_keys(
            queue, status_counts, ["status"], "inner"
        )

    icons = map_from_arrays(lit(list(STATUS_ICONS)), lit(list(STATUS_ICONS.values())))
    since = get_job_argument("--since-season")
    until = get_job_argument("--until-season")
    duration_seconds = (col("completed_at") - col("started_at")).cast("decimal(20,6)")
    # Avoid `date_format`, which would convert a timestamp_ntz through the session time zone.
    short_start_time = col("started_at").cast("string").substr(6, 11)
    error_text = substring("error_message", 1, SHOWN_ERROR_LENGTH)
    return jobs_with_counts.select(
        "id",
        "endpoint_name",
        "status",
        "worker_ip",
        "jobs_in_status",
        coalesce(icons[col("status")], lit("?")).alias("icon"),
        coalesce(since, when(until.isNotNull(), "...")).alias("since_season"),
        coalesce(until, when(since.isNotNull(), "...")).alias("until_season"),
        F.round(duration_seconds / 3600, 1).cast("double").alias("duration_hours"),
        when(col("completed_at").isNull(), short_start_time).alias("running_since"),
        nullif(error_text, lit("")).alias("error_text"),
    )


def fleet_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worker's run counts, current endpoint and state, plus a fleet-wide total.

    The total row has a null `worker_ip`. Runner log lines are matched by substring so that
    truncated lines are still counted.
    """
    paths = TablePaths(spark, data_dir)
    worker_logs = spark.read.schema(WORKER_LOGS_SCHEMA).parquet(*paths["worker_logs"])

    # Lines from other logs deduplicate to one null row per worker, keeping it in the report.
    is_runner = col("log_name") == "runner.log"
    line = when(is_runner, col("log_line"))
    started_endpoint = regexp_extract(line, r"Starting (\S*)", 1)
    parsed_lines = worker_logs.select(
        "worker_ip",
        when(is_runner, col("line_no")).alias("line_no"),
        when(line.contains("Starting "), started_endpoint).alias("starting"),
        line.contains("Completed ").alias("completed"),
        line.contains("FAILED ").alias("failed"),
        regexp_substr(line, lit(r"(?<=\d/)\d+")).alias("out_of"),
    ).distinct()

    first_total = min_by("out_of", when(isnotnull("out_of"), col("line_no")))
    latest_endpoint = max_by("starting", when(isnotnull("starting"), col("line_no")))
    worker_stats = parsed_lines.groupBy("worker_ip").agg(
        count("starting").alias("started"),
        count_if("completed").alias("completed"),
        count_if("failed").alias("failed"),
        first_total.try_cast("bigint").alias("assigned"),
        latest_endpoint.alias("current_endpoint"),
    )

    metrics = ["started", "completed", "failed", "assigned"]
    totals = worker_stats.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics)
    )
    state = (
        when(col("started") == 0, "IDLE")
        .when(col("started") > col("completed") + col("failed"), "RUNNING")
        .otherwise("DONE")
    )
    return worker_stats.withColumn("state", state).unionByName(
        totals, allowMissingColumns=True
    )


def endpoint_run_durations(
    spark: SparkSession, data_dir: str, *, lines_per_slice: int = 4096
) -> DataFrame:
    """Return the outcome, exit code and duration of each endpoint run in the runner logs.

    A run ends at the worker's next event if that is a completion or failure of the same endpoint.
    Logs are partitioned into slices so that no single task has to sort an entire log.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    worker_logs = spark.read.schema(WORKER_LOGS_SCHEMA).parquet(*paths["worker_logs"])

    timestamp, event_type, endpoint, exit_code = (
        regexp_extract("log_line", RUNNER_LINE_PATTERN, n) for n in range(1, 5)
    )
    events = (
        worker_logs.filter(col("log_name") == "runner.log")
        .filter(col("log_line").rlike(RUNNER_LINE_PATTERN))
        .select(
            "worker_ip",
            "line_no",
            floor(col("line_no") / lines_per_slice).alias("slice"),
            timestamp.try_cast("timestamp_ntz").alias("logged_at"),
            event_type.alias("verb"),
            endpoint.alias("endpoint_name"),
            when(exit_code == "", 0)
            .otherwise(exit_code.try_cast("int"))
            .alias("exit_code"),
        )
        .filter(col("logged_at").isNotNull())
        .distinct()
        .checkpoint()
    )

    event = struct("line_no", "verb", "endpoint_name", "logged_at", "exit_code")
    is_same_endpoint = col("next.endpoint_name") == col("endpoint_name")
    is_end_event = is_same_endpoint & (col("next.verb") != "Starting")
    return (
        with_min_following(events, ["worker_ip"], ["line_no"], event, "next")
        .filter(col("verb") == "Starting")
        .withColumn("end", when(is_end_event, col("next")))
        .select(
            "worker_ip",
            "line_no",
            "endpoint_name",
            col("logged_at").alias("started_at"),
            col("end.logged_at").alias("ended_at"),
            coalesce(lower("end.verb"), lit("unfinished")).alias("outcome"),
            "end.exit_code",
            (col("end.logged_at") - col("logged_at"))
            .cast("bigint")
            .alias("duration_seconds"),
        )
    )
