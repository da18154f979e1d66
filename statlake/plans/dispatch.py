"""Prepare planned requests for the collectors: resolve parameters and assign requests to jobs."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from statlake.functions.catalog import AS_OF, REQUEST_KEYS, season_of, start_year
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.operators.ordering import number_rows
from statlake.operators.sizing import small_tasks, spread
from statlake.plans.backlog import (
    BUNDLE_KEYS,
    ENDPOINT_TABLE_KEY,
    GAME_KEY,
    limit_test_requests,
    get_pending_requests,
)
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import (
    ENDPOINTS_SCHEMA,
    JOB_QUEUE_SCHEMA,
    LEAGUES_SCHEMA,
    MASTER_GAMES_SCHEMA,
)

log = logging.getLogger(__name__)

# Command-line options of a queued job that take the next token as their value.
VALUE_OPTIONS = {
    "--league": "league",
    "--since-season": "since",
    "--until-season": "until",
    "--max-items": "max_items",
}
DEFAULT_MAX_ITEMS = 10

COHORT_KEYS = [*ENDPOINT_TABLE_KEY, "cohort"]


def complete_planned_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    league: str | None = None,
    endpoints: Sequence[str] = (),
    test_mode: bool = False,
    max_items: int = DEFAULT_MAX_ITEMS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Replace `planned_requests` with all pending requests and their resolved API parameters.

    `request` lists 'name=value' pairs using the endpoint's parameter names. The league ID is added
    if the endpoint accepts one, and a missing season defaults to the league's season at `as_of`.
    `unfilled` lists the parameters that could not be resolved.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    pending = get_pending_requests(spark, paths, league, endpoints)
    if test_mode:
        pending = limit_test_requests(pending, max_items)

    def build_param_struct(name: Column) -> Column:
        return struct(
            name.alias("name"), regexp_replace(name, r"_nullable\z", "").alias("key")
        )

    params_with_defaults = F.filter(
        "param_sources.param_name",
        lambda name: name.rlike(r"\A(league_id|season)(_nullable)?\z"),
    )
    param_arrays = [
        coalesce(param_names, array())
        for param_names in (col("required_params"), params_with_defaults)
    ]
    param_names = sort_array(array_compact(array_union(*param_arrays)))
    signatures = catalog.select(
        "endpoint_name", transform(param_names, build_param_struct).alias("params")
    )

    current_season = season_of(lit(as_of.date()), col("season_format")).alias(
        "season_now"
    )
    defaults = leagues.select("league_name", "league_id", current_season)
    values = {key: col(key).cast("string") for key in ["league_id", *REQUEST_KEYS]}
    values["season"] = coalesce("season", "season_now")

    def resolve_param(param: Column) -> Column:
        return coalesce(
            *(when(param["key"] == key, value) for key, value in values.items())
        )

    param_pairs = transform(
        "params", lambda p: concat(p["name"], lit("="), resolve_param(p))
    )
    requests = (
        pending.join(broadcast(signatures), "endpoint_name")
        .join(broadcast(defaults), "league_name")
        .select(
            *pending.columns,
            array_compact(param_pairs).alias("request"),
            F.filter("params", lambda param: resolve_param(param).isNull())[
                "name"
            ].alias("unfilled"),
        )
    )
    output_path = paths.new_load("planned_requests", "snapshot")
    requests.write.parquet(output_path)
    return spark.read.schema(requests.schema).parquet(output_path)


def _parse_job_options(extra_args: Column) -> Column:
    """Parse a job's arguments into a struct of its `test_mode` flag and option values.

    The `waiting` field holds a trailing option that is missing its value, if any.
    """

    def parse_token(options: Column, token: Column) -> Column:
        pending_option = options["waiting"]
        is_test_flag = pending_option.isNull() & (token == "--test-mode")
        return struct(
            when(pending_option.isNull() & token.isin(*VALUE_OPTIONS), token).alias(
                "waiting"
            ),
            (options["test_mode"] | is_test_flag).alias("test_mode"),
            *(
                when(pending_option == option, token)
                .otherwise(options[name])
                .alias(name)
                for option, name in VALUE_OPTIONS.items()
            ),
        )

    null_string = lit(None).cast("string")
    initial_state = struct(
        null_string.alias("waiting"),
        lit(False).alias("test_mode"),
        *(null_string.alias(name) for name in VALUE_OPTIONS.values()),
    )
    tokens = regexp_extract_all(coalesce(extra_args, lit("")), lit(r"(?U)\S+"), 0)
    return aggregate(tokens, initial_state, parse_token)


def _aggregate_jobs(rows: DataFrame, keys: list[str]) -> DataFrame:
    aggregations = F.min("job_id").alias("job_id"), F.sum("covering_jobs").alias(
        "covering_jobs"
    )
    return rows.groupBy(*keys).agg(*aggregations)


def _match_requests_to_jobs(
    bundles: DataFrame, unlimited_jobs: DataFrame, test_jobs: DataFrame
) -> DataFrame:
    """Return each request covered by unlimited or test jobs, with its lowest job ID and job count."""
    key_columns = [*ENDPOINT_TABLE_KEY, *REQUEST_KEYS]
    output_columns = [*key_columns, "job_id", "covering_jobs"]

    def explode_bundles(rows: DataFrame) -> DataFrame:
        return rows.withColumn("season", explode("seasons")).select(*output_columns)

    if not (max_limit := test_jobs.agg(F.max("selection.limit")).first()[0]):
        return explode_bundles(
            join_around_hot_keys(bundles, unlimited_jobs, COHORT_KEYS, "inner")
        )

    # A test job's first N requests are always within the first N bundles of each of its cohorts.
    bundles = number_rows(bundles, COHORT_KEYS, BUNDLE_KEYS, "place")
    is_candidate = col("place") <= max_limit
    limit = col("selection.limit")
    candidates = (
        bundles.filter(is_candidate)
        .select("*", posexplode(sort_array("seasons")).alias("season_pos", "season"))
        .select(
            *key_columns,
            "cohort",
            (col("place") + col("season_pos")).alias("best_place"),
        )
        .checkpoint()
    )
    job_candidates = candidates.join(test_jobs, COHORT_KEYS).filter(
        col("best_place") <= limit
    )
    ranked = number_rows(job_candidates, ["job_id"], list(REQUEST_KEYS), "place")
    test_requests = ranked.filter(col("place") <= limit).select(*output_columns)

    # Only candidate requests can match both unlimited and test jobs, so only they are aggregated.
    matched = join_around_hot_keys(bundles, unlimited_jobs, COHORT_KEYS, "inner")
    combined = spread(
        explode_bundles(matched.filter(is_candidate)).unionByName(test_requests),
        key_columns,
        candidates.count(),
    )
    return explode_bundles(matched.filter(~is_candidate)).unionByName(
        _aggregate_jobs(combined, key_columns)
    )


def expand_queued_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    default_league: str = "Apex",
) -> DataFrame:
    """Replace `queued_work` with one row per pending request covered by a pending job.

    A job covers the requests for its endpoint and `--league`. `--since-season` and `--until-season`
    filter its games, and `--test-mode` limits it to the first `--max-items` requests. Each request
    is assigned to the lowest matching `job_id`, and `covering_jobs` counts the matching jobs. Jobs
    that are invalid or match no requests are written to `idle_jobs` with the reason.

    Thousands of jobs may cover the same million requests, so the two are never joined directly.
    Jobs with identical options are grouped into a *selection*, requests with the same table and
    seasons are grouped into a *cohort*, and these much smaller sets are joined instead. Bundles
    are only exploded at write time, except for those that may fall within a test job's limit.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    job_queue = spark.read.schema(JOB_QUEUE_SCHEMA).parquet(*paths["job_queue"])
    leagues = spark.read.schema(LEAGUES_SCHEMA).parquet(*paths["leagues"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    league_names = [row.league_name for row in leagues.collect()]
    since = col("since")
    until = col("until")
    max_items = col("max_items")
    rejection_reason = (
        when(isnotnull("waiting"), concat("waiting", lit(" has no value")))
        .when(
            ~col("league").isin(league_names) & isnotnull("league"),
            "--league is unknown",
        )
        .when(
            since.isNotNull() & start_year(since).isNull(),
            "--since-season is no season",
        )
        .when(
            until.isNotNull() & start_year(until).isNull(),
            "--until-season is no season",
        )
        .when(~max_items.rlike(r"\A[0-9]+\z"), "--max-items is no number")
    )
    # The limit is null (unlimited) if the value overflows bigint or the job is not in test mode.
    limit = when(max_items.rlike("[1-9]"), max_items.try_cast("bigint")).otherwise(
        DEFAULT_MAX_ITEMS
    )
    selection = struct(
        coalesce(start_year(since), lit(-1)).alias("since"),
        coalesce(start_year(until), lit(10_000)).alias("until"),
        coalesce(since, until).isNotNull().alias("has_bounds"),
        when(col("test_mode"), limit).alias("limit"),
    )
    jobs = (
        job_queue.filter(col("status") == "pending")
        .select(
            "id", "endpoint_name", inline(array(_parse_job_options(col("extra_args"))))
        )
        .select(
            "id",
            coalesce("league", lit(default_league)).alias("league_name"),
            "endpoint_name",
            selection.alias("selection"),
            rejection_reason.alias("reason"),
        )
        .checkpoint()
    )
    selection_keys = [*ENDPOINT_TABLE_KEY, "selection"]
    selections = (
        jobs.filter(isnull("reason"))
        .groupBy(*selection_keys)
        .agg(F.min("id").alias("job_id"), count("*").alias("covering_jobs"))
        .checkpoint()
    )

    # The master table may list a game in several seasons or none. Non-game requests have null `years`.
    years = sort_array(collect_set(start_year(col("season")))).alias("years")
    game_years = master_games.groupBy(*GAME_KEY).agg(years)
    with small_tasks(spark):
        pending = get_pending_requests(spark, paths, bundled=True).checkpoint()
        requests = (
            pending.filter(isnotnull("game_id"))
            .join(game_years, GAME_KEY)
            .unionByName(pending.filter(isnull("game_id")), allowMissingColumns=True)
            .select(*pending.columns, struct("years").alias("cohort"))
            .checkpoint()
        )

    bounds = col("selection.since"), col("selection.until")
    in_bounds = exists("cohort.years", lambda year: year.between(*bounds))
    can_broadcast = selections.count() <= MAX_BROADCAST_ROWS
    matches = (
        requests.select(*COHORT_KEYS)
        .distinct()
        .join(
            broadcast(selections) if can_broadcast else selections, ENDPOINT_TABLE_KEY
        )
        .filter(isnull("cohort.years") | ~col("selection.has_bounds") | in_bounds)
        .checkpoint()
    )
    unlimited_jobs = _aggregate_jobs(
        matches.filter(isnull("selection.limit")), COHORT_KEYS
    )
    test_jobs = matches.filter(isnotnull("selection.limit"))
    with small_tasks(spark):
        queued_work = _match_requests_to_jobs(requests, unlimited_jobs, test_jobs)
        output_path = paths.new_load("queued_work", "snapshot")
        queued_work.write.parquet(output_path)

    matched_selections = matches.select(
        *selection_keys, lit(True).alias("has_work")
    ).distinct()
    idle_jobs = (
        join_around_hot_keys(jobs, matched_selections, selection_keys, "left")
        .filter(isnotnull("reason") | isnull("has_work"))
        .select(
            "id",
            "endpoint_name",
            coalesce("reason", lit("no open request")).alias("reason"),
        )
    )
    idle_jobs_path = paths.new_load("idle_jobs", "snapshot")
    idle_jobs.write.parquet(idle_jobs_path)
    reason_counts = (
        spark.read.schema(idle_jobs.schema)
        .parquet(idle_jobs_path)
        .groupBy("reason")
        .count()
    )
    for row in reason_counts.collect():
        log.warning(
            "%d pending jobs get no work: %s; see idle_jobs", row["count"], row.reason
        )
    return spark.read.schema(queued_work.schema).parquet(output_path)
