"""Models for the collector: request failure risk, job duration and response anomaly detection.

Each job trains on data before `cutoff`, saves its model to the new directory `model_dir`, and
returns predictions for data from `cutoff` onward. With `reuse`, it skips training and scores with
the model already saved there.
"""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    posexplode_outer,
    size,
    stddev_pop,
    struct,
    transform,
    translate,
    when,
)

from statlake.fleet.jobs import get_job_argument
from statlake.functions.catalog import CURRENT_SEASON, FIRST_SEASON, start_year
from statlake.functions.names import plain_name
from statlake.functions.replies import (
    infer_column_kinds,
    parameter,
    parse_body,
    parse_params,
    total_rows,
    type_for_kinds,
)
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA, JOB_QUEUE_SCHEMA

EXAMPLES_PER_TASK = 250_000

# A response feature is anomalous if it occurs in less than this fraction of responses, or if its
# value is this many standard deviations from the mean on a log scale.
RARE_SHARE = 0.02
ANOMALY_Z_THRESHOLD = 5.0
# Added to every standard deviation, so a historically constant value may still vary by about 10%.
MIN_STDDEV = 0.1

RESPONSE_BASELINES_SCHEMA = (
    "endpoint_name string, trait string, replies bigint, mean double, deviation double"
)


def build_weighted_examples(
    examples: DataFrame, prior_labels: list[float]
) -> DataFrame:
    """Deduplicate training examples, storing each one's count in `weight`.

    A weak prior of label-only rows keeps the fit well defined when there are no examples or all
    share the same `label`. Rows are partitioned and sorted by value, so training is reproducible
    regardless of the input file layout.
    """
    spark = examples.sparkSession
    ensure_checkpoint_dir(spark)
    prior = spark.range(0, 1, 1, 1).select(
        explode(lit(prior_labels)).alias("label"), lit(0.01).alias("weight")
    )
    weighted = (
        examples.groupBy(*examples.columns)
        .agg(count("*").cast("double").alias("weight"))
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0.0)
        .checkpoint()
    )
    n_tasks = math.ceil(weighted.count() / EXAMPLES_PER_TASK)
    return weighted.repartition(n_tasks, *weighted.columns).sortWithinPartitions(
        *weighted.columns
    )


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2026, 2, 22),
    model_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Predict first-attempt failure probability, so the collector can prioritize low-risk requests.

    Most failures are systematic: an endpoint has no data for early seasons, an id is malformed,
    a worker is being throttled or the service is busy at that hour. The features capture these
    causes, and all are known before the request is sent. Feature hashing fixes the model size.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    # A game id has its season's last two digits after the league code and a type digit. An
    # endpoint covers a range of seasons, so neighbouring seasons have similar failure rates.
    year_digits = coalesce(
        parameter("season").substr(3, 2), parameter("game_id").substr(4, 2)
    )
    year = year_digits.try_cast("int")
    features = {
        "endpoint_name": col("endpoint_name"),
        "league_endpoint": concat_ws(" ", "league_name", "endpoint_name"),
        "endpoint_season": concat_ws(" ", "endpoint_name", year),
        "endpoint_five_years": concat_ws(" ", "endpoint_name", floor(year / 5)),
        "endpoint_decade": concat_ws(" ", "endpoint_name", floor(year / 10)),
        "shape": coalesce(translate("params", "0123456789 ", "9999999999"), lit("")),
        "worker_ip": col("worker_ip"),
        "hour": hour("fetched_at").cast("string"),
    }
    call_cols = [
        "response_id",
        "endpoint_name",
        "league_name",
        "params",
        "worker_ip",
        "fetched_at",
    ]
    first_attempts = (
        responses.filter(col("attempt") == 1)
        .select(*call_cols, col("error_message").isNotNull().alias("failed"))
        .distinct()
        .withColumn("parameters", parse_params(col("params")))
        .withColumns(features)
    )
    is_training = col("fetched_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")

    if reuse:
        model = PipelineModel.load(model_dir)
    else:
        label = col("failed").cast("double").alias("label")
        examples = first_attempts.filter(is_training).select(*features, label)
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 15
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=3e-4,
            standardization=False,
            maxIter=15,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, estimator]).fit(
            build_weighted_examples(examples, [0.0, 1.0])
        )
        model.save(model_dir or new_scratch_path(spark))

    risk = vector_to_array(col("probability"))[1]
    predictions = model.transform(first_attempts.filter(~is_training))
    return predictions.select(
        "response_id", "endpoint_name", "failed", risk.alias("risk")
    )


def job_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2026, 2, 1),
    model_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Predict each queued job's duration in hours, for shard planning and backlog forecasting.

    Duration is roughly the product of endpoint latency, league size and the number of seasons,
    so the model is a linear regression on log duration. A test run stops after a few items, so
    its duration is modelled by item count alone.
    """
    paths = TablePaths(spark, data_dir)
    queue = spark.read.schema(JOB_QUEUE_SCHEMA).parquet(*paths["job_queue"])

    seconds = (
        (col("completed_at") - col("started_at")).cast("decimal(20,6)").cast("double")
    )
    actual_hours = when((col("status") == "completed") & (seconds > 0), seconds / 3600)

    is_test = col("extra_args").contains("--test-mode").eqNullSafe(True)
    since = start_year(get_job_argument("--since-season"))
    until = start_year(get_job_argument("--until-season"))
    n_seasons = (
        coalesce(until, lit(CURRENT_SEASON)) - coalesce(since, lit(FIRST_SEASON)) + 1
    )
    missing_bounds = concat_ws(
        " ", isnull("extra_args"), since.isNull(), until.isNull()
    )
    features = {
        "endpoint": when(~is_test, lower("endpoint_name")),
        "league": when(~is_test, get_job_argument("--league")),
        "bounds": when(~is_test, missing_bounds),
        "log_seasons": when(~is_test, log(greatest(n_seasons, lit(1)))),
        "is_test": is_test,
        "log_items": log(
            greatest(get_job_argument("--max-items").try_cast("int"), lit(1))
        ),
    }
    jobs = queue.withColumns({"actual_hours": actual_hours, **features})
    cutoff_time = lit(cutoff.isoformat()).cast("timestamp_ntz")

    if reuse:
        model = PipelineModel.load(model_dir)
    else:
        examples = (
            jobs.filter(
                (col("created_at") < cutoff_time) & (col("completed_at") < cutoff_time)
            )
            .filter(col("actual_hours").isNotNull())
            .select(*features, log("actual_hours").alias("label"))
        )
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 10
        )
        # A small L1 penalty selects the solver that can handle all-zero features.
        estimator = LinearRegression(
            weightCol="weight",
            regParam=1e-4,
            elasticNetParam=0.01,
            standardization=False,
            solver="normal",
        )
        model = Pipeline(stages=[hasher, estimator]).fit(
            build_weighted_examples(examples, [-1.0, 1.0])
        )
        model.save(model_dir or new_scratch_path(spark))

    return model.transform(jobs.filter(col("created_at") >= cutoff_time)).select(
        "id",
        "endpoint_name",
        "actual_hours",
        exp("prediction").alias("predicted_hours"),
    )


def _extract_response_features(responses: DataFrame) -> DataFrame:
    """Return the mean `value` per response and feature (`trait`), skipping null bodies.

    Binary features mark conditions such as an unparseable body, ragged rows, or a column of a
    given type. Numeric features are the row count and the minimum and maximum of each numeric
    column. Their values are long-tailed, so they are log-scaled with asinh.
    """

    def make_feature(name: Column, value: Column | None = None) -> Column:
        return struct(name.alias("trait"), asinh(lit(value)).alias("value"))

    def is_ragged(dataset: Column) -> Column:
        return exists(
            dataset["rows"], lambda row: size(row) != size(dataset["headers"])
        )

    def extract_columns(dataset: Column) -> Column:
        return transform(
            dataset["headers"],
            lambda header, index: struct(
                plain_name(header).alias("name"),
                infer_column_kinds(dataset["rows"], index).alias("kinds"),
                transform(dataset["rows"], lambda row: get(row, index)).alias("cells"),
            ),
        )

    dataset_count = concat(array_size("datasets"), lit(" datasets"))
    shape_features = array(
        make_feature(lit("reply")),
        make_feature(coalesce(dataset_count, lit("unreadable body"))),
        make_feature(
            when(isnotnull("datasets"), "row count"), total_rows(col("datasets"))
        ),
        make_feature(when(exists("datasets", is_ragged), "ragged rows")),
    )

    name = col("column.name")
    data_type = type_for_kinds(col("column.kinds"))
    is_metric = data_type.isin("bigint", "double") & ~name.endswith("id")
    values = when(is_metric, col("column.cells").cast("array<double>"))
    column_features = array(
        make_feature(concat(coalesce(data_type, lit("empty")), lit(" column "), name)),
        make_feature(when(is_metric, concat(lit("least "), name)), array_min(values)),
        make_feature(
            when(is_metric, concat(lit("greatest "), name)), array_max(values)
        ),
    )

    # Explode each response to one row per column, emitting shape features only on the first row.
    # The final aggregation deduplicates repeated deliveries, so response bodies are never shuffled.
    columns = flatten(transform("datasets", extract_columns))
    first_row_shape = when(col("column_no") > 0, array()).otherwise(col("shape"))
    return (
        responses.filter(col("body").isNotNull())
        .withColumn("datasets", parse_body(col("body"), marked=True))
        .withColumn("shape", shape_features)
        .select("*", posexplode_outer(columns).alias("column_no", "column"))
        .select(
            "response_id",
            "endpoint_name",
            inline(concat(first_row_shape, column_features)),
        )
        .filter(col("trait").isNotNull())
        .groupBy("response_id", "endpoint_name", "trait")
        .agg(avg("value").alias("value"))
    )


def unusual_response_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2026, 2, 22),
    model_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Return an anomaly score and `reason` for each new response, using its endpoint's baseline.

    The model is a table of each feature's frequency and value distribution. A response's score
    comes from its most anomalous feature or its most common missing feature, normalized so that
    1 is the anomaly threshold. Scores are smoothed for endpoints with few responses, so a new
    endpoint does not trigger alerts.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    is_training = col("fetched_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")

    if not reuse:
        model_dir = model_dir or new_scratch_path(spark)
        (
            _extract_response_features(responses.filter(is_training))
            .groupBy("endpoint_name", "trait")
            .agg(
                count("*").alias("replies"),
                avg("value").alias("mean"),
                stddev_pop("value").alias("deviation"),
            )
            .write.parquet(model_dir)
        )

    baselines = spark.read.schema(RESPONSE_BASELINES_SCHEMA).parquet(model_dir)
    endpoint_totals = baselines.filter(col("trait") == "reply").select(
        "endpoint_name", col("replies").alias("all_replies")
    )
    # The collected list is bounded: at most twice as many features as an average response has.
    is_common = isnull("mean") & (2 * col("replies") > col("all_replies"))
    common_features = collect_list(when(is_common, struct("replies", "trait")))
    profiles = (
        baselines.join(endpoint_totals, "endpoint_name")
        .groupBy("endpoint_name", "all_replies")
        .agg(common_features.alias("usual"))
    )

    features = _extract_response_features(responses.filter(~is_training))
    can_broadcast = baselines.count() <= MAX_BROADCAST_ROWS
    if can_broadcast:
        features = features.join(
            broadcast(baselines), ["endpoint_name", "trait"], "left"
        )
    else:
        ensure_checkpoint_dir(spark)
        features = join_around_hot_keys(
            features.checkpoint(), baselines, ["endpoint_name", "trait"], "left"
        )

    def make_score(score: Column, reason: Column) -> Column:
        return struct(F.round(score, 4).alias("score"), reason.alias("reason"))

    def score_rarity(n_responses: Column) -> Column:
        return log((n_responses + 1) / (col("all_replies") + 1)) / math.log(RARE_SHARE)

    smoothed_stddev = col("deviation") + MIN_STDDEV + 1 / col("replies")
    outlier_score = (
        F.abs(col("value") - col("mean")) / smoothed_stddev / ANOMALY_Z_THRESHOLD
    )
    frequency = struct(coalesce("replies", lit(0)).alias("replies"), "trait")
    missing_features = F.filter(
        "usual", lambda x: ~array_contains("traits", x["trait"])
    )
    n_without_feature = col("all_replies") - col("lacking.replies")
    top_score = greatest(
        "farthest",
        make_score(score_rarity(col("rarest.replies")), col("rarest.trait")),
        make_score(
            score_rarity(n_without_feature), concat(lit("absent "), "lacking.trait")
        ),
    )
    summaries = features.groupBy("response_id", "endpoint_name").agg(
        F.max(make_score(outlier_score, col("trait"))).alias("farthest"),
        F.min(when(isnull("value"), frequency)).alias("rarest"),
        collect_list("trait").alias("traits"),
    )
    if can_broadcast:
        summaries = summaries.join(broadcast(profiles), "endpoint_name", "left")
    else:
        summaries = join_around_hot_keys(
            summaries.checkpoint(), profiles, ["endpoint_name"], "left"
        )
    return (
        summaries.fillna({"all_replies": 0})
        .withColumn("lacking", array_max(missing_features))
        .withColumn("top", top_score)
        .select("response_id", "endpoint_name", "top.*")
        .withColumn("is_unusual", col("score") >= 1)
    )
