"""Schema analysis of ingested datasets: column names, types, keys, dataset names and schema drift.

Many responses share a few layouts. Each report reduces response bodies to compact metadata before
shuffling, then deduplicates redelivered responses on that metadata.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    array_union,
    arrays_overlap,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_contains_key,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from statlake.functions.catalog import required_keys
from statlake.functions.names import (
    canonical_names,
    compact_names,
    nullify_duplicates,
    plain_name,
)
from statlake.functions.replies import (
    cell_kind,
    infer_column_kinds,
    parameter,
    parse_body,
    parse_params,
    type_for_kinds,
)
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA, ENDPOINTS_SCHEMA

DATASET_KEY = ["endpoint_name", "dataset_pos"]

# Split labels that identify a dashboard dataset, in matching order.
CONTENT_HINTS = {
    "Overall": ["Overall"],
    "ByHalf": ["1st Half", "2nd Half"],
    "ByPeriod": ["1st Quarter", "2nd Quarter", "3rd Quarter", "4th Quarter"],
    "ByScoreMargin": ["Behind", "Ahead", "Tied"],
    "ByActualMargin": ["Lost", "Won"],
}
# Dashboard datasets with a fixed row count.
NAMES_BY_ROW_COUNT = {1: "Overall", 2: "ByHalf", 4: "ByPeriod"}

# Header substrings that indicate common basketball statistics.
STAT_KEYWORDS = [
    "pts",
    "points",
    "reb",
    "ast",
    "assists",
    "fg",
    "ft",
    "player",
    "team",
    "min",
]


def _get_header_layouts(responses: DataFrame) -> DataFrame:
    """Return each endpoint's distinct headers with first occurrence, dataset and row counts."""
    return (
        responses.withColumn("datasets", parse_body(col("body")))
        .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
        .select(
            "response_id",
            *DATASET_KEY,
            "dataset.headers",
            size("dataset.rows").alias("size")
        )
        .distinct()
        .groupBy("endpoint_name", "headers")
        .agg(
            F.min(struct("response_id", "dataset_pos")).alias("first"),
            F.count("*").alias("datasets"),
            F.sum("size").alias("row_count"),
        )
    )


def canonical_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of each ingested layout to their stored column names, or null if dropped."""
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    names = canonical_names(col("headers"))
    return (
        _get_header_layouts(responses)
        .select("*", posexplode(names).alias("column_pos", "column_name"))
        .select(
            "first.response_id",
            "first.dataset_pos",
            "column_pos",
            "endpoint_name",
            get("headers", "column_pos").alias("header"),
            "column_name",
            "row_count",
        )
    )


def compact_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers that map to each legacy loader column name, and any name collisions."""
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    names_by_style = map_from_arrays(
        lit(["plain", "reserved"]),
        array(transform("headers", plain_name), compact_names(col("headers"))),
    )
    prior_names = F.slice("names", 1, col("column_pos"))
    prior_count = col("column_pos") - size(
        array_remove(prior_names, col("column_name"))
    )
    # A name's first occurrence in a layout counts as a use, and its second as a collision.
    usage_count = when(col("earlier_uses") == 0, col("datasets")).otherwise(0)
    collision_count = when(col("earlier_uses") == 1, col("datasets")).otherwise(0)
    return (
        _get_header_layouts(responses)
        .select("*", explode(names_by_style).alias("style", "names"))
        .select("*", posexplode("names").alias("column_pos", "column_name"))
        .withColumn("earlier_uses", prior_count)
        .groupBy("style", "endpoint_name", "column_name")
        .agg(
            sort_array(collect_set(get("headers", "column_pos"))).alias("spellings"),
            F.sum(usage_count).alias("datasets"),
            F.sum(collision_count).alias("clashing_datasets"),
        )
    )


def infer_table_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each endpoint table's column types from all of its ingested cells, and save them.

    Types are widened when responses conflict. Quoted cells are always strings, which preserves
    leading zeros in IDs.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    # Deduplicating redelivered responses shuffles only one byte per cell, in one row per dataset.
    def infer_cell_kinds(row: Column) -> Column:
        return transform(row, lambda cell: cell_kind(cell).cast("tinyint"))

    kind = coalesce(get("kinds", "column_pos"), lit(0))
    column_types = (
        responses.withColumn("datasets", parse_body(col("body"), marked=True))
        .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
        .withColumn("rows", transform("dataset.rows", infer_cell_kinds))
        .select("response_id", *DATASET_KEY, "dataset.headers", "rows")
        .distinct()
        .withColumn("names", nullify_duplicates(transform("headers", plain_name)))
        .withColumn("kinds", explode_outer("rows"))
        .filter(isnotnull("kinds"))
        .select("*", posexplode_outer("names").alias("column_pos", "column_name"))
        .filter(isnotnull("column_name"))
        .groupBy(*DATASET_KEY, "column_name")
        .agg(
            coalesce(type_for_kinds(bit_or(kind)), lit("string")).alias("column_type"),
            count_if(kind > 0).alias("filled_cells"),
            count_if(kind == 0).alias("null_cells"),
        )
    )

    output_path = paths.new_load("table_schemas", "snapshot")
    column_types.write.parquet(output_path)
    return spark.read.schema(column_types.schema).parquet(output_path)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, omitted or retyped relative to each table's first dataset."""
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    kinds = transform(
        "dataset.headers", lambda _, i: infer_column_kinds(col("dataset.rows"), i)
    )
    layouts = (
        responses.withColumn("datasets", parse_body(col("body"), marked=True))
        .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
        .filter(size("dataset.rows") > 0)
        .select(
            "fetched_at",
            "response_id",
            *DATASET_KEY,
            "dataset.headers",
            kinds.alias("kinds")
        )
        .distinct()
        .groupBy(*DATASET_KEY, "headers", "kinds")
        .agg(
            F.count("*").alias("datasets"),
            F.min(struct("fetched_at", "response_id")).alias("first"),
        )
    )

    names = nullify_duplicates(transform("headers", plain_name))
    entries = arrays_zip(names.alias("name"), transform("kinds", type_for_kinds))
    types = map_from_entries(F.filter(entries, lambda entry: entry["name"].isNotNull()))
    schemas = layouts.select(
        *DATASET_KEY, "datasets", "first", types.alias("types")
    ).checkpoint()

    baselines = schemas.groupBy(*DATASET_KEY).agg(
        min_by("types", "first").alias("baseline")
    )
    if baselines.count() <= MAX_BROADCAST_ROWS:
        joined = schemas.join(broadcast(baselines), DATASET_KEY)
    else:
        joined = join_around_hot_keys(schemas, baselines, DATASET_KEY, "inner")

    name = col("column_name")
    drift = (
        when(~map_contains_key("baseline", name), "added")
        .when(~map_contains_key("types", name), "omitted")
        .when(
            try_element_at("types", name) != try_element_at("baseline", name), "retyped"
        )
    )
    all_names = array_union(map_keys("types"), map_keys("baseline"))
    return (
        joined.withColumn("column_name", explode(all_names))
        .withColumns(
            {"drift": drift, "baseline_type": try_element_at("baseline", name)}
        )
        .filter(col("drift").isNotNull())
        .groupBy(*DATASET_KEY, "column_name", "drift", "baseline_type")
        .agg(
            F.sum("datasets").alias("datasets"),
            F.min("first.fetched_at").alias("first_seen_at"),
        )
    )


def endpoint_reply_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's datasets, to evaluate a new endpoint before ingesting it.

    `stat_columns` lists the headers that look like basketball statistics in the latest dataset at
    each position. A position that has none, or is always empty, does not need a table.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    latest_headers = max_by("headers", struct("fetched_at", "response_id"))
    stat_regex = "(?i)" + "|".join(STAT_KEYWORDS)
    return (
        responses.withColumn("datasets", parse_body(col("body")))
        .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
        .withColumn("size", size("dataset.rows"))
        .select("fetched_at", "response_id", *DATASET_KEY, "dataset.headers", "size")
        .distinct()
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("datasets"),
            count_if(col("size") == 0).alias("empty_datasets"),
            F.sum("size").alias("row_count"),
            F.min(size("headers")).alias("min_columns"),
            F.max(size("headers")).alias("max_columns"),
            F.filter(latest_headers, lambda header: header.rlike(stat_regex)).alias(
                "stat_columns"
            ),
        )
    )


def with_missing_request_keys(datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `added_keys`, the endpoint's keys missing from the headers, and their `added_values`.

    `datasets` must have `headers` and the request's `parameters`. Keys are listed in reverse order,
    so the last required parameter comes first. Endpoints not in the catalog have no keys.
    """

    def with_aliases(key: Column) -> Column:
        stems = when(key == "season", lit(["season", "seasonid"])).otherwise(
            array(plain_name(key))
        )
        nullable_aliases = transform(stems, lambda stem: concat(stem, lit("nullable")))
        return struct(
            key.alias("name"), concat(stems, nullable_aliases).alias("spellings")
        )

    def find_missing_keys(names: Column) -> Column:
        return F.filter("keys", lambda key: ~arrays_overlap(key["spellings"], names))[
            "name"
        ]

    keys = transform(reverse(required_keys()), with_aliases)
    endpoint_keys = catalog.select("endpoint_name", keys.alias("keys"))
    missing_keys = transform(
        array(transform("headers", plain_name)), find_missing_keys
    )[0]
    return (
        datasets.join(broadcast(endpoint_keys), "endpoint_name", "left")
        .withColumn("added_keys", coalesce(missing_keys, array()))
        .withColumn("added_values", transform("added_keys", parameter))
        .drop("keys")
    )


def add_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request keys and timestamp that a load adds to each non-empty dataset for lineage.

    Responses often omit the requested game, player or season.
    """
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    datasets = (
        responses.join(broadcast(catalog), "endpoint_name", "left_semi")
        .withColumn("parameters", parse_params(col("params")))
        .withColumn("datasets", parse_body(col("body")))
        .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
        .filter(size("dataset.rows") > 0)
        .select(
            "response_id", *DATASET_KEY, "fetched_at", "parameters", "dataset.headers"
        )
    )
    has_timestamp = exists(
        "headers", lambda header: lower(header) == "data_collected_date"
    )
    return (
        with_missing_request_keys(datasets, catalog)
        .select(
            "response_id",
            "dataset_pos",
            "endpoint_name",
            "added_keys",
            "added_values",
            when(~has_timestamp, col("fetched_at")).alias("added_time"),
        )
        .distinct()
    )


def infer_dataset_names(datasets: Column, catalog: DataFrame, endpoint: str) -> Column:
    """Return the dataset_pos, dataset_name and matched_by for each of a dashboard's `datasets`.

    Four passes generate candidate names for each dataset: by column count, by the splits in its
    GROUP_VALUE column, by row count, and from the remaining catalog names. Each dataset is assigned
    its first candidate that is not already in use. Matching runs entirely within the response row.
    """
    expected = catalog.filter(col("endpoint_name") == endpoint).select(
        inline("expected_data")
    )
    catalog_rows = (
        expected.filter(col("dataset_name").isNotNull())
        .select(
            lower("dataset_name").alias("name"), array_size("headers").alias("width")
        )
        .collect()
    )
    width_counts = Counter(row.width for row in catalog_rows if row.width is not None)
    names_by_width = {
        row.width: row.name for row in catalog_rows if width_counts[row.width] == 1
    }

    def match_by_count(actual_count: Column, names: dict[int, str]) -> Column:
        candidates = [
            when(actual_count == count, name.lower()) for count, name in names.items()
        ]
        return array_compact(array(*candidates).cast("array<string>"))

    def match_by_content(text: Column) -> Column:
        candidates = [
            when(text.rlike("|".join(hints)), name.lower())
            for name, hints in CONTENT_HINTS.items()
        ]
        return array_compact(array(*candidates))

    def build_candidates(dataset: Column, position: Column) -> Column:
        # Hints contain no newlines, so searching the joined cells equals searching each cell.
        split_pos = array_position(dataset["headers"], "GROUP_VALUE").cast("int") - 1
        splits = array_join(
            transform(dataset["rows"], lambda row: get(row, split_pos)), "\n"
        )
        fallback = concat(lit("dataframe_"), position)
        passes = {
            "width": match_by_count(size(dataset["headers"]), names_by_width),
            "content": transform(array(splits), match_by_content)[0],
            "rows": match_by_count(size(dataset["rows"]), NAMES_BY_ROW_COUNT),
            "leftover": array(*(lit(row.name) for row in catalog_rows), fallback),
        }
        return array(
            *(
                struct(
                    lit(pass_no).alias("pass_no"),
                    position.alias("dataset_pos"),
                    lit(matched_by).alias("matched_by"),
                    names.alias("names"),
                )
                for pass_no, (matched_by, names) in enumerate(passes.items())
            )
        )

    def assign_name(acc: Column, candidate: Column) -> Column:
        unused_name = get(array_except(candidate["names"], acc["dataset_name"]), 0)
        skip = (
            array_contains(acc["dataset_pos"], candidate["dataset_pos"])
            | unused_name.isNull()
        )
        assignment = struct(
            candidate["dataset_pos"].alias("dataset_pos"),
            unused_name.alias("dataset_name"),
            candidate["matched_by"].alias("matched_by"),
        )
        return when(skip, acc).otherwise(concat(acc, array(assignment)))

    sorted_candidates = sort_array(flatten(transform(datasets, build_candidates)))
    empty = array().cast(
        "array<struct<dataset_pos:int, dataset_name:string, matched_by:string>>"
    )
    return sort_array(aggregate(sorted_candidates, empty, assign_name))


def match_dataset_names(
    spark: SparkSession, data_dir: str, *, endpoint: str = "PlayerSplitsDashboard"
) -> DataFrame:
    """Name each of a dashboard's unlabelled, unordered datasets and report which pass matched."""
    paths = TablePaths(spark, data_dir)
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])

    return (
        responses.filter(col("endpoint_name") == endpoint)
        .withColumn("datasets", parse_body(col("body")))
        .select(
            "response_id",
            inline(infer_dataset_names(col("datasets"), catalog, endpoint)),
        )
        .distinct()
    )
