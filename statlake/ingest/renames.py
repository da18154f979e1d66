"""Detect renamed response columns from their values, so that later loads can keep the old names.

An omitted column and an added column are treated as a rename if they never occur in the same
dataset and have similar value distributions. Their *overlap* is the intersection of their
normalized histograms. Histograms are exact, with strings reduced to 64-bit hashes, and are built
only for drifted columns. They are joined on value, so only columns that share a value are compared.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from statlake.functions.names import plain_name
from statlake.functions.replies import cell_text, parse_body
from statlake.ingest.layouts import DATASET_KEY
from statlake.operators.joins import join_lookup
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA

COLUMN_RENAMES_SCHEMA = """
    endpoint_name string, dataset_pos int, old_name string, new_name string, overlap double,
    old_header string"""
RENAME_KEY = [*DATASET_KEY, "old_name", "new_name"]

# Names that the API is known to use for the same column.
KNOWN_ALIASES = ["personid", "playerid"]


def _explode_datasets(responses: DataFrame) -> DataFrame:
    return (
        responses.withColumn("datasets", parse_body(col("body")))
        .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
        .filter(size("dataset.rows") > 0)
        .select("fetched_at", "response_id", *DATASET_KEY, "dataset.*")
    )


def _compute_value_frequencies(datasets: DataFrame, drift: DataFrame) -> DataFrame:
    """Compute each value's relative frequency (`share`) among a drifted column's non-null cells.

    Only dataset positions with both omitted and added columns are included.
    """
    candidate_tables = drift.filter((size("old") > 0) & (size("new") > 0)).drop(
        "baseline"
    )

    def locate_column(name: Column) -> Column:
        pos = array_position("names", name).cast("int") - 1
        is_old = array_contains("old", name)
        return struct(name.alias("name"), is_old.alias("is_old"), pos.alias("at"))

    cell = get("cells", "at")
    group_keys = [*DATASET_KEY, "name", "is_old"]
    counts = (
        join_lookup(datasets, candidate_tables, DATASET_KEY, "inner")
        .withColumn("names", transform("headers", plain_name))
        .withColumn("drifting", array_intersect(concat("old", "new"), "names"))
        .withColumn("places", transform("drifting", locate_column))
        .select("*", posexplode("rows").alias("row_pos", "cells"))
        .select("*", inline("places"))
        .filter(cell.isNotNull())
        .select(*group_keys, "response_id", "row_pos", xxhash64(cell).alias("value"))
        .distinct()
        .groupBy(*group_keys, "value")
        .count()
        .checkpoint()
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("count").alias("total")).checkpoint()
    share = (col("count") / col("total")).alias("share")
    return join_lookup(counts, totals, group_keys, "inner").select(
        *group_keys, "value", share
    )


def _match_pairs_greedily(candidates: DataFrame) -> DataFrame:
    """Select each dataset position's candidate pairs by rank, matching each column at most once."""

    def select_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, matched_names = None, set()
        for batch in batches:
            keep_mask = []
            for *dataset_key, old, new in zip(
                *(batch[name].to_pylist() for name in RENAME_KEY)
            ):
                if dataset_key != current_key:
                    current_key, matched_names = dataset_key, set()
                keep_mask.append(matched_names.isdisjoint((old, new)))
                matched_names.update((old, new) if keep_mask[-1] else ())
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    # Round so that floating-point summation order cannot break a tie.
    sort_order = [
        desc("is_known"),
        F.round("overlap", 12).desc(),
        "old_name",
        "new_name",
    ]
    ranked = candidates.repartition(*DATASET_KEY).sortWithinPartitions(
        *DATASET_KEY, *sort_order
    )
    return ranked.mapInArrow(select_pairs, candidates.schema).drop("is_known")


def match_renamed_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_overlap: float = 0.5
) -> DataFrame:
    """Report each table's columns as `renamed`, `omitted` or `added`, and save the renames.

    As in `schema_drift_report`, a table's first dataset is its baseline. Old columns are baseline
    columns missing from another dataset, and new columns are those missing from the baseline. Known
    aliases are matched first, regardless of their values. Pairs with at least `min_overlap` are
    matched next, by descending overlap with ties broken by name. The renames overwrite
    `column_renames`, which the loaders can optionally apply.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])

    layouts = (
        _explode_datasets(responses)
        .groupBy(*DATASET_KEY, "headers")
        .agg(F.min(struct("fetched_at", "response_id")).alias("first"))
        .withColumn("names", array_distinct(transform("headers", plain_name)))
        .checkpoint()
    )
    tables = layouts.groupBy(*DATASET_KEY).agg(
        count("*").alias("layouts"), min_by("headers", "first").alias("baseline")
    )
    baseline = (
        tables.select("*", posexplode("baseline").alias("at", "header"))
        .groupBy(*DATASET_KEY, "layouts", plain_name(col("header")).alias("name"))
        .agg(min_by("header", "at").alias("old_header"))
    )
    layout_columns = layouts.select(
        *DATASET_KEY, "first", explode("names").alias("name")
    )
    drifted_columns = (
        layout_columns.groupBy(*DATASET_KEY, "name")
        .count()
        .join(baseline, [*DATASET_KEY, "name"], "left")
        .filter(~col("count").eqNullSafe(col("layouts")))
        .select(
            *DATASET_KEY, "name", "old_header", isnotnull("layouts").alias("is_old")
        )
        .checkpoint()
    )
    is_old, name = col("is_old"), col("name")
    drift = drifted_columns.groupBy(*DATASET_KEY).agg(
        collect_list(when(is_old, name)).alias("old"),
        collect_list(when(~is_old, name)).alias("new"),
    )

    def split_old_new(df: DataFrame, *extra_cols: str) -> tuple[DataFrame, DataFrame]:
        old, new = (
            df.filter(cond).select(*DATASET_KEY, "name", *extra_cols)
            for cond in (is_old, ~is_old)
        )
        return old.withColumnRenamed("name", "old_name"), new.withColumnRenamed(
            "name", "new_name"
        )

    # Reparse responses only for endpoints with an omitted column.
    drifted_endpoints = (
        drifted_columns.filter(is_old).select("endpoint_name").distinct()
    )
    datasets = _explode_datasets(
        join_lookup(responses, drifted_endpoints, ["endpoint_name"], "left_semi")
    )
    old, new = split_old_new(
        _compute_value_frequencies(datasets, drift), "value", "share"
    )
    overlaps = (
        old.join(new.withColumnRenamed("share", "new_share"), [*DATASET_KEY, "value"])
        .groupBy(*RENAME_KEY)
        .agg(least(F.sum(least("share", "new_share")), lit(1.0)).alias("overlap"))
    )
    old, new = split_old_new(drifted_columns.filter(name.isin(KNOWN_ALIASES)))
    candidates = (
        overlaps.join(
            old.join(new, DATASET_KEY).withColumn("is_known", lit(True)),
            RENAME_KEY,
            "full",
        )
        .fillna({"overlap": 0.0, "is_known": False})
        .filter(col("is_known") | (F.round("overlap", 12) >= min_overlap))
        .checkpoint()
    )
    cooccurring = candidates.join(
        layout_columns.withColumnRenamed("name", "old_name"), [*DATASET_KEY, "old_name"]
    ).join(
        layout_columns.withColumnRenamed("name", "new_name"),
        [*DATASET_KEY, "first", "new_name"],
        "semi",
    )
    pairs = _match_pairs_greedily(
        candidates.join(cooccurring.select(*RENAME_KEY), RENAME_KEY, "left_anti")
    )

    old, new = split_old_new(drifted_columns, "old_header")
    output_path = paths.new_load("column_renames", "snapshot")
    pairs.join(old, [*DATASET_KEY, "old_name"]).write.parquet(output_path)
    renames = spark.read.schema(COLUMN_RENAMES_SCHEMA).parquet(output_path)

    omitted = old.join(renames, [*DATASET_KEY, "old_name"], "left_anti")
    added = new.join(renames, [*DATASET_KEY, "new_name"], "left_anti")
    return (
        renames.withColumn("change", lit("renamed"))
        .unionByName(
            omitted.withColumn("change", lit("omitted")), allowMissingColumns=True
        )
        .unionByName(added.withColumn("change", lit("added")), allowMissingColumns=True)
        .select(*RENAME_KEY, "change", "overlap")
    )


def with_old_headers(datasets: DataFrame, paths: TablePaths) -> DataFrame:
    """Revert each renamed header in a marked `dataset`, unless the old header is also present."""
    renames = paths.spark.read.schema(COLUMN_RENAMES_SCHEMA).parquet(
        *paths["column_renames"]
    )
    entries = collect_list(struct("new_name", struct("old_name", "old_header")))
    mappings = renames.groupBy(*DATASET_KEY).agg(
        map_from_entries(entries).alias("renames")
    )

    def restore_header(header: Column) -> Column:
        old = try_element_at("renames", plain_name(cell_text(header)))
        is_old_name_unused = ~exists(
            "dataset.headers", lambda h: plain_name(h) == old["old_name"]
        )
        marked_header = concat(lit("'"), old["old_header"])
        return when(old.isNotNull() & is_old_name_unused, marked_header).otherwise(
            header
        )

    dataset = col("dataset").withField(
        "headers", transform("dataset.headers", restore_header)
    )
    joined = join_lookup(datasets, mappings, DATASET_KEY, "left")
    return joined.withColumn("dataset", dataset).drop("renames")
