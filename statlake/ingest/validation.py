"""Validate responses against data quality rules, loading valid rows and quarantining the rest.

Rules are configured by name, globally under `*` and then per endpoint, where null disables a rule:

    {"GameBoxAdvancedV3": {"odd_rating": {"check": "range", "columns": ["rating"], "max": 300},
                           "repeated_row": null}}

    width      the row has exactly one cell per header
    unique     the row is not a duplicate of an earlier row in the dataset
    present    the `columns` are not null
    requested  the `columns` equal the request parameters of the same name
    pattern    the `columns` fully match the regular expression `pattern`
    range      the `columns` are numbers between `min` and `max`, inclusive

Cells are compared as strings. Columns missing from a dataset pass every check, and null cells pass
every check except `present`.

Parsing, validation and counting run in a single pass that writes `validated_replies` as one load
with three partitions: `loaded` rows, `quarantined` rows, and `counts`, which has one row per
dataset and serves as the ledger of processed responses.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from statlake.functions.catalog import REQUEST_KEYS
from statlake.functions.names import plain_name
from statlake.functions.replies import parameter, parse_body, parse_params, cast_cell
from statlake.ingest.arrivals import get_unprocessed_responses
from statlake.operators.sizing import small_tasks
from statlake.sources.folders import TablePaths, part_of, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA

log = logging.getLogger(__name__)

ALL_ENDPOINTS = "*"
ID_COLUMNS = ["game_id", "player_id", "team_id"]
COUNT_COLUMNS = ["points", "rebounds", "assists"]
DEFAULT_RULES = {
    "wrong_width": {"check": "width"},
    "missing_id": {"check": "present", "columns": ID_COLUMNS},
    "wrong_request": {"check": "requested", "columns": [*ID_COLUMNS, "season"]},
    "bad_count": {"check": "pattern", "columns": COUNT_COLUMNS, "pattern": "[0-9]+"},
    "repeated_row": {"check": "unique"},
}

SOURCE_SCHEMA = (
    "league_name string, endpoint_name string, response_id bigint, dataset_pos int"
)
VALIDATED_ROWS_SCHEMA = f"""
    {SOURCE_SCHEMA}, row_pos int, {", ".join(map(" ".join, REQUEST_KEYS.items()))},
    data_collected_date timestamp_ntz, headers array<string>, cells array<string>,
    broken_rules array<string>"""
DATASET_COUNTS_SCHEMA = f"""
    {SOURCE_SCHEMA}, is_readable boolean,
    counts struct<row_count: bigint, quarantined: bigint, by_rule: map<string, bigint>>"""


@dataclass(frozen=True)
class ValidationRule:
    """A data quality check and its settings."""

    check: str
    columns: Sequence[str] = ()
    pattern: str = ""
    min: float = float("-inf")
    max: float = float("inf")

    def is_broken(
        self, cells: Column, is_duplicate: Column, positions: dict[str, Column]
    ) -> Column:
        """Return whether a row violates the rule. `positions` are 0-based, -1 for missing headers."""
        if self.check == "width":
            return size(cells) != size("headers")
        if self.check == "unique":
            return is_duplicate
        violations = [
            (positions[name] >= 0) & self._rejects(name, get(cells, positions[name]))
            for name in self.columns
        ]
        return reduce(or_, violations, lit(False))

    def _rejects(self, name: str, cell: Column) -> Column:
        if self.check == "present":
            return cell.isNull()
        if self.check == "requested":
            return cell != parameter(name)
        if self.check == "pattern":
            return ~cell.rlike(rf"\A(?:{self.pattern})\z")
        in_range = cast_cell(cell, "double").between(self.min, self.max)
        return cell.isNotNull() & ~in_range.eqNullSafe(True)

    def __post_init__(self) -> None:
        if self.check not in (
            "width",
            "unique",
            "present",
            "requested",
            "pattern",
            "range",
        ):
            raise ValueError(f"No such check: {self.check}")


def _group_rules_by_name(
    overrides: Mapping[str, Mapping],
) -> dict[str, dict[str, ValidationRule | None]]:
    """Map each rule name to its global definition and any per-endpoint overrides."""
    rules = {
        name: {ALL_ENDPOINTS: ValidationRule(**settings)}
        for name, settings in DEFAULT_RULES.items()
    }
    for endpoint, endpoint_rules in overrides.items():
        for name, settings in endpoint_rules.items():
            rules.setdefault(name, {ALL_ENDPOINTS: None})[endpoint] = (
                settings and ValidationRule(**settings)
            )
    return rules


def _validate_datasets(datasets: DataFrame, rules: Mapping[str, Mapping]) -> DataFrame:
    """Add a `checked` array with the row_pos, cells and broken_rules of each row in a dataset."""
    active_rules = (
        rule for variants in rules.values() for rule in variants.values() if rule
    )
    rule_cols = sorted({name for rule in active_rules for name in rule.columns})
    positions = {name: col("positions")[index] for index, name in enumerate(rule_cols)}

    def find_positions(headers: Column) -> Column:
        indices = (
            array_position(headers, plain_name(lit(name))) - 1 for name in rule_cols
        )
        return array(*indices).cast("array<int>")

    def validate_row(row: Column, index: Column) -> Column:
        # After sorting, duplicate rows are adjacent, with the earliest first.
        is_duplicate = row["cells"].eqNullSafe(get("sorted", index - 1)["cells"])
        violations = []
        for name, variants in rules.items():
            is_violated = lit(False)
            for endpoint, rule in variants.items():
                violates_variant = (
                    rule.is_broken(row["cells"], is_duplicate, positions)
                    if rule
                    else lit(False)
                )
                matches_endpoint = lit(endpoint == ALL_ENDPOINTS) | (
                    col("endpoint_name") == endpoint
                )
                is_violated = when(matches_endpoint, violates_variant).otherwise(
                    is_violated
                )
            violations.append(when(is_violated, name))
        return row.withField("broken_rules", array_compact(array(*violations)))

    def add_position(cells: Column, position: Column) -> Column:
        return struct(cells.alias("cells"), position.alias("row_pos"))

    indexed_rows = transform("rows", add_position)
    validation_inputs = struct(
        transform(array(transform("headers", plain_name)), find_positions)[0].alias(
            "positions"
        ),
        coalesce(sort_array(indexed_rows), array()).alias("sorted"),
    )
    # Single-row generators prevent Catalyst from inlining these expressions at every reference.
    return datasets.select("*", inline(array(validation_inputs))).withColumn(
        "checked", explode(array(transform("sorted", validate_row)))
    )


def _load_responses(
    responses: DataFrame, rules: Mapping[str, Mapping], paths: TablePaths
) -> None:
    """Validate responses, write their rows and counts as a single load, and log the totals."""
    datasets = (
        responses.withColumn("parameters", parse_params(col("params")))
        .withColumn("datasets", parse_body(col("body")))
        .withColumn("is_readable", when(isnotnull("body"), isnotnull("datasets")))
        .withColumns(
            {
                key: cast_cell(parameter(key), data_type)
                for key, data_type in REQUEST_KEYS.items()
            }
        )
        .select("*", posexplode_outer("datasets").alias("dataset_pos", "dataset"))
        .select("*", "dataset.*")
    )

    def count_violations(name: Column) -> Column:
        violations = F.filter(
            "checked.broken_rules",
            lambda broken_rules: array_contains(broken_rules, name),
        )
        return size(violations).cast("bigint")

    rule_names = lit(list(rules))
    invalid_rows = F.filter(
        "checked.broken_rules", lambda broken_rules: size(broken_rules) > 0
    )
    counts = struct(
        size("checked").cast("bigint").alias("row_count"),
        size(invalid_rows).cast("bigint").alias("quarantined"),
        map_from_arrays(rule_names, transform(rule_names, count_violations)).alias(
            "by_rule"
        ),
    )
    is_summary = isnull("row_pos")
    partition = when(is_summary, "counts").when(size("broken_rules") > 0, "quarantined")
    target_path = paths.new_patch("validated_replies", [])
    (
        _validate_datasets(datasets, rules)
        .withColumn("counts", counts)
        # Append a null element to each dataset's rows to produce its summary row of counts.
        .select("*", inline(concat("checked", array(lit(None)))))
        .select(
            "league_name",
            "endpoint_name",
            "response_id",
            "dataset_pos",
            "row_pos",
            *REQUEST_KEYS,
            col("fetched_at").alias("data_collected_date"),
            "headers",
            "cells",
            "broken_rules",
            "is_readable",
            when(is_summary, col("counts")).alias("counts"),
            partition.otherwise("loaded").alias("part"),
        )
        .write.partitionBy("part")
        .parquet(target_path)
    )

    dataset_counts = paths.spark.read.schema(DATASET_COUNTS_SCHEMA).parquet(
        f"{target_path}/part=counts"
    )
    totals = F.sum("counts.row_count"), F.sum("counts.quarantined")
    row_count, quarantined_count, unreadable_count = dataset_counts.agg(
        *totals, count_if(~col("is_readable"))
    ).first()
    log.info(
        "Loaded %d rows and quarantined %d",
        row_count - quarantined_count,
        quarantined_count,
    )
    if unreadable_count:
        log.warning("Skipped %d unreadable bodies", unreadable_count)


def _read_part(paths: TablePaths, partition: str, schema: str) -> DataFrame:
    partition_dirs = [
        path
        for path in paths["validated_replies"]
        if part_of(path) == f"part={partition}"
    ]
    return paths.spark.read.schema(schema).parquet(*partition_dirs)


def load_validated_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Mapping[str, Mapping] | None = None,
    target_per_mille: int = 995,
) -> DataFrame:
    """Validate new responses, load or quarantine each row, and write the `validation_report`.

    `rules` extends or overrides the defaults; see the module docstring. The report is aggregated
    from the stored counts and covers all readable responses to date. Per league and endpoint, it
    shows each rule's violation count and whether at least `target_per_mille` of rows were loaded.
    """
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    rules = _group_rules_by_name(rules or {})

    ledger = _read_part(paths, "counts", DATASET_COUNTS_SCHEMA)
    if (new_responses := get_unprocessed_responses(responses, ledger)) is not None:
        with small_tasks(spark):
            _load_responses(new_responses, rules, paths)

    metrics = {
        "row_count": col("counts.row_count"),
        **{
            name: zeroifnull(try_element_at("counts.by_rule", lit(name)))
            for name in rules
        },
        "quarantined": col("counts.quarantined"),
    }
    loaded_count = col("row_count") - col("quarantined")
    report = (
        _read_part(paths.current(), "counts", DATASET_COUNTS_SCHEMA)
        .filter(col("is_readable"))
        .groupBy("league_name", "endpoint_name", "response_id")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .groupBy("league_name", "endpoint_name")
        .agg(
            count("*").alias("responses"),
            count_if(col("row_count") == 0).alias("empty_responses"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("loaded", loaded_count)
        .withColumn(
            "meets_target", 1000 * loaded_count >= target_per_mille * col("row_count")
        )
    )
    target_path = paths.new_load("validation_report", "snapshot")
    report.write.parquet(target_path)
    return spark.read.schema(report.schema).parquet(target_path)


def read_validated_rows(
    spark: SparkSession, data_dir: str, *, endpoint_name: str, quarantined: bool = False
) -> DataFrame:
    """Return an endpoint's loaded or `quarantined` rows, each with the rules it violated."""
    partition = "quarantined" if quarantined else "loaded"
    rows = _read_part(TablePaths(spark, data_dir), partition, VALIDATED_ROWS_SCHEMA)
    return rows.filter(col("endpoint_name") == endpoint_name)
