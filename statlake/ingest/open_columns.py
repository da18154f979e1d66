"""Schema-on-read storage for responses with arbitrary headers.

The `open_rows` table has a fixed schema. Each row's cells are stored as a VARIANT object that keeps
their JSON types and is keyed by normalized header; duplicate names become `name#2`, and so on.
Types are inferred per column at read time. A new header therefore requires no rewrite, and a
malformed response with thousands of headers affects only its own rows.

Each load is read back once to append its column statistics to `open_columns`. The statistics can
be merged across loads, so neither reporting nor type inference rescans the stored rows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    schema_of_variant,
    size,
    split,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from statlake.functions.names import plain_name
from statlake.functions.replies import (
    BOOLEAN,
    CELL_PATTERNS,
    FRACTION,
    TEXT,
    WHOLE,
    cast_cell,
    type_for_kinds,
)
from statlake.ingest.arrivals import get_unprocessed_responses
from statlake.ingest.renames import COLUMN_RENAMES_SCHEMA
from statlake.sources.folders import TablePaths, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA

OPEN_ROWS_SCHEMA = """
    endpoint_name string, league_name string, response_id bigint, fetched_at timestamp_ntz,
    dataset_pos int, row_pos int, cells variant, surplus_cells variant"""
OPEN_COLUMNS_SCHEMA = """
    endpoint_name string, dataset_pos int, key string, whole_cells bigint, min_whole bigint,
    max_whole bigint, fraction_cells bigint, max_fraction double, true_cells bigint,
    false_cells bigint, text_cells bigint, max_text string, other_cells bigint, kinds int"""
LINEAGE_COLUMNS = ["league_name", "response_id", "fetched_at", "row_pos"]

# Column spec syntax: header[#occurrence][:type].
COLUMN_SPEC_PATTERN = re.compile(r"(.*?)(?:#(\d+))?(?::(\w+))?", re.DOTALL)

ENVELOPE_SCHEMA = """struct<
    content: array<struct<
        datasets: array<struct<headers: array<variant>, rows: array<array<variant>>>>>>,
    closed: boolean>"""

VARIANT_SETTINGS = {
    # Duplicate keys are valid JSON and must not make the whole response unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding stores a column's numbers as one type, making 3 and 3.0 indistinguishable.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}


def _parse_datasets(body: Column) -> Column:
    """Return a generator of the datasets or null, like `parse_body` but with VARIANT cells."""
    envelope = concat(lit('{"content":['), body, lit('],"closed":true}'))

    def is_well_formed(dataset: Column) -> Column:
        headers_valid = forall(
            dataset["headers"], lambda h: schema_of_variant(h) == "STRING"
        )
        return headers_valid & forall(dataset["rows"], isnotnull)

    def extract_datasets(parsed: Column) -> Column:
        datasets = get(parsed["content"], 0)["datasets"]
        is_complete = parsed["closed"] & (size(parsed["content"]) == 1)
        return when(is_complete & forall(datasets, is_well_formed), datasets)

    parsed = try_variant_get(try_parse_json(envelope), "$", ENVELOPE_SCHEMA)
    return explode(transform(array(parsed), extract_datasets))


def _build_cell_keys(headers: Column) -> Column:
    """Normalize the headers, suffixing duplicates with `#2`, `#3`, and so on."""

    def suffix_duplicates(names: Column) -> Column:
        def build_key(name: Column, pos: Column) -> Column:
            prior_count = pos - size(array_remove(F.slice(names, 1, pos), name))
            return when(prior_count == 0, name).otherwise(
                concat_ws("#", name, prior_count + 1)
            )

        has_duplicates = size(array_distinct(names)) < size(names)
        return when(has_duplicates, transform(names, build_key)).otherwise(names)

    # Wrap the names in a single-element array so they are evaluated once, not on every reference.
    return transform(
        array(transform(headers.cast("array<string>"), plain_name)), suffix_duplicates
    )[0]


def _infer_cell_kind(cell: Column) -> Column:
    """Return a cell's JSON kind, or 0 if null or nested. Numbers beyond 64 bits are FRACTION."""
    kinds = {
        "BIG": WHOLE,
        "DEC": FRACTION,
        "DOU": FRACTION,
        "BOO": BOOLEAN,
        "STR": TEXT,
    }
    kind_map = map_from_arrays(lit(list(kinds)), lit(list(kinds.values())))
    return coalesce(
        try_element_at(kind_map, schema_of_variant(cell).substr(1, 3)), lit(0)
    )


def _compute_column_stats(open_rows: DataFrame) -> DataFrame:
    """Compute each column's cell counts and min/max values by kind, for `open_columns`."""
    group_keys = ["endpoint_name", "dataset_pos", "key"]
    kind = col("kind")
    entries = explode(col("cells").cast("map<string, variant>")).alias("key", "cell")
    cells = open_rows.select("*", entries).withColumn(
        "kind", _infer_cell_kind(col("cell"))
    )

    def cast_if_kind(expected_kind: int, data_type: str) -> Column:
        return when(kind == expected_kind, col("cell").cast(data_type))

    stats = cells.groupBy(*group_keys).agg(
        count_if(kind == WHOLE).alias("whole_cells"),
        F.min(cast_if_kind(WHOLE, "bigint")).alias("min_whole"),
        F.max(cast_if_kind(WHOLE, "bigint")).alias("max_whole"),
        count_if(kind == FRACTION).alias("fraction_cells"),
        F.max(cast_if_kind(FRACTION, "double")).alias("max_fraction"),
        count_if(cast_if_kind(BOOLEAN, "boolean")).alias("true_cells"),
        count_if(~cast_if_kind(BOOLEAN, "boolean")).alias("false_cells"),
        count_if(kind == TEXT).alias("text_cells"),
        count_if(kind == 0).alias("other_cells"),
        bit_or(kind).alias("kinds"),
    )
    # A max over strings forces a sort-based aggregation, so run it on the text cells only.
    max_text = F.max(cast_if_kind(TEXT, "string")).alias("max_text")
    text_stats = cells.filter(kind == TEXT).groupBy(*group_keys).agg(max_text)
    return stats.unionByName(text_stats, allowMissingColumns=True)


def store_open_ended_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoints: Sequence[str] = (),
) -> DataFrame:
    """Append rows from new parseable responses to `open_rows`; return stats for all stored columns.

    Short rows are padded with nulls, and cells beyond the headers are kept in `surplus_cells`. The
    rows, their statistics and the `opened_responses` ledger are committed atomically, so no
    response is stored twice. If `endpoints` is given, only those are stored and reported.
    """
    for setting, value in VARIANT_SETTINGS.items():
        spark.conf.set(setting, value)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    ledger = spark.read.schema("response_id bigint").parquet(*paths["opened_responses"])

    endpoint_filter = (
        col("endpoint_name").isin(list(endpoints)) if endpoints else lit(True)
    )
    responses = responses.filter(endpoint_filter)
    if (new_responses := get_unprocessed_responses(responses, ledger)) is not None:
        num_keys = size("keys")
        num_cells = size("row")
        padding = array_repeat(lit(None).cast("variant"), num_keys - num_cells)
        cells = map_from_arrays("keys", concat(F.slice("row", 1, num_keys), padding))
        surplus = when(
            num_cells > num_keys,
            to_variant_object(F.slice("row", num_keys + 1, num_cells)),
        )
        rows = (
            new_responses.sortWithinPartitions("endpoint_name")
            .withColumn("datasets", _parse_datasets(col("body")))
            .select("*", posexplode("datasets").alias("dataset_pos", "dataset"))
            .withColumn("keys", _build_cell_keys(col("dataset.headers")))
            .select("*", posexplode("dataset.rows").alias("row_pos", "row"))
            .select(
                "endpoint_name",
                "dataset_pos",
                *LINEAGE_COLUMNS,
                to_variant_object(cells).alias("cells"),
                surplus.alias("surplus_cells"),
            )
        )
        stats_path = paths.new_load("open_columns", "append")
        rows_path = paths.new_load("open_rows", "append", along_with=stats_path)
        rows.write.parquet(rows_path)
        new_ids = responses.select("response_id").subtract(ledger)
        new_ids.write.parquet(
            paths.new_load("opened_responses", "append", along_with=stats_path)
        )
        _compute_column_stats(
            spark.read.schema(OPEN_ROWS_SCHEMA).parquet(rows_path)
        ).write.parquet(stats_path)

    stats = spark.read.schema(OPEN_COLUMNS_SCHEMA).parquet(
        *paths.current()["open_columns"]
    )
    key_parts, agg_funcs = split("key", "#"), {"min": F.min, "max": F.max}
    metrics = stats.drop("endpoint_name", "dataset_pos", "key", "kinds").columns
    return (
        stats.filter(endpoint_filter)
        .groupBy(
            "endpoint_name",
            "dataset_pos",
            key_parts[0].alias("column_name"),
            coalesce(get(key_parts, 1).cast("int"), lit(1)).alias("occurrence"),
        )
        .agg(
            *(
                agg_funcs.get(name.partition("_")[0], F.sum)(name).alias(name)
                for name in metrics
            )
        )
    )


def read_open_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint_name: str,
    columns: Sequence[str],
    dataset_pos: int = 0,
    league: str | None = None,
    follow_renames: bool = False,
) -> DataFrame:
    """Read typed columns from a stored endpoint table, along with the lineage columns.

    Specify a column by any spelling of its header, with `#2` for its second occurrence. It is cast
    to the narrowest type that fits its non-nested cells, unless a type is given, as in
    `points:bigint`. Cells that don't match the type's format become null; `string` accepts all.
    With `follow_renames`, a column is also read from the new name saved by `match_renamed_columns`.
    """
    paths = TablePaths(spark, data_dir)
    table_filter = (col("endpoint_name") == endpoint_name) & (
        col("dataset_pos") == dataset_pos
    )
    rows = (
        spark.read.schema(OPEN_ROWS_SCHEMA)
        .parquet(*paths["open_rows"])
        .filter(table_filter)
    )
    if league is not None:
        rows = rows.filter(col("league_name") == league)

    rename_map = {}
    if follow_renames:
        renames = (
            spark.read.schema(COLUMN_RENAMES_SCHEMA)
            .parquet(*paths["column_renames"])
            .filter(table_filter)
        )
        rename_map = dict(renames.select("old_name", "new_name").collect())

    keys, types = {}, {}
    for column in columns:
        header, occurrence, data_type = COLUMN_SPEC_PATTERN.fullmatch(column).groups()
        if data_type not in (None, "string", *CELL_PATTERNS):
            raise ValueError(
                f"The type of {column} must be string or in {', '.join(CELL_PATTERNS)}"
            )
        key = re.sub("[^A-Za-z0-9]", "", header).lower()
        key += f"#{int(occurrence)}" if occurrence and int(occurrence) > 1 else ""
        name = key.replace("#", "_") or "_0"
        keys[name], types[name] = (
            list(dict.fromkeys([key, rename_map.get(key, key)])),
            data_type,
        )

    if untyped := [name for name in keys if types[name] is None]:
        stats = (
            spark.read.schema(OPEN_COLUMNS_SCHEMA)
            .parquet(*paths["open_columns"])
            .filter(table_filter)
        )
        kind_masks = (
            when(col("key").isin(keys[name]), col("kinds")) for name in untyped
        )
        inferred_types = stats.agg(
            *(type_for_kinds(bit_or(mask)) for mask in kind_masks)
        ).first()
        types |= {
            name: data_type or "string"
            for name, data_type in zip(untyped, inferred_types)
        }

    def extract_column(name: str) -> Column:
        raw_values = (
            variant_get("cells", f'$["{key}"]', "string") for key in keys[name]
        )
        return cast_cell(coalesce(*raw_values), types[name]).alias(name)

    return rows.select(*LINEAGE_COLUMNS, *map(extract_column, keys))
