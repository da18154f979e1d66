"""JSON parsing for API responses: request parameters, datasets and cells.

A body is *readable* if it is complete JSON of the form
`{"datasets": [{"headers": [text, ...], "rows": [[cell, ...], ...]}, ...]}`. Any other body is
rejected entirely. A response *has data* if it is readable and at least one dataset has a row.

Spark returns every JSON scalar as a string, so `12` and `"12"` are identical once parsed. To tell
them apart, parse with `marked=True`: any string that could be mistaken for a number or a boolean
is prefixed with an apostrophe, as in a spreadsheet. `cell_kind` and `cell_text` read marked cells.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from statlake.functions.names import compact_names

BODY_SCHEMA = "struct<datasets: array<struct<headers: array<string>, rows: array<array<string>>>>>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}
NON_STRING_HEADER_PATTERN = (
    r'"headers"\s*+:\s*+\[\s*+(?:"(?:[^"\\]++|\\.)*+"\s*+,\s*+)*+[^"\]]'
)

# Matches an unescaped quote before the start of a number, boolean, escape or apostrophe marker.
# None of these can follow a closing quote, so a match is always an opening quote.
QUOTE_TO_MARK_PATTERN = r""""(?<!\\")(?=[--9]|t|f|\\|')"""

# Captures everything up to the next number that Spark would reformat (e.g. 7.50 to 7.5), and then
# the number itself. Strings and plain integers are skipped.
NEXT_FLOAT_PATTERN = (
    r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)"
)

# A cell's JSON type (its kind) is a bit flag, so a column's types can be combined with `bit_or`.
# OVERSIZED is an integer that overflows 64 bits.
WHOLE = 1
FRACTION = 2
BOOLEAN = 4
TEXT = 8
OVERSIZED = 16

# The pattern a string must match to be cast to each type. Spark's own casts are more lenient and
# accept padding, `1.5d` or `yes`.
CELL_PATTERNS = {
    "int": r"\A-?\d+\z",
    "bigint": r"\A-?\d+\z",
    "double": r"\A[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d+)?\z",
    "boolean": r"(?i)\A(true|false)\z",
    "date": r"\A\d{4}-\d{2}-\d{2}",
    "timestamp_ntz": r"\A\d{4}-\d{2}-\d{2}",
}


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as exactly one `data_type` value and return it in a single-element array.

    The element is null if parsing fails. Spark ignores trailing content after a JSON value, so the
    text is wrapped in an envelope that ends with a sentinel field. Floats are quoted first to
    preserve their original formatting.
    """
    quoted = regexp_replace(text, NEXT_FLOAT_PATTERN, '$1"$2"')
    envelope = concat(lit('{"content":['), quoted, lit('],"closed":true}'))
    schema = f"content array<{data_type}>, closed boolean, corrupt string"

    def extract_content(parsed: Column) -> Column:
        values = parsed["content"]
        is_valid = parsed["corrupt"].isNull() & parsed["closed"] & (size(values) == 1)
        return when(is_valid, get(values, 0))

    return transform(
        array(from_json(envelope, schema, STRICT_JSON_OPTIONS)), extract_content
    )


def parse_body(body: Column, *, marked: bool = False) -> Column:
    """Parse a body into an array of datasets with `headers` and `rows`; null if it is unreadable.

    Use with `withColumn`. This is a single-row generator because Catalyst would inline a plain
    expression into every downstream filter and parse each body several times.
    """
    text = regexp_replace(body, QUOTE_TO_MARK_PATTERN, "\"'") if marked else body
    parsed = _parse_json_strict(
        when(~body.rlike(NON_STRING_HEADER_PATTERN), text), BODY_SCHEMA
    )

    def is_well_formed(dataset: Column) -> Column:
        return dataset["headers"].isNotNull() & forall(dataset["rows"], isnotnull)

    def extract_datasets(response: Column) -> Column:
        return when(forall(response["datasets"], is_well_formed), response["datasets"])

    return explode(transform(parsed, extract_datasets))


def parse_params(params: Column) -> Column:
    """Parse request parameters into a map, which is empty if they are not a JSON object.

    Like `parse_body`, this is a single-row generator.
    """
    parsed = _parse_json_strict(params, "map<string, string>")
    return explode(
        transform(parsed, lambda param_map: coalesce(param_map, create_map()))
    )


def parameter(name: str | Column) -> Column:
    """Look up `name` in the `parameters` map column, falling back to `<name>_nullable`."""
    key = lit(name)
    has_key = map_contains_key("parameters", key)
    lookup_key = when(has_key, key).otherwise(concat(key, lit("_nullable")))
    return try_element_at("parameters", lookup_key)


def total_rows(datasets: Column) -> Column:
    """Count the rows across all datasets in a response; null if it is unreadable."""
    zero = lit(0).cast("bigint")
    return aggregate(datasets, zero, lambda acc, dataset: acc + size(dataset["rows"]))


def cast_cell(text: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`; null if its format is invalid. Dates may have a trailing time."""
    if data_type == "string":
        return text
    value = text.substr(1, 10) if data_type == "date" else text
    return when(text.rlike(CELL_PATTERNS[data_type]), value.try_cast(data_type))


def cell_text(cell: Column) -> Column:
    """Return the text of a marked cell without its apostrophe marker."""
    return when(cell.startswith("'"), substr(cell, lit(2))).otherwise(cell)


def cell_kind(cell: Column) -> Column:
    """Return the JSON type flag of a marked cell, or 0 for null.

    Only numbers start with a character from `-` to `9`, so a range check avoids a regex match.
    """
    fits_bigint = (octet_length(cell) < 19) | cell.try_cast("bigint").isNotNull()
    is_float = cell.contains(".") | cell.contains("e") | cell.contains("E")
    numeric_kind = (
        when(is_float, FRACTION).when(fits_bigint, WHOLE).otherwise(OVERSIZED)
    )
    return (
        when(cell.isNull(), 0)
        .when((cell >= "-") & (cell < ":"), numeric_kind)
        .when(cell.isin("true", "false"), BOOLEAN)
        .otherwise(TEXT)
    )


def infer_column_kinds(rows: Column, position: Column) -> Column:
    """Combine the type flags of the marked cells at `position` across a dataset's rows."""
    cells = transform(rows, lambda row: get(row, position))
    return aggregate(
        cells, lit(0), lambda kinds, cell: kinds.bitwiseOR(cell_kind(cell))
    )


def type_for_kinds(kinds: Column) -> Column:
    """Return the narrowest Spark type for the given type flags; null if no flag is set."""

    def contains_only(mask: int) -> Column:
        return kinds.bitwiseOR(mask) == mask

    return (
        when(kinds == 0, None)
        .when(contains_only(WHOLE | OVERSIZED), "bigint")
        .when(contains_only(WHOLE | OVERSIZED | FRACTION), "double")
        .when(contains_only(BOOLEAN), "boolean")
        .otherwise("string")
    )


def explode_typed_rows(
    datasets: DataFrame,
    column_types: Mapping[str, str],
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Explode each dataset's `rows` into records with `row_pos` and typed columns.

    `column_types` maps column names to types. Each column is read from the first header whose
    compact name matches it, or from the first of its `aliases` present in the dataset. Headers are
    matched once per dataset. Missing cells and failed casts are null, and unmapped cells are
    collected in `other_cells`.
    """
    passthrough_cols = [
        name for name in datasets.columns if name not in ("headers", "rows")
    ]
    positions = {}
    for name in column_types:
        candidates = (aliases or {}).get(name, [name.replace("_", "")])
        matches = [
            nullif(array_position("names", header), lit(0)) for header in candidates
        ]
        positions[f"{name}_at"] = coalesce(*matches).cast("int")

    typed_cols = [
        cast_cell(try_element_at("cells", f"{name}_at"), data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    header_cell_pairs = transform(
        "headers",
        lambda header, i: struct(header.alias("header"), get("cells", i).alias("cell")),
    )
    other_cells = F.filter(
        header_cell_pairs, lambda _, i: ~array_contains("taken", i + 1)
    )
    return (
        datasets.withColumn("names", compact_names(col("headers")))
        .withColumns(positions)
        .withColumn("taken", array_compact(array(*positions)))
        .select("*", posexplode("rows").alias("row_pos", "cells"))
        .select(
            *passthrough_cols, "row_pos", *typed_cols, other_cells.alias("other_cells")
        )
    )
