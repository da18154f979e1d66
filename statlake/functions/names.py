"""Column name normalization and dataset naming.

Headers arrive as data in API responses, so they are normalized with column expressions. There are
three naming styles: *plain* for matching headers, *compact* as written by the legacy loaders, and
*canonical* as written by this library.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    char,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    str_to_map,
    transform,
    translate,
    try_element_at,
    when,
)

# SQL keywords that occur as headers. They are stored with a `_field` suffix.
RESERVED_WORDS = [
    "from",
    "order",
    "group",
    "select",
    "where",
    "having",
    "union",
    "user",
]

# Maps request keys to their canonical column names. Headers match with or without the underscore,
# and with or without a `_nullable` suffix.
KEY_NAMES = {
    "league_id": "league_id",
    "team_id": "team_id",
    "player_id": "player_id",
    "game_id": "game_id",
    "season": "season",
    "season_id": "season",
    "season_type": "seasontype",
}

# Java's POSIX character classes are ASCII-only and match 10x faster than explicit ranges.
NON_ALPHANUMERIC_PATTERN = r"\P{Alnum}"


def plain_name(header: Column) -> Column:
    """Strip everything but ASCII letters and digits from a header and lowercase it."""
    return lower(regexp_replace(header, NON_ALPHANUMERIC_PATTERN, ""))


def _rename_reserved_words(name: Column) -> Column:
    return (
        when(name == "to", "turnovers")
        .when(name.isin(RESERVED_WORDS), concat(name, lit("_field")))
        .otherwise(name)
    )


def compact_names(headers: Column) -> Column:
    """Convert headers to plain names, renaming `to` to `turnovers` and suffixing SQL keywords."""
    return transform(transform(headers, plain_name), _rename_reserved_words)


def canonical_names(headers: Column) -> Column:
    """Convert an array of headers to unique canonical names; the dropped `rank` maps to null.

    Request key aliases are standardized, ID columns keep their underscores, other names are
    reduced to letters and digits, and SQL keywords are renamed. Duplicate names get the first
    unused numeric suffix (`_1`, `_2`, ...).
    """
    aliases = {
        variant + suffix: canonical_name
        for key, canonical_name in KEY_NAMES.items()
        for variant in (key, key.replace("_", ""))
        for suffix in ("", "_nullable")
    }
    alias_map = str_to_map(lit(",".join(map(":".join, aliases.items()))))

    def lower_ascii(header: Column) -> Column:
        return translate(header, string.ascii_uppercase, string.ascii_lowercase)

    def normalize(name: Column) -> Column:
        keeps_underscores = (
            name.contains("_id") | name.endswith("id") | (name == "data_collected_date")
        )
        return coalesce(
            try_element_at(alias_map, name),
            when(keeps_underscores, regexp_replace(name, r"\W", "")),
            regexp_replace(name, NON_ALPHANUMERIC_PATTERN, ""),
        )

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = transform(acc, lambda _, index: concat_ws("_", name, index + 1))
        first_unused = get(array_except(candidates, acc), 0)
        is_duplicate = array_contains(acc, name)
        return array_append(acc, when(is_duplicate, first_unused).otherwise(name))

    def suffix_duplicates(names: Column) -> Column:
        has_duplicates = size(array_distinct(names)) < size(names)
        unique_names = aggregate(
            names, array().cast("array<string>"), append_unique_name
        )
        return when(has_duplicates, unique_names).otherwise(names)

    names = headers
    for step in (
        lower_ascii,
        normalize,
        _rename_reserved_words,
        lambda name: when(name != "rank", name),
    ):
        names = transform(names, step)
    # Wrap in a single-element array so `names` is evaluated once despite multiple references.
    return transform(array(names), suffix_duplicates)[0]


def nullify_duplicates(names: Column) -> Column:
    """Replace all but the first occurrence of each name with null, preserving array positions."""

    def keep_first_occurrences(arr: Column) -> Column:
        return transform(
            arr, lambda name, index: when(array_position(arr, name) == index + 1, name)
        )

    return transform(array(names), keep_first_occurrences)[0]


def dataset_suffix(position: Column) -> Column:
    """Convert a zero-based position to a spreadsheet-style suffix: a to z, aa, ab, ..."""
    letters = []
    offset = 0
    for place in range(5):
        digit = floor((position - offset) / 26**place) % 26
        letters.insert(0, when(position >= offset, char(digit + ord("a"))))
        offset += 26 ** (place + 1)
    return when(position.isNotNull(), concat_ws("", *letters))
