"""Skew-resistant joins for large tables in which one key may account for a third of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    get,
    getbit,
    lit,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

GAME_KEY = ["league_name", "game_id"]

# Jobs count an aggregate before broadcasting it and fall back to a shuffle above this row count.
MAX_BROADCAST_ROWS = 100_000

MAX_HOT_KEYS = 1_000
HOT_KEY_ROWS = 100_000


def flag_games(
    games: DataFrame, endpoints: Sequence[str], how: str = "left", **sources: DataFrame
) -> DataFrame:
    """Expand distinct `games` to one row per game and `endpoint_name`, with a flag per source.

    A flag such as `stored=game_stats` indicates whether that source has a row for the game and
    endpoint. Null ids never match. With `how="full"`, ids found only in a source are included.

    Each source is reduced, with map-side partial aggregation, to one endpoint bitmask per game.
    Unlike `collect_set`, this aggregate has a fixed size, so it never falls back to sort-based
    aggregation. The much larger cross product of games and endpoints is generated after the join.
    """
    endpoint_names = lit(list(endpoints)).cast("array<string>")
    endpoint_index = col("endpoint_no")
    word_index = shiftright(endpoint_index, 6)
    bit_index = endpoint_index % 64
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    words = range(max(math.ceil(len(endpoints) / 64), 1))
    bitmask = array(*(bit_or(when(word_index == word, bit)) for word in words))

    for flag, source in sources.items():
        game_bitmasks = (
            source.filter(col("endpoint_name").isin(list(endpoints)))
            .withColumn(
                "endpoint_no",
                array_position(endpoint_names, col("endpoint_name")).cast("int") - 1,
            )
            .groupBy(*GAME_KEY)
            .agg(bitmask.alias(flag))
        )
        games = games.join(game_bitmasks, GAME_KEY, how)

    flags = {
        flag: getbit(get(flag, word_index), bit_index).eqNullSafe(1) for flag in sources
    }
    game_endpoints = games.select(
        "*", posexplode(endpoint_names).alias("endpoint_no", "endpoint_name")
    )
    return game_endpoints.withColumns(flags).drop("endpoint_no")


def join_around_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot_key_rows: int = HOT_KEY_ROWS,
    counted_in: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup with one row per join key, without shuffling the hot keys.

    Lookup rows for up to MAX_HOT_KEYS hot keys are broadcast, so the matching rows stay in their
    input partitions. The remaining keys use a regular join, in which no key is both hot and above
    0.1% of the rows. Unlike salting, this also distributes exact duplicates and keeps partitioning
    deterministic across task retries. `how` must be inner, left, semi or anti.

    If the lookup already has a column of row counts per key, pass its name as `counted_in` to
    avoid recounting.
    """
    keys = list(keys)
    # Cast so that equal keys hash identically, even if one side stores them in a narrower type.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))

    if counted_in is None:
        key_counts = rows.groupBy(key_hash.alias("key_hash")).count()
    else:
        key_counts = lookup.select(
            key_hash.alias("key_hash"), col(counted_in).alias("count")
        )
    hot_keys = key_counts.filter(col("count") >= hot_key_rows)
    hot_hashes = [
        row.key_hash for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return rows.join(lookup, keys, how)

    is_hot = key_hash.isin(hot_hashes)
    hot_joined = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return rows.filter(~is_hot).join(lookup, keys, how).unionByName(hot_joined)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a lookup with unique keys, broadcasting all of it if small, or else only hot keys."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_around_hot_keys(rows, lookup, keys, how)
