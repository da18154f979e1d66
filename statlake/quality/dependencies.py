"""Discover the minimal keys and functional dependencies of every per-game table from its rows.

Two rows that agree on exactly the columns S prove that no subset of S is a key or determines a
column outside S. A few such *agree sets* (`agreements` in the code) therefore prune most of the
2,048 column sets. As in hybrid discovery (Papenbrock and Naumann, 2016), they are first sampled
cheaply from neighbouring rows within each partition. The remaining minimal candidates are then
validated against all rows. A failed candidate yields new agree sets, and the next level is
validated, until all remaining candidates hold.

Rows that agree on a set agree on each of its columns. All sets that share a column, their *anchor*,
can therefore be validated after one shuffle on it, within *clusters* of rows with the same anchor
value. If the rows are already partitioned by a column, sets containing it need no shuffle. Only
clusters that are too large or span partitions fall back to a separate group-by for each set.

The result is exact, barring 64-bit hash collisions. Column sets are represented as bitmasks, and
all tables are searched together.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    array_join,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from statlake.operators.joins import join_lookup
from statlake.operators.sizing import small_tasks, spread
from statlake.quality.soundness import STORED_TABLE_KEYS, latest_collections
from statlake.sources.folders import TablePaths
from statlake.sources.schemas import GAME_STATS_SCHEMA

# Pickle this module's functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_COLUMNS = [
    "game_id",
    "team_id",
    "player_id",
    "action_number",
    "time_played",
    "points",
    "rebounds",
    "assists",
    "turnovers",
    "rating",
    "remark",
]

# Each task holds all 2^n column sets in memory, so the column count must stay small.
MAX_COLUMNS = 16

# Maximum number of rows of a single cluster that a task holds in memory.
CLUSTER_ROWS = 20_000

# Sentinel dependent column index: the set determines the whole row, i.e. it is a key.
WHOLE_ROW_INDEX = -1


def find_minimal_candidates(
    agreements: list[int], varying: int, n_columns: int
) -> list[tuple[int, int]]:
    """Return minimal (set, dependent) pairs over `varying` columns that no agree set refutes."""
    sets = np.arange(1 << n_columns)
    bits = [1 << column for column in range(n_columns)]

    # Bitmask of the columns that each set fails to determine; the sign bit marks a non-key.
    refuted = np.zeros(len(sets), np.int64)
    refuted[agreements] = ~np.array(agreements)
    for bit in bits:
        refuted |= refuted[sets | bit]
    holds = ~refuted

    implied = np.zeros(len(sets), np.int64)
    for bit in bits:
        implied |= np.where(sets & bit, holds[sets ^ bit], 0)
    is_eligible = sets & ~varying == 0
    keys = np.flatnonzero(is_eligible & (holds < 0) & (implied >= 0))
    dependents = np.where(
        is_eligible & (holds >= 0), holds & ~implied & ~sets & varying, 0
    )
    pairs = np.argwhere(dependents[:, None] & bits)
    return [
        *((key, WHOLE_ROW_INDEX) for key in keys.tolist()),
        *map(tuple, pairs.tolist()),
    ]


def choose_anchor_columns(
    sets: list[int],
    mean_cluster_sizes: list[float],
    cluster_rows: int,
    local_anchor: int | None = None,
) -> list[tuple[int, list[int]]]:
    """Greedily cover `sets` with a few anchor columns and return (anchor, covered sets) pairs.

    The rows are already partitioned by `local_anchor`, so it needs no shuffle and is chosen first.
    After that, the column in the most sets is chosen among those with small enough mean clusters.
    """
    assignments = []
    while sets:
        candidates = [
            (
                column != local_anchor,
                max(4 * mean, cluster_rows),
                -len(covered),
                mean,
                column,
                covered,
            )
            for column, mean in enumerate(mean_cluster_sizes)
            if (covered := [mask for mask in sets if mask >> column & 1])
        ]
        *_, anchor, anchored_sets = min(candidates)
        assignments.append((anchor, anchored_sets))
        sets = [mask for mask in sets if not mask >> anchor & 1]
    return assignments


def _align_batches_to_clusters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no `cluster` spans two batches. Each cluster's rows must be contiguous."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        clusters = batch["cluster"].to_numpy()
        if last_cluster_start := int(np.argmax(clusters == clusters[-1])):
            yield batch[:last_cluster_start]
        remainder = [batch[last_cluster_start:]]
    yield from remainder


def _cluster_agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the agree sets of neighbouring rows that match on one of their anchor's `sets`."""
    for batch in _align_batches_to_clusters(batches):
        fingerprints = (
            batch["fingerprints"].flatten().to_numpy().reshape(len(batch), -1)
        )
        bits = 1 << np.arange(fingerprints.shape[1])
        hash_multipliers = (
            np.random.default_rng(0).integers(1 << 62, size=len(bits)) * 2 + 1
        )
        boundaries = np.flatnonzero(np.diff(batch["search"].to_numpy())) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            rows = fingerprints[start:end]
            agreement_masks = []
            for column_set in batch["sets"][start].as_py():
                keys = rows @ np.where(bits & column_set, hash_multipliers, 0)
                order = np.argsort(keys)
                ties = np.flatnonzero(np.diff(keys[order]) == 0)
                agreement_masks.append(
                    (rows[order[ties]] == rows[order[ties + 1]]) @ bits
                )
            agreements = np.unique(np.concatenate(agreement_masks))
            table_keys = batch["table"].take(np.full(len(agreements), start))
            yield pa.record_batch({"table": table_keys, "agreement": agreements})


def _neighbour_agreements(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sample agree sets per `table` from neighbouring rows in several sort orders of each batch."""
    for batch in batches:
        tables, *columns = (column.to_numpy() for column in batch.columns[1:])
        for offset in range(len(columns)):
            order = np.lexsort([*columns[offset:], *columns[:offset], tables])
            matches = (values[order[1:]] == values[order[:-1]] for values in columns)
            masks = sum(
                is_equal.astype(np.int64) << i for i, is_equal in enumerate(matches)
            )
            same_table = np.flatnonzero(tables[order[1:]] == tables[order[:-1]])
            _, unique_idx = np.unique(
                tables[order[same_table]] ^ masks[same_table], return_index=True
            )
            row_idx = same_table[unique_idx]
            table_keys = batch["table"].take(order[row_idx])
            yield pa.record_batch({"table": table_keys, "agreement": masks[row_idx]})


def _null_safe_hash(column: str) -> Column:
    """Hash a column so that two nulls, two NaNs, or zeros of either sign compare equal."""
    return xxhash64(isnull(column), column)


def _constant_columns_mask(
    dtypes: list[tuple[str, str]], grouping_mask: Column
) -> Column:
    """Return a bitmask of the columns that are constant within a group of rows.

    Strings are compared by hash to keep the aggregation buffer fixed-size. The buffer stays empty
    for the columns in `grouping_mask`, which are constant by definition.
    """
    bits = []
    for i, (name, data_type) in enumerate(dtypes):
        value = xxhash64(name) if data_type == "string" else col(name)
        value = when(isnotnull(name) & (getbit(grouping_mask, lit(i)) == 0), value)
        is_constant = F.min(value).eqNullSafe(F.max(value)) & (
            count(value) % count("*") == 0
        )
        bits.append(is_constant.cast("bigint") * (1 << i))
    return reduce(add, bits)


def _replicate_rows_by_anchor(
    rows: DataFrame, tables: DataFrame, anchors: Column
) -> DataFrame:
    """Replicate each row per anchor of its table, adding a `search` id for each (table, anchor)."""
    lookup = tables.select("table", "size", anchors.alias("anchors")).filter(
        size("anchors") > 0
    )
    return (
        join_lookup(rows, lookup, ["table"], "inner")
        .select(*rows.columns, "size", inline("anchors"))
        .withColumn("search", xxhash64("table", "anchor"))
    )


def _validate_column_sets(
    rows: DataFrame, tables: DataFrame, cluster_rows: int, local_anchor: int | None
) -> DataFrame:
    """Return agree sets per `table` that refute every invalid candidate in its `anchors`.

    Clusters of `local_anchor` are validated in their current partition, without a shuffle.
    """
    columns = rows.drop("table").columns
    dtypes = rows.drop("table").dtypes
    fingerprints = [*map(_null_safe_hash, columns)]
    anchor_hashes = (
        when(col("anchor") == i, value) for i, value in enumerate(fingerprints)
    )
    cluster = xxhash64("search", coalesce(*anchor_hashes))

    # To shuffle fewer counts, non-local clusters are counted in buckets averaging a tenth of the
    # limit. Each local cluster gets its own bucket, which counts as large if it spans partitions.
    is_local = col("anchor").eqNullSafe(local_anchor)
    n_buckets = ceil(10 * col("size") / cluster_rows)
    bucket = xxhash64(
        "search", when(is_local, cluster).otherwise(pmod(cluster, n_buckets))
    )
    tagged_rows = rows.withColumn("task", spark_partition_id())
    bucketed = _replicate_rows_by_anchor(
        tagged_rows, tables, col("anchors")
    ).withColumn("bucket", bucket)
    partition_id = when(is_local, col("task"))
    large_buckets = (
        bucketed.groupBy("bucket")
        .agg(
            count("*").alias("count"),
            (F.min(partition_id) < F.max(partition_id)).alias("spans_tasks"),
        )
        .filter((col("count") > cluster_rows) | col("spans_tasks"))
        .select("bucket")
        .checkpoint()
    )

    def get_small_clusters(anchors: Column) -> DataFrame:
        df = _replicate_rows_by_anchor(rows, tables, anchors).withColumn(
            "bucket", bucket
        )
        return join_lookup(df, large_buckets, ["bucket"], "left_anti").select(
            "search", "anchor", *columns
        )

    # Hashes don't compress, so add them after the shuffle, along with each search's table and sets.
    local = F.filter("anchors", lambda entry: entry["anchor"].eqNullSafe(local_anchor))
    shuffled = array_except("anchors", local)
    n_shuffled = tables.agg(F.sum(col("size") * size(shuffled))).first()[0]
    colocated = get_small_clusters(local).union(
        spread(get_small_clusters(shuffled), [cluster], n_shuffled)
    )
    searches = tables.select("table", inline("anchors")).select(
        xxhash64("table", "anchor").alias("search"), "table", "sets"
    )
    agreements = (
        join_lookup(colocated, searches, ["search"], "inner")
        .withColumns({"cluster": cluster, "fingerprints": array(*fingerprints)})
        .select("table", "search", "cluster", "sets", "fingerprints")
        .sortWithinPartitions("search", "cluster")
        .mapInArrow(
            _cluster_agreements,
            f"{rows.select('table').schema.toDDL()}, agreement bigint",
        )
    )
    if large_buckets.isEmpty():
        return agreements

    column_set = col("columns")
    is_in_set = [getbit(column_set, lit(i)) == 1 for i in range(len(columns))]
    return agreements.unionByName(
        join_lookup(bucketed, large_buckets, ["bucket"], "left_semi")
        .withColumn("columns", explode("sets"))
        .groupBy("table", column_set, *map(when, is_in_set, map(col, columns)))
        .agg(
            count("*").alias("size"),
            _constant_columns_mask(dtypes, column_set).alias("agreement"),
        )
        .filter(col("size") > 1)
        .select("table", "agreement")
    )


def find_dependencies(
    rows: DataFrame,
    table_columns: list[str],
    columns: list[str],
    *,
    cluster_rows: int = CLUSTER_ROWS,
    together_by: str | None = None,
) -> DataFrame:
    """Find the minimal keys and functional dependencies among `columns` for each table in `rows`.

    Each result row has the `table_columns`, `kind`, `column_set` and, unless it is a key, the
    `dependent` column. Constant columns and single-row tables are excluded.
    `cluster_rows` bounds memory per task. `together_by` avoids shuffles: it names one of `columns`
    by which each table is already split into small partitions. Neither affects the result.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"At most {MAX_COLUMNS} columns can be searched at once")
    columns, full_mask = sorted(columns), (1 << len(columns)) - 1
    rows = rows.select(struct(*table_columns).alias("table"), *columns).checkpoint()
    dtypes = rows.drop("table").dtypes
    local_anchor = columns.index(together_by) if together_by else None

    @arrow_udf("array<struct<columns bigint, dependent bigint>>")
    def find_candidates(agreements: pa.Array, varying: pa.Array) -> pa.Array:
        tables = zip(agreements.to_pylist(), varying.to_pylist())
        item_type = pa.struct({"columns": pa.int64(), "dependent": pa.int64()})
        return pa.array(
            [find_minimal_candidates(*args, len(columns)) for args in tables],
            pa.list_(item_type),
        )

    @arrow_udf("array<struct<anchor int, sets array<int>>>")
    def assign_anchors(sets: pa.Array, mean_cluster_sizes: pa.Array) -> pa.Array:
        tables = zip(sets.to_pylist(), mean_cluster_sizes.to_pylist())
        item_type = pa.struct({"anchor": pa.int32(), "sets": pa.list_(pa.int32())})
        assignments = [
            choose_anchor_columns(*args, cluster_rows, local_anchor) for args in tables
        ]
        return pa.array(assignments, pa.list_(item_type))

    def refine_candidates(tables: DataFrame, new_agreements: DataFrame) -> DataFrame:
        table_agreements = new_agreements.groupBy("table").agg(
            collect_set("agreement").alias("found")
        )
        return (
            tables.join(table_agreements, "table", "left")
            .select(
                "table",
                "size",
                "varying",
                "mean_clusters",
                array_union("agreements", coalesce("found", array())).alias(
                    "agreements"
                ),
                array_union("tested", "untested").alias("tested"),
            )
            .withColumn("claims", find_candidates("agreements", "varying"))
            .withColumn("untested", array_except("claims.columns", "tested"))
            .withColumn("anchors", assign_anchors("untested", "mean_clusters"))
            .checkpoint()
        )

    empty_array = array().cast("array<bigint>")
    mean_sizes = (
        count("*") / approx_count_distinct(_null_safe_hash(c), 0.2) for c in columns
    )
    tables = (
        rows.groupBy("table")
        .agg(
            count("*").alias("size"),
            _constant_columns_mask(dtypes, lit(0)).alias("constant"),
            array(*mean_sizes).alias("mean_clusters"),
        )
        .filter(col("size") > 1)
        .withColumns(
            {"varying": full_mask - col("constant"), "agreements": array("constant")}
        )
        .withColumns({"tested": empty_array, "untested": empty_array})
    )
    fingerprints = (_null_safe_hash(c).alias(f"{c}_hash") for c in ["table", *columns])
    sampled_agreements = rows.select("table", *fingerprints).mapInArrow(
        _neighbour_agreements,
        f"{rows.select('table').schema.toDDL()}, agreement bigint",
    )
    tables = refine_candidates(tables, sampled_agreements)

    while not (pending := tables.filter(size("untested") > 0)).isEmpty():
        tables = refine_candidates(
            tables, _validate_column_sets(rows, pending, cluster_rows, local_anchor)
        )

    column_names = lit(columns)
    dependent = col("dependent").cast("int")
    column_set = F.filter(column_names, lambda _, i: getbit("columns", i) == 1)
    return tables.select("table.*", inline("claims")).select(
        *table_columns,
        when(dependent == WHOLE_ROW_INDEX, "key").otherwise("dependency").alias("kind"),
        array_join(column_set, ",").alias("column_set"),
        get(column_names, dependent).alias("dependent"),
    )


def discover_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the minimal keys and functional dependencies of each per-game table.

    Uses the distinct rows of each game's latest collection and treats null as a regular value.
    Keys are candidates for a unique index or merge key; dependencies indicate redundancy.
    """
    paths = TablePaths(spark, data_dir)
    _, rows = latest_collections(
        spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    )
    with small_tasks(spark):
        return find_dependencies(
            rows, STORED_TABLE_KEYS, CANDIDATE_COLUMNS, together_by="game_id"
        )
