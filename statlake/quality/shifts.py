"""Change detection: change points in coverage, and distribution shifts between seasons.

Both jobs first aggregate the stored rows to counts, by day or by value, then run exact methods.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    when,
)

from statlake.functions.catalog import expects_every_game, start_year
from statlake.operators.joins import (
    GAME_KEY,
    flag_games,
    join_around_hot_keys,
    join_lookup,
)
from statlake.operators.ordering import with_range_slices
from statlake.operators.sizing import small_tasks
from statlake.quality.soundness import STORED_TABLE_KEYS, latest_collections
from statlake.sources.folders import TablePaths
from statlake.sources.schemas import (
    ENDPOINTS_SCHEMA,
    GAME_STATS_SCHEMA,
    MASTER_GAMES_SCHEMA,
)

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIODS_SCHEMA = """
    endpoint_name string, league_name string, first_date date, last_date date, games bigint,
    covered bigint, kind string"""

COUNT_COLUMNS = ["points", "rebounds", "assists", "turnovers"]
MEASURE_COLUMNS = ["rating"]

# Critical value of the scaled two-sample KS statistic at a significance level of about 0.001.
KS_CRITICAL_VALUE = 1.95


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def find_optimal_boundaries(games: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Return each period's start index in the minimum-cost segmentation, then the number of days.

    A period's cost is the negative log-likelihood of its games under its own coverage rate, plus a
    penalty of ln(total games + 1). The search is exact. It uses PELT pruning (Killick et al., 2012)
    and skips boundaries between days with the same rate, where a split cannot lower the cost.
    """
    rate_changed = covered[1:] * games[:-1] != covered[:-1] * games[1:]
    boundaries = np.flatnonzero(np.concatenate([[True], rate_changed, [True]]))
    cum_games, cum_covered = (
        np.append(0, np.cumsum(daily))[boundaries] for daily in (games, covered)
    )
    penalty = math.log(cum_games[-1] + 1)

    min_cost = np.zeros(len(boundaries))
    last_start = np.zeros(len(boundaries), int)
    starts = np.array([0])
    for stop in range(1, len(boundaries)):
        n = cum_games[stop] - cum_games[starts]
        hits = cum_covered[stop] - cum_covered[starts]
        costs = min_cost[starts] + _x_log_x(n) - _x_log_x(hits) - _x_log_x(n - hits)
        min_cost[stop], last_start[stop] = costs.min() + penalty, starts[costs.argmin()]
        starts = np.append(starts[costs <= min_cost[stop]], stop)

    best_path = [len(boundaries) - 1]
    while best_path[-1]:
        best_path.append(last_start[best_path[-1]])
    return boundaries[best_path[::-1]]


def _segment_coverage_periods(days: pa.Table) -> pa.Table:
    days = days.sort_by("game_date")
    games, covered = days["games"].to_numpy(), days["covered"].to_numpy()
    boundaries = find_optimal_boundaries(games, covered)
    first_days = days.take(boundaries[:-1])
    games, covered = (
        np.add.reduceat(daily, boundaries[:-1]) for daily in (games, covered)
    )
    gap_kind = np.where(np.cumsum(covered) > 0, "outage", "not_started")
    return pa.table(
        {
            "endpoint_name": first_days["endpoint_name"],
            "league_name": first_days["league_name"],
            "first_date": first_days["game_date"],
            "last_date": days["game_date"].take(boundaries[1:] - 1),
            "games": games,
            "covered": covered,
            "kind": np.where(covered > 0, "collected", gap_kind),
        }
    )


def coverage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each high-priority endpoint's history, per league, into periods of constant coverage.

    A period with covered games is `collected`. A period with none is `not_started` before the first
    covered game and an `outage` after it. The penalty keeps random misses from forming their own
    periods. Games without a date are excluded. Each group has one row per game day, so the number
    of days bounds its size.
    """
    paths = TablePaths(spark, data_dir)
    catalog = spark.read.schema(ENDPOINTS_SCHEMA).parquet(*paths["endpoints"])
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    game_stats = spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])

    endpoints = [
        row.endpoint_name for row in catalog.filter(expects_every_game()).collect()
    ]
    games = (
        master_games.dropna(subset=["game_id", "game_date"])
        .groupBy(*GAME_KEY)
        .agg(F.max("game_date").alias("game_date"))
    )
    return (
        flag_games(games, endpoints, stored=game_stats.filter(col("dataset") == "a"))
        .groupBy("endpoint_name", "league_name", "game_date")
        .agg(F.count("*").alias("games"), count_if("stored").alias("covered"))
        .groupBy("endpoint_name", "league_name")
        .applyInArrow(_segment_coverage_periods, PERIODS_SCHEMA)
    )


def compute_ks_distances(
    counts: DataFrame, test_keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov `distance` for each `test_keys` group.

    `counts` has one row per test and value, with the two samples' counts in `own` and `other`.
    `test_keys` must include the sample sizes, `value_count` and `previous_count`. Values are range
    partitioned so that no task sorts a whole sample, and only totals are carried across slices.
    """
    sliced = with_range_slices(counts, [*test_keys, *value_cols])
    across_slices = Window.partitionBy(*test_keys).orderBy("slice")
    offset_cols = (
        (F.sum(side).over(across_slices) - col(side)).alias(f"{side}_before")
        for side in ("own", "other")
    )
    slice_offsets = (
        sliced.groupBy(*test_keys, "slice")
        .agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
        .select(*test_keys, "slice", *offset_cols)
        .checkpoint()
    )
    within_slice = Window.partitionBy(*test_keys, "slice").orderBy(*value_cols)
    own_cdf = (col("own_before") + F.sum("own").over(within_slice)) / col("value_count")
    other_cdf = (col("other_before") + F.sum("other").over(within_slice)) / col(
        "previous_count"
    )
    return (
        join_lookup(sliced, slice_offsets, [*test_keys, "slice"], "inner")
        .withColumn("gap", F.abs(own_cdf - other_cdf))
        .groupBy(*test_keys)
        .agg(F.max("gap").alias("distance"))
    )


def season_distribution_shifts(
    spark: SparkSession, data_dir: str, *, critical_value: float = KS_CRITICAL_VALUE
) -> DataFrame:
    """Compare each metric's distribution in a season with the previous season's, using a KS test.

    A change of unit or definition is flagged as `shifted` even if the mean is unchanged. A sample
    is a column's finite values in one table and season, from each game's latest collection, and is
    compared with the most recent earlier sample. Games with no season in master_games are excluded.
    """
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )
    _, stats = latest_collections(
        spark.read.schema(GAME_STATS_SCHEMA).parquet(*paths["game_stats"])
    )

    # Keep counts as integers, since doubles lose precision for very large values.
    zero_count = lit(0).cast("bigint")
    zero_measure = lit(0.0)
    metrics = [(name, col(name), zero_measure) for name in COUNT_COLUMNS]
    metrics += [(name, zero_count, col(name)) for name in MEASURE_COLUMNS]
    metric_structs = [
        struct(
            lit(name).alias("column_name"),
            count.alias("whole"),
            measure.alias("fraction"),
        )
        for name, count, measure in metrics
    ]
    seasons = master_games.groupBy(*GAME_KEY).agg(
        F.max(start_year(col("season"))).alias("year")
    )
    # Build the join's hash table from the games to avoid sorting the much larger stats side.
    seasons = seasons.dropna().hint("shuffle_hash")
    series_keys = [*STORED_TABLE_KEYS, "column_name"]
    value_cols = ["whole", "fraction"]
    with small_tasks(spark):
        stats = stats.select(
            *STORED_TABLE_KEYS, "game_id", *COUNT_COLUMNS, *MEASURE_COLUMNS
        ).checkpoint()
        histograms = (
            join_around_hot_keys(stats, seasons, GAME_KEY, "inner")
            .select(*STORED_TABLE_KEYS, "year", inline(array(*metric_structs)))
            .filter(isnotnull("whole") & (F.abs("fraction") < math.inf))
            .groupBy(*series_keys, "year", *value_cols)
            .count()
            .checkpoint()
        )

    # Each sample is used in two tests: against the previous and the next season with a sample.
    by_year = Window.partitionBy(*series_keys).orderBy("year")
    sample = struct("year", "size")
    tests = [
        struct(
            later["year"].alias("start_year"),
            earlier["year"].alias("previous_year"),
            later["size"].alias("value_count"),
            earlier["size"].alias("previous_count"),
        )
        for earlier, later in (
            (lag(sample).over(by_year), sample),
            (sample, lead(sample).over(by_year)),
        )
    ]
    samples = (
        histograms.groupBy(*series_keys, "year")
        .agg(F.sum("count").alias("size"))
        .select(*series_keys, "year", array(*tests).alias("tests"))
        .checkpoint()
    )
    test_keys = [
        *series_keys,
        "start_year",
        "previous_year",
        "value_count",
        "previous_count",
    ]
    is_current = col("year") == col("start_year")
    counts = (
        join_lookup(histograms, samples, [*series_keys, "year"], "inner")
        .select("*", inline("tests"))
        .dropna(subset=["start_year", "previous_year"])
        .groupBy(*test_keys, *value_cols)
        .agg(
            F.sum(when(is_current, col("count")).otherwise(0)).alias("own"),
            F.sum(when(is_current, 0).otherwise(col("count"))).alias("other"),
        )
    )
    threshold = critical_value * sqrt(
        1 / col("value_count") + 1 / col("previous_count")
    )
    return compute_ks_distances(counts, test_keys, value_cols).withColumn(
        "shifted", col("distance") > threshold
    )
