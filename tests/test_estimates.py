"""Tests that approximate queries stay within their documented error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from statlake.calls.traffic import approx_latency_percentiles
from statlake.plans.workload import approx_missing_games
from statlake.quality.soundness import approx_distinct_keys
from statlake.sources.folders import TablePaths
from statlake.sqltext import load_sql
from tests.oracle import run_duckdb
from tests.tables import to_multiset, endpoint, read_stored_table


@pytest.fixture(params=["awkward", "generated"])
def folder(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    _, exact = run_duckdb(
        """SELECT league_name, endpoint_name, dataset, count(*), count(DISTINCT game_id),
                  count(DISTINCT player_id), count(DISTINCT player_id || ' ' || game_id)
           FROM game_stats GROUP BY ALL""",
        folder,
    )
    estimates = approx_distinct_keys(spark, folder).collect()
    for estimated, expected in zip(sorted(estimates), sorted(exact), strict=True):
        assert estimated[:4] == expected[:4]
        assert estimated[4:] == pytest.approx(expected[4:], rel=0.05)


def make_game_stats(spark, start, end):
    """Build one Box endpoint row per ID in [start, end), used as both game and player ID."""
    return spark.range(start, end, 1, 1).select(
        lit("Apex").alias("league_name"),
        lit("Box").alias("endpoint_name"),
        lit("a").alias("dataset"),
        col("id").cast("string").alias("game_id"),
        col("id").alias("player_id"),
    )


def test_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    df = make_game_stats(spark, 0, 100_000)
    df.write.parquet(f"{tmp_path}/once/game_stats.parquet")
    df.union(df).repartition(5).write.parquet(f"{tmp_path}/twice/game_stats.parquet")
    baseline_df, duplicated_df = (
        approx_distinct_keys(spark, f"{tmp_path}/{name}") for name in ("once", "twice")
    )
    assert baseline_df.first()[4:] == duplicated_df.first()[4:]


def test_summary_error_stays_one_sided_when_reused_extended_and_resized(
    spark, collection
):
    folder = collection(endpoints=[endpoint("Box", "game_id")])
    make_game_stats(spark, 0, 100_000).write.parquet(f"{folder}/master_games.parquet")

    block_counts = []
    for start, end in ((0, 10_000), (10_000, 20_000), (20_000, 60_000)):
        load_path = TablePaths(spark, folder).new_load("game_stats", "append")
        make_game_stats(spark, start, end).write.parquet(load_path)
        missing_df = approx_missing_games(spark, folder, folder)
        min_id, missing_count = missing_df.agg(
            F.min(col("game_id").cast("int")), count("*")
        ).first()
        assert min_id >= end
        assert missing_count >= (100_000 - end) * 0.998
        block_counts.append(
            read_stored_table(spark, "stored_games_summary", folder).first().block_count
        )
    assert block_counts[0] == block_counts[1] < block_counts[2]

    summary_paths = TablePaths(spark, folder)["stored_games_summary"]
    assert approx_missing_games(spark, folder, folder).count() == missing_count
    assert TablePaths(spark, folder)["stored_games_summary"] == summary_paths

    empty_snapshot_path = TablePaths(spark, folder).new_load("game_stats", "snapshot")
    make_game_stats(spark, 0, 0).write.parquet(empty_snapshot_path)
    assert approx_missing_games(spark, folder, folder).count() == 100_000


def test_approx_missing_games_excludes_stored_games_and_has_high_recall(spark, folder):
    _, assignments = run_duckdb(
        load_sql("statlake.plans", "assign_work_round_robin"), folder
    )
    exact = to_multiset(row[:3] for row in assignments)
    missing_df = approx_missing_games(spark, folder)
    approximate = to_multiset(missing_df)
    assert not approximate - exact
    assert (exact - approximate).total() <= max(5, 0.02 * exact.total())
    assert not any("game_stats" in path for path in missing_df.inputFiles())


def test_percentiles_are_within_rank_error_bound(spark, folder):
    _, groups = run_duckdb(
        """SELECT endpoint_name, error_message IS NOT NULL, list(elapsed_ms ORDER BY elapsed_ms)
           FROM (SELECT DISTINCT * FROM api_responses) WHERE elapsed_ms IS NOT NULL GROUP BY ALL""",
        folder,
    )
    estimates = approx_latency_percentiles(spark, folder).collect()
    for row, (name, failed, times) in zip(
        sorted(estimates), sorted(groups), strict=True
    ):
        assert (*row[:3], row.max_ms) == (name, failed, len(times), times[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:6], strict=True):
            ranks = range(
                bisect.bisect_left(times, value) + 1, bisect.bisect(times, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(times)) for rank in ranks)
                <= 0.005 * len(times) + 1
            )
