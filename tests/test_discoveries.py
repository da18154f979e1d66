"""Tests for record linkage, change points, distribution shifts and key discovery."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from statlake.plans.backlog import missing_games_in_seasons
from statlake.quality import dependencies
from statlake.quality.dependencies import (
    CANDIDATE_COLUMNS,
    discover_table_keys,
    find_dependencies,
)
from statlake.quality.linkage import repair_game_ids
from statlake.quality.shifts import (
    find_optimal_boundaries,
    coverage_change_points,
    season_distribution_shifts,
)
from statlake.sources.folders import ensure_checkpoint_dir
from statlake.sqltext import load_sql
from tests.oracle import run_duckdb
from tests.tables import (
    list_all_paths,
    to_multiset,
    endpoint,
    stopped_before_writing,
    read_stored_table,
)

APEX = {"league_name": "Apex"}
BOX_ROW = dict(APEX, endpoint_name="Box", dataset="a")


def test_corrupted_game_ids_are_repaired_and_no_longer_missing(spark, collection):
    rng = random.Random(1)
    games = [f"03224{number:08d}" for number in rng.sample(range(3000), 300)]
    # Synthetic ID corruptions.
    corruptions = [
        lambda game, pos: f"  {game} ",
        lambda game, pos: game.lstrip("0"),
        lambda game, pos: f"G-{game[4:]}",
        lambda game, pos: f"{game[:pos]}O{game[pos + 1 :]}",
        lambda game, pos: game[:pos] + game[pos + 1 :],
        lambda game, pos: f"{game[:pos]}7{game[pos:]}",
    ]
    bad_ids = [
        corruptions[n % 6](game, rng.randrange(13)) for n, game in enumerate(games)
    ]
    folder = collection(
        endpoints=[endpoint("Box", "game_id")],
        master_games=[dict(APEX, game_id=game, season="2024-25") for game in games],
        game_stats=[
            dict(BOX_ROW, game_id=bad_id, remark=game)
            for bad_id, game in zip(bad_ids, games)
        ],
    )
    paths_before = list_all_paths(folder)
    report = repair_game_ids(spark, folder, folder, report_only=True).collect()
    assert list_all_paths(folder) == paths_before
    assert {row.verdict for row in report} == {"linked", "ambiguous"}

    with stopped_before_writing("game_stats"):
        repair_game_ids(spark, folder, folder)
    repair_game_ids(spark, folder, folder)
    rows = read_stored_table(spark, "game_stats", folder).collect()
    repaired = [row for row in rows if row.game_id not in bad_ids]
    assert len(rows) == 300 and len(repaired) >= 270
    assert all(row.game_id == row.remark for row in repaired)
    assert read_stored_table(spark, "game_id_links", folder).count() == len(repaired)
    assert missing_games_in_seasons(spark, folder).count() == 300 - len(repaired)
    assert (
        repair_game_ids(spark, folder, folder).filter("verdict = 'linked'").count() == 0
    )


def compute_segmentation_cost(games, covered, boundaries):
    def x_log_x(count):
        return count * math.log(count or 1)

    segments = [(sum(games[a:b]), sum(covered[a:b])) for a, b in pairwise(boundaries)]
    fit_cost = sum(
        x_log_x(n) - x_log_x(hits) - x_log_x(n - hits) for n, hits in segments
    )
    return fit_cost + len(segments) * math.log(sum(games) + 1)


def test_optimal_segmentation_cost_matches_brute_force():
    rng = np.random.default_rng(2)
    for days in [1, 2, *[9] * 60]:
        games = rng.integers(1, 12, days)
        covered = rng.binomial(
            games, np.repeat(rng.choice([0, 0.5, 0.9, 1], 5), 2)[:days]
        )
        candidates = (
            cuts for n in range(days) for cuts in combinations(range(1, days), n)
        )
        min_cost = min(
            compute_segmentation_cost(games, covered, [0, *cuts, days])
            for cuts in candidates
        )
        assert compute_segmentation_cost(
            games, covered, find_optimal_boundaries(games, covered)
        ) == pytest.approx(min_cost)


def test_change_points_detect_coverage_start_and_outage_despite_noise(
    spark, collection
):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(200)]
    games = [(f"{n}-{slot}", n) for n in range(200) for slot in range(4)]
    collected = [
        game
        for i, (game, n) in enumerate(games)
        if n >= 40 and not 120 <= n < 130 and i % 37
    ]
    folder = collection(
        endpoints=[endpoint("Box", "game_id"), endpoint("Plays", "game_id")],
        master_games=[dict(APEX, game_id=game, game_date=days[n]) for game, n in games]
        * 2,
        game_stats=[dict(BOX_ROW, game_id=game) for game in collected] * 2,
    )
    periods_df = coverage_change_points(spark, folder).drop("league_name", "covered")
    assert to_multiset(periods_df) == to_multiset(
        [
            ("Box", days[0], days[39], 160, "not_started"),
            ("Box", days[40], days[119], 320, "collected"),
            ("Box", days[120], days[129], 40, "outage"),
            ("Box", days[130], days[199], 280, "collected"),
            ("Plays", days[0], days[199], 800, "not_started"),
        ]
    )


def test_only_injected_unit_change_is_flagged_as_shift(
    spark, collection, many_partitions
):
    rng = random.Random(3)
    samples = {
        year: [round(rng.gauss(0.5, 0.1), 2) * scale for _ in range(size)]
        for year, size, scale in [(2019, 300, 1), (2021, 250, 1), (2022, 200, 100)]
    }
    samples[2023] = samples[2022] * 3
    rows = [
        dict(BOX_ROW, game_id=str(year), player_id=player, rating=value)
        for year, values in samples.items()
        for player, value in enumerate([*values, None, math.nan, -math.inf])
    ]
    folder = collection(
        master_games=[
            dict(APEX, game_id=str(year), season=str(year)) for year in samples
        ],
        game_stats=rows * 2,
    )

    def ks_statistic(first, second):
        def ecdf(values, threshold):
            return sum(value <= threshold for value in values) / len(values)

        return max(abs(ecdf(first, x) - ecdf(second, x)) for x in {*first, *second})

    actual = sorted(
        row[4:] for row in season_distribution_shifts(spark, folder).collect()
    )
    assert actual == [
        (year, prev_year, len(curr), len(prev), ks_statistic(curr, prev), year == 2022)
        for (prev_year, prev), (year, curr) in pairwise(samples.items())
    ]


def brute_force_dependencies(rows, columns):
    """Yield minimal keys and functional dependencies from each column subset's distinct count."""

    def normalize(value):
        return repr(value + 0.0 if isinstance(value, float) else value)

    values = {name: [normalize(row[name]) for row in rows] for name in sorted(columns)}
    varying = [name for name in values if len(set(values[name])) > 1]
    subsets = (
        cols for size in range(len(varying) + 1) for cols in combinations(varying, size)
    )
    distinct_counts = {
        cols: len(set(zip(*map(values.get, cols)))) or 1 for cols in subsets
    }

    def determines(lhs, rhs):
        return distinct_counts[lhs] == distinct_counts[tuple(sorted({*lhs, rhs}))]

    for lhs in filter(None, distinct_counts):
        lhs_subsets = list(combinations(lhs, len(lhs) - 1))
        if distinct_counts[lhs] < len(rows):
            for rhs in set(varying) - set(lhs):
                if determines(lhs, rhs) and not any(
                    determines(cols, rhs) for cols in lhs_subsets
                ):
                    yield "dependency", ",".join(lhs), rhs
        elif all(distinct_counts[cols] < len(rows) for cols in lhs_subsets):
            yield "key", ",".join(lhs), None


@pytest.mark.parametrize("tables", ["awkward", "generated"])
def test_keys_and_dependencies_match_brute_force(spark, awkward_dir, data_root, tables):
    folder = awkward_dir if tables == "awkward" else str(data_root / "sf0.001")
    latest_sql = (
        f"WITH {load_sql('statlake.sources', 'latest_collections')} FROM latest_rows"
    )
    (columns, rows), by_table = run_duckdb(latest_sql, folder), defaultdict(list)
    for row in (dict(zip(columns, values)) for values in rows):
        by_table[row["league_name"], row["endpoint_name"], row["dataset"]].append(row)
    expected = [
        (*table, *constraint)
        for table, table_rows in by_table.items()
        for constraint in brute_force_dependencies(table_rows, CANDIDATE_COLUMNS)
    ]
    assert len(expected) > 100 and to_multiset(
        discover_table_keys(spark, folder)
    ) == to_multiset(expected)


@pytest.mark.parametrize("cluster_rows", [1, 5, 100])
def test_dependency_search_is_exact_without_neighbour_sampling(
    spark, monkeypatch, cluster_rows
):
    def discard_batches(batches):
        return iter(list(batches)[:0])

    monkeypatch.setattr(dependencies, "_neighbour_agreements", discard_batches)
    rng = random.Random(4)
    columns = ["a", "b", "c", "d"]
    rows = [
        dict(
            name="t",
            a=n % 5,
            b=n // 5,
            c=[None, math.nan, 1.0][n % 5 % 3],
            d=rng.randrange(9),
        )
        for n in range(40)
    ]
    ensure_checkpoint_dir(spark)
    df = spark.createDataFrame([*rows, dict(rows[0], name="one row")])
    actual_df = find_dependencies(
        df, ["name"], columns, cluster_rows=cluster_rows
    ).drop("name")
    assert to_multiset(actual_df) == to_multiset(
        brute_force_dependencies(rows, columns)
    )


def test_column_sets_share_anchors_and_avoid_low_cardinality_columns():
    masks = [0b0011, 0b0111, 0b1011, 0b1001, 0b0001]
    mean_cluster_sizes = [5000.0, 20.0, 1.0, 2.0]
    assert dependencies.choose_anchor_columns(
        masks, mean_cluster_sizes, cluster_rows=1000
    ) == [
        (1, [0b0011, 0b0111, 0b1011]),
        (3, [0b1001]),
        (0, [0b0001]),
    ]


def test_clusters_are_not_split_across_batches():
    batches = (
        pa.record_batch({"cluster": ids}) for ids in ([1, 2], [2, 2], [2, 3], [4])
    )
    aligned = [
        batch["cluster"].to_pylist()
        for batch in dependencies._align_batches_to_clusters(batches)
    ]
    assert aligned == [[1], [2, 2, 2, 2], [3], [4]]
