"""The skew-resistant operators return the same rows as the standard operations they replace."""

import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from statlake.operators import joins, ordering
from tests.tables import to_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def entries():
    """Return sorted (owner, place, value) rows, skewed to one owner with a run spanning slices."""
    rng = random.Random(1)
    rows = [
        ("hot", pos, 7 if 40 < pos < 260 else rng.randrange(3)) for pos in range(300)
    ]
    rows += [(owner, pos, rng.randrange(2)) for owner in "az" for pos in range(20)]
    return sorted([*rows, ("single", 0, 0)])


@pytest.fixture
def shuffled(spark, entries):
    rows = random.Random(2).sample(entries, len(entries))
    return spark.createDataFrame(rows, "owner string, place int, value int")


def group_by_owner(entries):
    return [list(rows) for _, rows in groupby(entries, key=lambda row: row[0])]


def test_range_slices_split_a_skewed_group(shuffled, entries):
    slice_counts_df = (
        ordering.with_range_slices(shuffled, ["owner", "place"])
        .groupBy("slice")
        .count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < len(entries) / 3


def test_number_all_rows(shuffled, entries):
    numbered_df = ordering.number_all_rows(shuffled, ["owner", "place"], "n", 10)
    assert to_multiset(numbered_df) == to_multiset(
        (*row, n) for n, row in enumerate(entries, start=10)
    )
    assert ordering.number_all_rows(shuffled.limit(0), ["owner"], "n", 1).count() == 0


def test_number_rows(shuffled, entries):
    expected = [
        (*row, n)
        for rows in group_by_owner(entries)
        for n, row in enumerate(rows[::-1], 1)
    ]
    order_by = [desc("place")]
    assert to_multiset(
        ordering.number_rows(shuffled, ["owner"], order_by, "n")
    ) == to_multiset(expected)


def test_runs_continue_across_slices(shuffled, entries):
    expected = []
    for rows in group_by_owner(entries):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for n, run in enumerate(runs, start=1):
            previous_value = runs[n - 2][0][2] if n > 1 else None
            owner, start_pos, value = run[0]
            expected.append(
                (
                    owner,
                    n,
                    value,
                    len(run),
                    (start_pos,),
                    (run[-1][1],),
                    previous_value,
                    n == len(runs),
                )
            )
    sliced_df = ordering.with_range_slices(shuffled, ["owner", "place"])
    assert to_multiset(
        ordering.collapse_runs(sliced_df, ["owner"], ["place"], "value")
    ) == to_multiset(expected)


def test_min_following_skips_all_null_slices(shuffled, entries):
    sliced_df = shuffled.withColumn("slice", floor(col("place") / 8))
    zero_pos = when(col("value") == 0, col("place"))
    result_df = ordering.with_min_following(
        sliced_df, ["owner"], ["place"], zero_pos, "next"
    )
    assert to_multiset(result_df.drop("slice")) == to_multiset(
        (
            *row,
            min((pos for _, pos, value in rows[n + 1 :] if value == 0), default=None),
        )
        for rows in group_by_owner(entries)
        for n, row in enumerate(rows)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_matches_standard_join(spark, how):
    keys = [1] * 50 + [None] * 40 + [9] * 30 + [2, 3, 3, 4]
    skewed_df = spark.createDataFrame(list(zip(keys)), "id bigint")
    lookup_rows = [(1, "a"), (3, "b"), (5, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "id int, text string")
    expected = to_multiset(skewed_df.join(lookup_df, "id", how))
    assert (
        to_multiset(
            joins.join_around_hot_keys(
                skewed_df, lookup_df, ["id"], how, hot_key_rows=10
            )
        )
        == expected
    )


@pytest.mark.parametrize("counted_in", [None, "count"])
def test_hot_key_rows_stay_distributed_across_partitions(spark, counted_in):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(0, 3000, 1, 6).select(join_key.alias("key"))
    lookup_df = skewed_df.groupBy("key").count().hint("merge")
    joined_df = joins.join_around_hot_keys(
        skewed_df, lookup_df, ["key"], "left", hot_key_rows=100, counted_in=counted_in
    )
    hot_rows_per_partition = Counter(
        row[1]
        for row in joined_df.select("key", spark_partition_id()).collect()
        if row[0] < 0
    )
    assert len(hot_rows_per_partition) == 6


def test_finds_missing_games_when_endpoints_exceed_one_64_bit_mask(spark):
    endpoints = [f"E{n}" for n in range(130)]
    stored_keys = {("E0", "1"), ("E63", "1"), ("E64", "2"), ("E129", "2")}
    schema = "league_name string, dataset string, endpoint_name string, game_id string"
    stats_df = spark.createDataFrame(
        [("Apex", "a", *key) for key in stored_keys] * 2, schema
    )
    games_df = stats_df.select("league_name", "game_id").distinct()
    flagged_df = joins.flag_games(games_df, endpoints, stored=stats_df)
    missing_df = flagged_df.filter(~col("stored")).select("endpoint_name", "game_id")
    assert to_multiset(missing_df) == to_multiset(
        set(product(endpoints, "12")) - stored_keys
    )
