"""Jobs avoid unnecessary shuffles without changing their results."""

import math
import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from statlake.analysis import history
from statlake.operators import joins
from statlake.quality import dependencies
from statlake.sources.folders import ensure_checkpoint_dir
from statlake.sqltext import get_query_sql
from tests.oracle import assert_matches_sql
from tests.tables import START, to_multiset
from tests.test_discoveries import brute_force_dependencies

BOX = dict(league_name="Apex", endpoint_name="GameBoxBasicV3", dataset="a")

# Shuffling on these keys distributes the rows of one game or one player across many tasks.
FINE_GRAINED_KEYS = {"league_name, game_id, player_id", "league_name, player_id, month"}


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys):
    """Capture the plan of every checkpoint and Parquet write, with auto-broadcast joins disabled."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args):
            get_df(instance).explain()
            plans.append(capsys.readouterr().out)
            return action(instance, *args)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    parquet_spy = with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extract_shuffle_keys(plans: list[str]) -> list[str]:
    """Return the hash partitioning keys of each shuffle in the plans, from the top down."""
    normalized_plans = re.sub(r"#\d+L?", "", "".join(plans))
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", normalized_plans)


def assert_job_matches_sql(spark, job, folder):
    result_df = job(spark, folder)
    assert_matches_sql(
        result_df.dtypes, result_df.collect(), get_query_sql(job), folder
    )


def test_keys_containing_game_id_are_validated_without_reshuffling(
    spark, collection, monkeypatch
):
    original_spread = dependencies.spread
    shuffled_row_counts = []

    def spread_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return original_spread(df, *args)

    monkeypatch.setattr(dependencies, "spread", spread_spy)
    valid_rows = [
        dict(BOX, game_id=str(game_id), player_id=player_id, data_collected_date=START)
        for game_id in range(30)
        for player_id in (None, 1, 2)
    ]
    excluded_rows = [
        valid_rows[0],
        dict(valid_rows[1], game_id=None),
        dict(valid_rows[2], data_collected_date=None),
    ]
    keys_df = dependencies.discover_table_keys(
        spark, collection(game_stats=valid_rows + excluded_rows)
    )
    assert keys_df.collect() == [(*BOX.values(), "key", "game_id,player_id", None)]
    assert sum(shuffled_row_counts) == 0


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("dealt_by", "cluster_rows", "max_broadcast"),
    [("a", 100, 1000), ("a", 8, 1000), ("b", 100, 1000), ("coalesce(a, b)", 100, -1)],
)
def test_key_discovery_is_exact_regardless_of_actual_partitioning(
    spark, monkeypatch, dealt_by, cluster_rows, max_broadcast
):
    def discard_batches(batches):
        return iter(list(batches)[:0])

    monkeypatch.setattr(dependencies, "_neighbour_agreements", discard_batches)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    rng, columns = random.Random(5), ["a", "b", "c"]
    rows = [
        dict(
            name="t",
            a=n % 5 or None,
            b=n // 5,
            c=rng.choice([None, math.nan, 0.0, -0.0]),
        )
        for n in range(42)
    ]
    ensure_checkpoint_dir(spark)
    input_df = spark.createDataFrame(rows).repartition(3, expr(dealt_by))
    dependencies_df = dependencies.find_dependencies(
        input_df, ["name"], columns, cluster_rows=cluster_rows, together_by="a"
    )
    assert to_multiset(dependencies_df.drop("name")) == to_multiset(
        brute_force_dependencies(rows, columns)
    )


def test_player_rows_are_shuffled_once_by_game_and_once_by_player(
    spark, awkward_dir, stored_plans
):
    assert_job_matches_sql(spark, history.build_player_game_table, awkward_dir)
    assert not FINE_GRAINED_KEYS & set(extract_shuffle_keys(stored_plans))
    # The last plan shuffles the stat rows and the names by player, then the output rows by `part`.
    assert extract_shuffle_keys(stored_plans[-1:]) == [
        "part",
        *["league_name, player_id"] * 2,
    ]


@pytest.mark.usefixtures("many_partitions")
def test_skewed_games_and_players_use_fine_grained_shuffle_keys(
    spark, awkward_dir, stored_plans, monkeypatch
):
    monkeypatch.setattr(history, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(history, "MAX_HOT_KEYS", 4)
    monkeypatch.setitem(joins.join_around_hot_keys.__kwdefaults__, "hot_key_rows", 2)
    assert_job_matches_sql(spark, history.build_player_game_table, awkward_dir)
    assert FINE_GRAINED_KEYS <= set(extract_shuffle_keys(stored_plans))
