"""Larger inputs increase the task count rather than the task size, without changing results."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit

from statlake.ingest import arrivals
from statlake.ingest.stacked import close_collection_gaps
from statlake.ingest.validation import load_validated_replies
from statlake.operators import sizing
from statlake.plans.dispatch import expand_queued_jobs
from statlake.quality import dependencies, shifts, soundness
from statlake.sources.folders import ensure_checkpoint_dir
from statlake.sources.key_index import index_stored_keys, look_up_keys
from statlake.sources.schemas import TABLE_SCHEMAS
from statlake.sqltext import get_query_sql
from tests.oracle import assert_matches_sql
from tests.tables import START, body, endpoint, make_response, read_stored_table

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def tiny_tasks(spark, monkeypatch):
    """Lower the target rows per task and disable auto-broadcast joins."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture every DataFrame that is checkpointed, with its query plan intact."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return captured_dfs


def make_player_season_tables(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build tables for 40 players, each with only one season stored for the Splits endpoint."""
    apex = dict(league_name="Apex")
    stored_row = dict(apex, endpoint_name="Splits", dataset="a", season="1997-98")
    return {
        **{table: [] for table in TABLE_SCHEMAS if table != "quarantined_responses"},
        "leagues": [
            dict(apex, league_id="03", season_format="two_year", start_year=1996)
        ],
        "endpoints": [endpoint("Splits", "player_id", "season")],
        "master_players": [dict(apex, player_id=player_id) for player_id in range(40)],
        "keyed_stats": [
            dict(stored_row, player_id=player_id) for player_id in range(40)
        ],
        **overrides,
    }


def master_games(num_games: int) -> list[dict]:
    base_row = dict(
        league_name="Apex", home_team_id=1, away_team_id=2, home_points=4, away_points=3
    )
    return [
        dict(base_row, game_id=str(game_id), season=str(2020 + game_id % 3))
        for game_id in range(num_games)
    ]


def make_box_scores(num_games: int) -> list[dict]:
    """Build two collection runs per game: an undated one and a later one with a duplicate row."""
    base_row = dict(
        league_name="Apex", endpoint_name="GameBoxBasicV3", dataset="a", team_id=1
    )
    return [
        dict(
            base_row,
            game_id=str(game_id),
            player_id=player_id,
            points=game_id % 7,
            data_collected_date=collected_at,
        )
        for game_id in range(num_games)
        for player_id, collected_at in [(1, None), (1, START), (2, START), (2, START)]
    ]


def run_and_verify(spark, job, folder, *job_args):
    result_df = job(spark, folder, *job_args)
    assert_matches_sql(
        result_df.dtypes, rows := result_df.collect(), get_query_sql(job), folder
    )
    return rows


def get_max_rows_per_file(df) -> int:
    counts_df = df.select(input_file_name().alias("file")).groupBy("file").count()
    return counts_df.agg(F.max("count")).first()[0]


def test_compaction_sizes_partitions_by_row_count(spark, collection, output):
    folder = collection(game_stats=make_box_scores(300))
    run_and_verify(spark, soundness.compact_repeated_collections, folder, output)
    assert (
        get_max_rows_per_file(read_stored_table(spark, "game_stats", folder, output))
        <= ROWS_PER_TASK
    )


def test_task_size_settings_are_only_lowered_and_are_restored_on_error(spark):
    session = spark.newSession()
    scan_setting, shuffle_setting = sizing.TASK_SIZE_SETTINGS
    session.conf.set(scan_setting, "1MB")
    original_shuffle_size = session.conf.get(shuffle_setting)
    with pytest.raises(InterruptedError), sizing.small_tasks(session):
        assert session.conf.get(scan_setting) == "1MB"
        assert session.conf.get(shuffle_setting) == str(sizing.BYTES_PER_TASK)
        raise InterruptedError
    assert (session.conf.get(scan_setting), session.conf.get(shuffle_setting)) == (
        "1MB",
        original_shuffle_size,
    )


def test_key_discovery_sizes_cluster_partitions_by_row_count(spark, monkeypatch):
    original_cluster_agreements = dependencies._cluster_agreements
    max_rows = 2 * ROWS_PER_TASK

    def bounded_cluster_agreements(batches):
        batches = list(batches)
        if sum(map(len, batches)) > max_rows:
            raise MemoryError("too many rows in one task")
        return original_cluster_agreements(batches)

    monkeypatch.setattr(dependencies, "_cluster_agreements", bounded_cluster_agreements)
    ensure_checkpoint_dir(spark)
    input_df = spark.range(1200).withColumns({"name": lit("t"), "rest": col("id") % 3})
    dependencies_df = dependencies.find_dependencies(input_df, ["name"], ["id", "rest"])
    assert dependencies_df.collect() == [("t", "key", "id", None)]


def test_season_join_does_not_sort_stored_rows(spark, collection, checkpointed, capsys):
    folder = collection(game_stats=make_box_scores(150), master_games=master_games(150))
    run_and_verify(spark, shifts.season_distribution_shifts, folder)
    for df in checkpointed:
        df.explain()
    plans = capsys.readouterr().out
    assert "game_id" in plans and not re.search(r"Sort \[.*game_id", plans)


def test_index_bucket_count_scales_with_key_count(spark, collection):
    earlier_rows = [dict(row, data_collected_date=None) for row in make_box_scores(50)]
    later_rows = [
        dict(row, data_collected_date=datetime(2027, 1, 1))
        for row in make_box_scores(1200)
    ]
    catalog = [endpoint("GameBoxBasicV3", "game_id")]
    folder = collection(
        endpoints=catalog, game_stats=earlier_rows + later_rows, keyed_stats=[]
    )
    run_and_verify(spark, index_stored_keys, folder, folder)
    assert (
        get_max_rows_per_file(read_stored_table(spark, "key_index", folder))
        <= 2 * ROWS_PER_TASK
    )
    matches = look_up_keys(
        spark, folder, league="Apex", keys=["game_id=7", "game_id=700"]
    ).collect()
    assert {row.game_id: row.row_count for row in matches} == {"7": 8, "700": 4}


def test_queued_jobs_are_expanded_without_checkpointing_a_row_per_season(
    spark, collection, checkpointed
):
    job = dict(endpoint_name="Splits", status="pending")
    job_args = ["--test-mode --max-items 2", "--test-mode --max-items 4", None]
    queue = [
        dict(job, id=job_id, extra_args=extra_args)
        for job_id, extra_args in enumerate(job_args)
    ]
    folder = collection(**make_player_season_tables(job_queue=queue))
    requests = run_and_verify(spark, expand_queued_jobs, folder)
    assert max(df.count() for df in checkpointed) <= len(requests) / 10


def test_max_items_limit_can_truncate_a_later_players_seasons(spark, collection):
    job = dict(id=1, endpoint_name="Splits", status="pending")
    queue = [dict(job, extra_args="--test-mode --max-items 45")]
    folder = collection(**make_player_season_tables(job_queue=queue))
    assert len(run_and_verify(spark, expand_queued_jobs, folder)) == 45


def test_box_score_reconciliation_sizes_partitions_by_row_count(
    spark, collection, checkpointed, capsys
):
    folder = collection(game_stats=make_box_scores(300), master_games=master_games(310))
    team_results = run_and_verify(spark, soundness.box_score_reconciliation, folder)
    assert {row.verdict for row in team_results} == {"match", "differs", "no_box"}
    for df in checkpointed:
        df.explain()
    assert re.search(r"hashpartitioning\(.*game_id#\d+, 12\)", capsys.readouterr().out)


def test_gaps_are_closed_without_checkpointing_a_row_per_season(
    spark, collection, checkpointed
):
    # Two missing seasons (one duplicated), a stored season, a null season and an unknown player.
    request_keys = [
        (3, "1996-97"),
        *[(3, "2001-02")] * 2,
        (3, "1997-98"),
        (4, None),
        (99, "2001-02"),
    ]
    responses = [
        make_response(
            n,
            "Splits",
            {"player_id": player_id, "season": season},
            body((["POINTS"], [[n]])),
        )
        for n, (player_id, season) in enumerate(request_keys)
    ]
    folder = collection(**make_player_season_tables(api_responses=responses))
    (report,) = run_and_verify(spark, close_collection_gaps, folder)
    assert (report.planned, report.answered, report.remaining) == (1200, 2, 1198)
    assert max(df.count() for df in checkpointed) <= 40


@pytest.mark.parametrize("max_broadcast", [100_000, -1])
def test_validation_task_count_scales_with_response_count(
    spark, collection, monkeypatch, max_broadcast
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_ROWS", max_broadcast)
    payload = body((["POINTS"], [[1], [2], [3], [4], [5], [5], ["x"]]))
    responses = [make_response(n, "Box", {}, payload) for n in range(100)]
    folder = collection(api_responses=responses + responses[:10])
    run_and_verify(spark, load_validated_replies, folder, folder)
    assert (
        get_max_rows_per_file(read_stored_table(spark, "validated_replies", folder))
        <= ROWS_PER_TASK
    )
