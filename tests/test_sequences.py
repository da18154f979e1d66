"""Jobs run in sequence, or rerun, against a single synthetic collection."""

import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import inline

from statlake.calls import failures
from statlake.ingest import stacked
from statlake.plans.backlog import plan_missing_work
from statlake.plans.dispatch import complete_planned_requests, expand_queued_jobs
from statlake.plans.workload import approx_missing_games
from statlake.quality.soundness import compact_repeated_collections
from statlake.sources.folders import TablePaths
from statlake.streaming.collection import stream_live_play_totals
from tests.tables import (
    LEAGUES,
    START,
    to_multiset,
    body,
    endpoint,
    append_responses,
    make_response,
    stopped_before_writing,
    read_stored_table,
    write_file,
)

APEX = {"league_name": "Apex"}
BOX_ROW = dict(APEX, endpoint_name="Box", dataset="a")


@pytest.fixture
def folder(collection):
    """A collection with an old game and two players. Responses add a game and cover most requests."""
    listing = body(
        (["GAME_ID", "SEASON_ID", "GAME_DATE"], [["new", "22025", "2025-12-01"]])
    )
    season = {"season": "2025-26"}

    def make_splits_response(response_id, requested_player_id, returned_player_id):
        payload = body((["PLAYER_ID", "POINTS"], [[returned_player_id, response_id]]))
        return make_response(
            response_id, "Splits", {"player_id": requested_player_id, **season}, payload
        )

    return collection(
        leagues=LEAGUES[:1],
        endpoints=[
            endpoint("GameListing", "season", master="game_id"),
            endpoint("Box", "game_id"),
            endpoint("Splits", "player_id", "season"),
            endpoint("Almanac"),
        ],
        master_games=[
            dict(APEX, game_id="old", season="2020-21", game_date=date(2021, 1, 1))
        ],
        master_players=[dict(APEX, player_id=7), dict(APEX, player_id=8)],
        api_responses=[
            make_response(1, "GameListing", season, listing),
            *[
                make_response(
                    2, "Box", {"game_id": "new"}, body((["POINTS"], [[5], [5]]))
                )
            ]
            * 2,
            *[
                make_splits_response(3, 7, 99),
                make_splits_response(4, 7, 7),
                make_splits_response(5, 8, 99),
            ],
            *(
                make_response(
                    response_id, "Almanac", {}, body((["POINTS"], [[response_id]]))
                )
                for response_id in (6, 7)
            ),
            make_response(
                8, "Box", {"game_id": "old"}, None, error_message="Read timed out"
            ),
        ],
    )


def snapshot_tables(spark, folder):
    paths = TablePaths(spark, folder)
    return {
        name: to_multiset(read_stored_table(spark, name, folder))
        for name in paths.table_names()
        if paths[name]
    }


def test_closing_gaps_removes_fulfilled_requests_from_plan_after_interruption(
    spark, folder
):
    options = dict(since_season=2025, until_season=2025)
    report_df = stacked.close_collection_gaps(spark, folder, **options)
    assert to_multiset(report_df) == to_multiset(
        [
            ("Apex", "Box", 1, 2, 1, 2, 1),
            ("Apex", "Splits", 2, 2, 1, 1, 1),
            ("Apex", "Almanac", 1, 1, 1, 1, 1),
        ]
    )

    with stopped_before_writing("keyed_stats"):
        stacked.close_collection_gaps(spark, folder, folder, **options)
    stacked.close_collection_gaps(spark, folder, folder, **options)
    games_df = read_stored_table(spark, "master_games", folder).select(
        "game_id", "season"
    )
    assert to_multiset(games_df) == to_multiset(
        [("old", "2020-21"), ("new", "2025-26")]
    )
    assert to_multiset(
        read_stored_table(spark, "game_stats", folder).select("game_id")
    ) == to_multiset([("new",)] * 2)
    keyed_stats_df = read_stored_table(spark, "keyed_stats", folder).select(
        "endpoint_name", "player_id", "points"
    )
    assert to_multiset(keyed_stats_df) == to_multiset(
        [("Splits", 7, 4), ("Almanac", None, 6)]
    )
    plan_df = read_stored_table(spark, "work_plan", folder).select(
        "endpoint_name", "game_id", "player_id"
    )
    assert to_multiset(plan_df) == to_multiset(
        [("Box", "old", None), ("Splits", None, 8), ("Almanac", None, None)]
    )
    assert to_multiset(
        read_stored_table(spark, "failed_api_calls", folder).select("id_value")
    ) == to_multiset([("8_2025-26",)])


def test_daily_jobs_support_league_endpoint_and_test_mode_filters(spark, folder):
    filters = dict(league="Apex", endpoints=["Splits"], test_mode=True, max_items=2)
    plan_df = plan_missing_work(spark, folder, **filters).select("player_id", "season")
    assert to_multiset(plan_df) == to_multiset([(7, "1996-97"), (7, "1997-98")])
    assert to_multiset(
        stacked.collect_planned_work(spark, folder, **filters)
    ) == to_multiset([("Apex", "Splits", 2, 0, 0, 2)])
    recent_filters = dict(endpoints=["Box"], since_season=2021, games_in_range=True)
    assert plan_missing_work(spark, folder, **recent_filters).count() == 0
    with pytest.raises(ValueError, match="league"):
        plan_missing_work(spark, folder, league="Nowhere")


@pytest.mark.parametrize(
    "clear", [failures.release_retryable_failures, failures.purge_resolved_failures]
)
def test_cleared_failure_reappears_only_after_new_failed_call(spark, collection, clear):
    entry = dict(endpoint_prefix="apex_box", id_column="game_id", id_value="1")
    folder = collection(
        game_stats=[dict(BOX_ROW, game_id="1")],
        failed_api_calls=[
            dict(entry, id=9),
            dict(entry, id=4, failed_at=datetime(2026, 1, 1)),
        ],
    )

    def record_failure(response_id):
        response = make_response(
            response_id, "Box", {"game_id": "1"}, None, error_message="Read timed out"
        )
        write_file(
            Path(folder, "api_responses.parquet", f"{response_id}.parquet"),
            "api_responses",
            [response],
        )
        return to_multiset(
            failures.upsert_failure_log(spark, folder, folder).select("id", "failed_at")
        )

    assert record_failure(1) == to_multiset([(4, START + timedelta(minutes=1))])
    clear(spark, folder, folder)
    assert failures.upsert_failure_log(spark, folder, folder).count() == 0
    assert record_failure(2) == to_multiset([(1, START + timedelta(minutes=2))])


def test_summary_detects_new_and_rewritten_files(spark, collection):
    folder = collection(
        endpoints=[endpoint("Box", "game_id")],
        master_games=[dict(APEX, game_id=game_id) for game_id in ("1", "2", "three")],
    )
    for file_stem, game_id, expected_missing in [
        ("a", "1", "2 three"),
        ("b", "2", "three"),
        ("a", "three", "1"),
    ]:
        path = Path(folder, "game_stats.parquet", f"{file_stem}.parquet")
        write_file(path, "game_stats", [dict(BOX_ROW, game_id=game_id)])
        missing_games = approx_missing_games(spark, folder, folder).collect()
        assert sorted(row.game_id for row in missing_games) == expected_missing.split()


def test_compaction_deduplicates_loaded_rows_regardless_of_position(spark, folder):
    stacked.close_collection_gaps(spark, folder, folder, endpoints=["Box"])
    report = compact_repeated_collections(spark, folder, folder).first()
    assert (report.rows_before, report.rows_after, report.points_after) == (2, 1, 5)


def test_replacing_endpoints_are_refreshed_for_every_key_shape(spark, collection):
    def make_existing_row(endpoint_name, dataset, **keys):
        return dict(
            APEX, endpoint_name=endpoint_name, dataset=dataset, points=0, **keys
        )

    two_dataset_payload = body((["POINTS", "NOTE"], [[1, "kept"]]), (["POINTS"], [[2]]))
    wrong_season_payload = body((["POINTS", "SEASON_NULLABLE"], [[3, "1999-00"]]))
    folder = collection(
        endpoints=[
            endpoint("Career", "player_id_nullable", policy="replacing"),
            endpoint("Squad", "team_id", "season", policy="replacing"),
            endpoint("Almanac", policy="replacing"),
            endpoint("Log", "player_id", policy="stacking"),
        ],
        keyed_stats=[
            *(make_existing_row("Career", dataset, player_id=7) for dataset in "ac"),
            *(
                make_existing_row("Squad", "a", team_id=1, season=season)
                for season in ("2024-25", "2025-26")
            ),
            *[
                make_existing_row("Career", "a", player_id=8),
                make_existing_row("Almanac", "a"),
                make_existing_row("Log", "a", player_id=7),
            ],
        ],
        api_responses=[
            *(
                make_response(n, name, {"player_id": 7}, two_dataset_payload)
                for n, name in enumerate(["Career", "Log"])
            ),
            make_response(2, "Almanac", {}, two_dataset_payload),
            make_response(
                3, "Squad", {"team_id": 1, "season": "2024-25"}, two_dataset_payload
            ),
            make_response(
                4, "Squad", {"team_id": 1, "season": "2025-26"}, two_dataset_payload
            ),
            make_response(
                5, "Squad", {"team_id": 1, "season": "2025-26"}, wrong_season_payload
            ),
        ],
    )
    expected = [
        *[("Career", "a", None, 1), ("Career", "b", None, 2), ("Career", "a", None, 0)],
        *[("Almanac", "a", None, 1), ("Almanac", "b", None, 2), ("Log", "a", None, 0)],
        *[("Squad", "a", "2024-25", 0), ("Squad", "b", "2024-25", 2)],
        *[("Squad", "a", "2025-26", 1), ("Squad", "b", "2025-26", 2)],
    ]
    for _ in range(2):
        refreshed_df = stacked.refresh_replacing_endpoints(spark, folder, folder)
        assert to_multiset(
            refreshed_df.select("endpoint_name", "dataset", "season", "points")
        ) == to_multiset(expected)
    other_cells_df = read_stored_table(spark, "keyed_stats", folder).select(
        inline("other_cells")
    )
    assert to_multiset(other_cells_df) == to_multiset([("NOTE", "kept")] * 3)


def test_loading_season_game_logs_unblocks_league(spark, collection, caplog):
    headers = ["GAME_ID", "GAME_DATE", "PLAYER_ID", "TEAM_ID", "TIME_PLAYED"]
    log_rows = [
        ["1", "2025-11-02", 7, 3, "9:00"],
        ["1", "2025-11-02", 7, 3, "12:30"],
        ["1", None, None],
    ]
    folder = collection(
        leagues=LEAGUES[:1],
        endpoints=[
            endpoint("Logs", "season", priority="None"),
            endpoint("Shots", "player_id", combination_type="player_team_season"),
        ],
        api_responses=[
            make_response(0, "Logs", {"season": "2025-26"}, body((headers, log_rows)))
        ],
    )
    assert plan_missing_work(spark, folder).count() == 0
    with caplog.at_level(logging.INFO, "statlake"):
        loaded_df = stacked.load_game_logs(spark, folder, folder, endpoint="Logs")
    expected_row = (
        "Apex",
        "1",
        7,
        3,
        "2025-26",
        date(2025, 11, 2),
        12.5,
        None,
        None,
        None,
        START,
        True,
    )
    assert (
        to_multiset(loaded_df) == to_multiset([expected_row])
        and "were BLOCKED and are READY" in caplog.text
    )
    assert stacked.load_game_logs(spark, folder, folder, endpoint="Logs").count() == 0
    assert to_multiset(plan_missing_work(spark, folder)) == to_multiset(
        [("Apex", "Shots", None, 7, 3, "2025-26", None)]
    )


def test_requests_are_populated_with_league_id_and_default_season(spark, collection):
    param_sources = [
        ("league_id_nullable", "00"),
        ("season", "current_season"),
        ("mode", "Totals"),
    ]
    folder = collection(
        leagues=LEAGUES,
        endpoints=[
            endpoint("Career", "player_id", "depth", None, param_sources=param_sources)
        ],
        master_players=[
            dict(league_name=name, player_id=7) for name in ("Apex", "Sol-2")
        ],
    )
    assert to_multiset(
        complete_planned_requests(spark, folder).select("request", "unfilled")
    ) == to_multiset(
        [
            (["league_id_nullable=03", "player_id=7", "season=2025-26"], ["depth"]),
            (["league_id_nullable=14", "player_id=7", "season=2025"], ["depth"]),
        ]
    )


def test_overlapping_jobs_share_requests_and_idle_jobs_are_reported(spark, collection):
    game_seasons = [
        ("1", "2019-20"),
        ("2", "2021-22"),
        ("3", "2022-23"),
        ("3", "2001-02"),
        ("4", None),
    ]
    job_args = [
        "--until-season 1999 --since-season\t2021   --until-season 2030-31",
        "--test-mode --max-items 2 ignored",
        "--test-mode --max-items 1 --until-season 2005",
        None,
        "--league Sol-2",
        "--since-season",
        "--league --test-mode",
        "--max-items -1",
    ]
    folder = collection(
        leagues=LEAGUES,
        endpoints=[endpoint("Box", "game_id")],
        master_games=[
            dict(APEX, game_id=game_id, season=season)
            for game_id, season in game_seasons
        ],
        job_queue=[
            dict(id=0, endpoint_name="Box", status="running"),
            *(
                dict(
                    id=job_id,
                    endpoint_name="Box",
                    status="pending",
                    extra_args=extra_args,
                )
                for job_id, extra_args in enumerate(job_args, start=1)
            ),
        ],
    )
    requests_df = expand_queued_jobs(spark, folder, folder).select(
        "game_id", "job_id", "covering_jobs"
    )
    assert to_multiset(requests_df) == to_multiset(
        [("1", 2, 2), ("2", 1, 3), ("3", 1, 3), ("4", 4, 1)]
    )
    assert dict(
        read_stored_table(spark, "idle_jobs", folder).select("id", "reason").collect()
    ) == {
        5: "no open request",
        6: "--since-season has no value",
        7: "--league is unknown",
        8: "--max-items is no number",
    }


def test_stale_total_is_not_reloaded_after_refresh(spark, collection):
    folder = collection(
        leagues=LEAGUES[:1], endpoints=[endpoint("Almanac", policy="replacing")]
    )

    def run_and_get_totals(job, *new_totals):
        for total in new_totals:
            append_responses(
                folder,
                make_response(total, "Almanac", {}, body((["POINTS"], [[total]]))),
            )
        job(spark, folder, folder)
        return sorted(
            row.points
            for row in read_stored_table(spark, "keyed_stats", folder).collect()
        )

    assert run_and_get_totals(stacked.collect_planned_work, 10, 20) == [10]
    assert run_and_get_totals(stacked.refresh_replacing_endpoints) == [20]
    assert run_and_get_totals(stacked.refresh_replacing_endpoints, 15) == [20]
    assert run_and_get_totals(stacked.collect_planned_work, 30) == [20, 30]
