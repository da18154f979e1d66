"""Tests that the key index gives the same results as table scans and is never used when stale."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from statlake.ingest.stacked import collect_game_endpoint, refresh_replacing_endpoints
from statlake.plans import backlog
from statlake.quality import coverage
from statlake.sources.folders import TablePaths
from statlake.sources.key_index import (
    load_current_index,
    index_stored_keys,
    look_up_keys,
)
from statlake.sqltext import get_query_sql
from tests.oracle import assert_matches_sql
from tests.tables import (
    START,
    to_multiset,
    body,
    endpoint,
    make_response,
    stopped_before_writing,
    write_file,
    write_tables,
)

APEX = dict(league_name="Apex", dataset="a")
OLD_TIMESTAMP = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def indexed_dir(spark, tmp_path_factory, awkward):
    folder = write_tables(tmp_path_factory.mktemp("indexed"), awkward)
    index_stored_keys(spark, folder, folder)
    return folder


@pytest.mark.parametrize(
    "search",
    [
        backlog.plan_missing_work,
        backlog.missing_games_in_seasons,
        backlog.missing_games_newest_first,
        backlog.next_game_batch,
        backlog.missing_players_and_teams,
        backlog.missing_player_seasons,
        backlog.missing_listed_player_seasons,
        backlog.missing_season_types,
    ],
)
def test_indexed_backlog_queries_match_sql_in_new_session(spark, indexed_dir, search):
    df = search(spark.newSession(), indexed_dir)
    assert_matches_sql(df.dtypes, df.collect(), get_query_sql(search), indexed_dir)


@pytest.mark.parametrize(
    "report",
    [
        coverage.coverage_by_season,
        coverage.gap_date_ranges,
        coverage.collection_breakdown,
        coverage.breakdown_samples,
        backlog.master_rows_without_data,
    ],
)
def test_coverage_reports_do_not_scan_stats_tables(
    spark, indexed_dir, tmp_path, report
):
    # Corrupt the copied files, preserving size and mtime so the file listing is unchanged.
    copy_dir = shutil.copytree(indexed_dir, tmp_path / Path(indexed_dir).name)
    for name in ("game_stats.parquet", "keyed_stats.parquet"):
        original = Path(indexed_dir, name)
        (copy_dir / name).write_bytes(bytes(original.stat().st_size))
        shutil.copystat(original, copy_dir / name)

    df = report(spark, str(copy_dir))
    assert_matches_sql(df.dtypes, df.collect(), get_query_sql(report), indexed_dir)


def test_pending_requests_do_not_scan_stats_tables_or_shuffle_index(
    spark, indexed_dir, capsys
):
    pending_df = backlog.get_pending_requests(spark, TablePaths(spark, indexed_dir))
    assert not any(
        re.search("game_stats|keyed_stats", path) for path in pending_df.inputFiles()
    )
    pending_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    exchanges = [
        node for node in plan_nodes if re.match(r"\s*\(\d+\) \w*Exchange", node)
    ]
    assert exchanges and not any("holdings" in node for node in exchanges)
    assert not [
        table for table in spark.catalog.listTables() if "key_index" in table.name
    ]


@pytest.fixture
def folder(spark, collection):
    career = dict(
        APEX, endpoint_name="Career", data_collected_date=datetime(2027, 1, 1)
    )
    folder = collection(
        endpoints=[
            endpoint("Box", "game_id"),
            endpoint("Career", "player_id", policy="replacing"),
        ],
        master_games=[dict(APEX, game_id=game, season="2024-25") for game in "123"],
        game_stats=[
            dict(
                APEX,
                endpoint_name="Box",
                game_id=game,
                dataset=dataset,
                data_collected_date=OLD_TIMESTAMP,
            )
            for game, dataset in ["1a", "2b"]
        ],
        keyed_stats=[dict(career, player_id=7, dataset="c"), dict(career, player_id=8)],
        api_responses=[
            make_response(0, "Box", {"game_id": "2"}, body((["POINTS"], [[1], [2]]))),
            make_response(
                1,
                "Career",
                {"player_id": 7},
                body((["POINTS"], [[3]])),
                fetched_at=START,
            ),
        ],
    )
    index_stored_keys(spark, folder, folder)
    return folder


def test_index_is_updated_incrementally_and_not_used_when_stale(spark, folder):
    refresh_replacing_endpoints(spark, folder, folder)
    with stopped_before_writing("key_index_layout"):
        collect_game_endpoint(spark, folder, folder, endpoint="Box")
    assert load_current_index(TablePaths(spark, folder)) is None
    assert backlog.missing_games_in_seasons(spark, folder).collect() == [
        ("Box", "Apex", "3")
    ]

    # Corrupt the base file, preserving size and mtime so the file listing is unchanged.
    base_file = Path(folder, "game_stats.parquet")
    backup = Path(folder, "original")
    shutil.copy2(base_file, backup)
    base_file.write_bytes(bytes(backup.stat().st_size))
    shutil.copystat(backup, base_file)

    index_stored_keys(spark, folder, folder)
    keys = ["game_id=2", "game_id=3", "player_id=7", "player_id=8"]
    matches_df = look_up_keys(spark, folder, league="Apex", keys=keys)
    assert to_multiset(
        matches_df.select("game_id", "player_id", *matches_df.columns[-3:])
    ) == to_multiset(
        [
            ("2", None, ["a", "b"], 3, START),
            (None, 7, ["a"], 1, START),
            (None, 8, ["a"], 1, datetime(2027, 1, 1)),
        ]
    )

    write_file(
        Path(folder, "endpoints.parquet"), "endpoints", [endpoint("Career", "team_id")]
    )
    with pytest.raises(ValueError, match="no current key index"):
        look_up_keys(spark, folder, league="Apex", keys=keys)
