"""Upserts rewrite only files with matching keys, and update a table and its logs atomically."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from statlake.calls.failures import upsert_failure_log
from statlake.masters.batches import merge_batch
from statlake.sources.folders import TablePaths
from tests.tables import (
    START,
    list_all_paths,
    to_multiset,
    body,
    append_responses,
    make_response,
    stopped_before_writing,
    read_stored_table,
    write_file,
)


def make_team_listing_response(response_id, *rows):
    return make_response(
        response_id, "TeamListing", {}, body((["id", "city"], list(rows)))
    )


def make_game_listing_response(response_id, *rows):
    response_body = body((["GAME_ID", "GAME_DATE", "HOME_POINTS"], list(rows)))
    return make_response(
        response_id, "GameListing", {"season": "2025-26"}, response_body
    )


def merge_teams_for_minute(spark, folder, minute):
    """Merge the teams fetched in one minute and return report rows from the file counts onward."""
    since, until = (
        START + timedelta(minutes=offset) for offset in (minute, minute + 1)
    )
    report_df = merge_batch(
        spark, folder, folder, since=since, until=until, tables=["master_teams"]
    )
    return [row[2:] for row in report_df.collect()]


@pytest.fixture
def folder(tmp_path):
    """Write master_teams as four files, the last two with overlapping key ranges."""
    data_dir = tmp_path / "a collection"
    for file_index, team_ids in enumerate(
        [range(100, 110), range(5100, 5110), (200, 202, 204), (201, 203)]
    ):
        teams = [
            dict(league_name="Apex", team_id=team_id, city="old")
            for team_id in team_ids
        ]
        write_file(
            data_dir / "master_teams.parquet" / f"{file_index}.parquet",
            "master_teams",
            teams,
        )
    return str(data_dir)


def test_updating_one_key_rewrites_one_file(spark, folder, tmp_path):
    append_responses(
        folder,
        make_team_listing_response(1, [202, "new"]),
        make_team_listing_response(2, [105, "new"], [9, "founded"]),
    )
    assert merge_teams_for_minute(spark, folder, 1) == [(2, 1, 3, 3, 25)]
    file_names = [Path(path).name for path in TablePaths(spark, folder)["master_teams"]]
    assert (
        file_names[:3] == ["0.parquet", "1.parquet", "3.parquet"]
        and len(file_names) == 4
    )

    assert merge_teams_for_minute(spark, folder, 2) == [(1, 1, 3, 11, 26)]
    assert to_multiset(read_stored_table(spark, "change_log", folder)) == to_multiset(
        [
            (1, "master_teams", "Apex", "202", None, 1, 1, "updated", 25),
            (2, "master_teams", "Apex", "105", None, 2, 1, "updated", 26),
            (2, "master_teams", "Apex", "9", None, 2, 0, "inserted", 26),
        ]
    )
    teams_df = read_stored_table(
        spark, "master_teams", shutil.copytree(folder, tmp_path / "copy")
    )
    assert all("/copy/" in path for path in teams_df.inputFiles())
    assert to_multiset(teams_df.groupBy("city").count()) == to_multiset(
        [("old", 23), ("new", 2), ("founded", 1)]
    )


def test_interrupted_merge_is_atomic_and_replay_writes_nothing(spark, folder):
    append_responses(
        folder, *[make_team_listing_response(1, [100, "new"], [None, "nameless"])] * 2
    )
    with stopped_before_writing("master_teams"):
        merge_teams_for_minute(spark, folder, 1)
    paths = TablePaths(spark, folder)
    assert (
        paths["change_log"] == paths["merged_listings"] == []
        and len(paths["master_teams"]) == 1
    )

    with stopped_before_writing("master_teams_blocks"):
        merge_teams_for_minute(spark, folder, 1)
    paths_before_replay = list_all_paths(folder)
    assert (
        merge_teams_for_minute(spark, folder, 1)
        == merge_teams_for_minute(spark, folder, 50)
        == []
    )
    assert list_all_paths(folder) == paths_before_replay
    assert read_stored_table(spark, "master_teams", folder).count() == 26
    assert read_stored_table(spark, "change_log", folder).count() == 1


def test_failure_log_upsert_deduplicates_rows_appended_by_another_job(
    spark, collection
):
    entry = dict(endpoint_prefix="apex_box", id_column="game_id", id_value="1")
    folder = collection(failed_api_calls=[dict(entry, id=4)])
    append_responses(
        folder,
        make_response(
            1, "Box", {"game_id": "20000"}, None, error_message="Read timed out"
        ),
    )
    upsert_failure_log(spark, folder, folder)
    assert TablePaths(spark, folder)["failed_api_calls"][0].endswith(
        "failed_api_calls.parquet"
    )

    append_dir = Path(folder, "loads", "failed_api_calls", "00000009-0-append")
    write_file(
        append_dir / "rows.parquet",
        "failed_api_calls",
        [dict(entry, id=2, failed_at=START)],
    )
    (append_dir / "_SUCCESS").touch()
    failure_log_df = upsert_failure_log(spark, folder, folder)
    assert to_multiset(failure_log_df.select("id_value", "id")) == to_multiset(
        [("1", 2), ("20000", 5)]
    )
