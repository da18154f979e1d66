"""Tests for analytics tables against hand-computed results, and for jobs on empty input."""

import logging
from datetime import date
from pathlib import Path

import pytest

from statlake.analysis.history import build_daily_standings, build_player_game_table
from statlake.cli import JOBS
from statlake.sources.folders import TablePaths

APEX = {"league_name": "Apex"}


def test_rolling_points_average_spans_months_and_seasons(spark, collection, caplog):
    points = [10, None, 20, 30, 0, 40, 5]
    days = [date(2024, month, 1) for month in (1, 1, 3, 4, 11, 11, 12)]
    stats = dict(
        APEX, endpoint_name="GameBoxBasicV3", dataset="a", player_id=7, team_id=2
    )
    game = dict(APEX, home_team_id=1, away_team_id=2, home_points=80, away_points=90)
    folder = collection(
        game_stats=[
            dict(stats, game_id=str(n), points=pts)
            for n, pts in enumerate([*points, 99])
        ],
        master_games=[
            dict(
                game,
                game_id=str(n),
                game_date=day,
                season="2024-25" if n > 3 else "2023-24",
            )
            for n, day in enumerate(days)
        ],
    )
    with caplog.at_level(logging.INFO, "statlake"):
        rows = (
            build_player_game_table(spark, folder, folder).orderBy("game_id").collect()
        )
    assert [row.recent_points for row in rows] == [None, 10, 10, 15, 20, 15, 22.5, None]
    assert {row[7:10] for row in rows} == {(False, 1, True), (None, None, None)}
    assert "1 lines have no master game, and 8 no master player" in caplog.text
    partitions = [Path(path).name for path in TablePaths(spark, folder)["player_games"]]
    assert partitions == ["part=-.Apex.-", "part=-.Apex.2023", "part=-.Apex.2024"]


def test_standings_carry_forward_streaks_and_idle_teams(spark, collection):
    games = [
        (1, 1, 2, 5),
        (2, 1, 3, 1),
        (3, 1, 2, -2),
        (3, 1, 2, 1),
        (3, 1, 2, 1),
        (4, 2, 3, 0),
    ]
    base_game = dict(APEX, season="2024", season_type="Regular Season", away_points=50)
    folder = collection(
        master_games=[
            dict(
                base_game,
                game_id=str(n),
                game_date=date(2024, 6, day),
                home_points=50 + margin,
            )
            | dict(home_team_id=home, away_team_id=away)
            for n, (day, home, away, margin) in enumerate(games)
        ]
    )
    rows = sorted(build_daily_standings(spark, folder).collect())
    assert [row.streak for row in rows if row.team_id == 1] == [1, 2, 2, 2]
    assert [row[3:] for row in rows[-3:]] == [
        (1, 5, 4, 1, 6, 2, 1),
        (2, 5, 1, 3, -5, 0, 2),
        (3, 2, 0, 1, -1, 0, 3),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "build_daily_standings",
        "build_player_game_table",
        "coverage_change_points",
        "discover_table_keys",
        "index_stored_keys",
        "load_validated_replies",
        "match_renamed_columns",
        "merge_daily_batches",
        "repair_game_ids",
        "season_distribution_shifts",
        "store_open_ended_columns",
    ],
)
def test_empty_input_returns_no_rows(spark, collection, name):
    assert JOBS[name](spark, collection()).collect() == []
