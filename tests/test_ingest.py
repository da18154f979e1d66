"""Tests for API response ingestion: table contents, resumability and idempotency."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from statlake.functions.names import RESERVED_WORDS
from statlake.ingest import layouts, stacked
from statlake.ingest.layouts import CONTENT_HINTS, NAMES_BY_ROW_COUNT
from statlake.plans.backlog import plan_missing_work
from statlake.plans.workload import approx_missing_games
from statlake.sources.folders import TablePaths
from tests.tables import (
    LEAGUES,
    START,
    to_multiset,
    body,
    parse_body_datasets,
    deduplicate_responses,
    endpoint,
    make_response,
    read_stored_table,
)

CATALOG = [
    endpoint("Games", "season_nullable", master="game_id"),
    endpoint("Box", "game_id"),
    endpoint("Career", "player_id", "season", priority="low"),
    endpoint("Off", "game_id", priority="None"),
]
BOX = (
    ["Player ID", "TO", "RANK", "FG", "FG%", "%", "big"],
    [[5, 1, 1, 2, 0.5, "07", 2**70], [6]],
)
RESPONSES = [
    make_response(
        1,
        "Games",
        {"season_nullable": "2025-26"},
        body((["X"], []), (["gameId"], [["001"]])),
    ),
    make_response(
        2, "Box", {"game_id": "001"}, body(BOX, (["A"], []), (["GAME_ID"], [[9]]))
    ),
    make_response(3, "Box", {"game_id": "001"}, body((["TO"], [[99]]))),
    make_response(
        4, "Box", {"game_id": "002"}, '{"datasets":[{"headers":["TO"],"rows":[[1'
    ),
    make_response(
        5,
        "Career",
        {"season": "2025", "player_id": "5"},
        body((["N"], [[1]])),
        league_name="Sol-2",
    ),
    make_response(6, "Off", {"game_id": "001"}, body((["N"], [[1]]))),
]


@pytest.fixture
def folder(collection):
    return collection(leagues=LEAGUES, endpoints=CATALOG, api_responses=RESPONSES * 2)


def test_collect_game_endpoint_creates_table_updates_summary_and_resumes(
    spark, collection
):
    seasons = {"001": "2024-25", "002": "2024-25", "003": "1990-91"}
    games = [
        dict(league_name="Apex", game_id=game, season=season)
        for game, season in seasons.items()
    ]
    folder = collection(endpoints=CATALOG, master_games=games, api_responses=RESPONSES)
    assert approx_missing_games(spark, folder, folder).count() == 3
    stacked.collect_game_endpoint(
        spark, folder, folder, endpoint="Box", since_season=2020
    )

    stats_df = read_stored_table(spark, "game_stats", folder)
    assert to_multiset(
        stats_df.select("game_id", "dataset", "player_id", "turnovers")
    ) == to_multiset(
        [("001", "a", 5, 1), ("001", "a", 6, None), ("001", "c", None, None)]
    )
    assert ("FG%", "0.5") in stats_df.filter(col("player_id") == 5).first().other_cells
    missing_df = approx_missing_games(spark, folder, folder)
    assert sorted(row.game_id for row in missing_df.collect()) == ["002", "003"]
    assert (
        stacked.collect_game_endpoint(spark, folder, folder, endpoint="Box").count()
        == 0
    )


def test_backlog_shrinks_by_exactly_the_collected_requests(spark, awkward_dir, output):
    season_range = dict(since_season=2024, until_season=2025)
    before = to_multiset(plan_missing_work(spark, awkward_dir, output, **season_range))
    report = stacked.collect_planned_work(
        spark, awkward_dir, output, **season_range
    ).collect()
    after = to_multiset(plan_missing_work(spark, awkward_dir, output, **season_range))

    collected = {(row.league_name, row.endpoint_name): row.collected for row in report}
    assert not after - before
    assert (
        Counter(request[:2] for request in before - after)
        == +Counter(collected)
        != Counter()
    )


def test_dashboards_store_valid_datasets_and_log_failures_once(
    spark, collection, caplog
):
    def make_dataset(player):
        return ["PLAYER_ID", "POINTS"], [[player, 10]]

    def make_career_response(player, payload, **overrides):
        return make_response(
            player,
            "Career",
            {"player_id": player, "season": "2025"},
            payload,
            **overrides,
        )

    folder = collection(
        master_players=[
            dict(league_name="Apex", player_id=n, season="2025") for n in range(6)
        ],
        api_responses=[
            make_career_response(1, body(make_dataset(9), make_dataset(1))),
            make_career_response(2, body(make_dataset(9))),
            make_career_response(3, None, error_message="timeout"),
            make_career_response(4, body()),
        ],
    )
    with caplog.at_level("INFO", "statlake"):
        outcomes_df = stacked.collect_player_dashboards(
            spark, folder, folder, endpoint="Career"
        )
    expected = ["invalid", "stored", "rejected", "error", "empty", "not_fetched"]
    assert [row.outcome for row in sorted(outcomes_df.collect())] == expected
    assert "1 processed, 4 failed, 20.0% good" in caplog.text

    stacked.collect_player_dashboards(spark, folder, folder, endpoint="Career")
    stats_df = read_stored_table(spark, "keyed_stats", folder)
    assert to_multiset(
        stats_df.select("dataset", "player_id", "season", "points", "collected_at")
    ) == to_multiset([("b", 1, "2025", 10, START + timedelta(minutes=1))])
    failures_df = read_stored_table(spark, "failed_api_calls", folder).select(
        "id", "id_value"
    )
    assert to_multiset(failures_df) == to_multiset(
        [(1, "0_2025"), (2, "2_2025"), (3, "3_2025"), (4, "4_2025")]
    )


def test_refresh_is_idempotent_and_preserves_other_datasets(spark, awkward_dir, output):
    is_target = (col("endpoint_name") == "PlayerClutchDashboard") & (
        col("dataset") == "a"
    )
    refreshed_df = stacked.apply_refresh_policy(spark, awkward_dir, output)
    first_paths = set(TablePaths(spark, awkward_dir, output)["keyed_stats"])
    assert to_multiset(
        stacked.apply_refresh_policy(spark, awkward_dir, output)
    ) == to_multiset(refreshed_df)

    before_df = read_stored_table(spark, "keyed_stats", awkward_dir)
    after_df = read_stored_table(spark, "keyed_stats", awkward_dir, output)
    assert to_multiset(
        after_df.filter(~is_target).select(*before_df.columns)
    ) == to_multiset(before_df.filter(~is_target))
    assert to_multiset(
        after_df.filter(is_target).select(*refreshed_df.columns)
    ) == to_multiset(refreshed_df)
    assert set(TablePaths(spark, awkward_dir, output)["keyed_stats"]) == first_paths


def test_stacking_policy_does_not_overwrite_existing_rows(spark, collection):
    key = dict(player_id=1, season="2025")
    folder = collection(
        keyed_stats=[
            dict(key, league_name="Apex", endpoint_name="Career", dataset="a", points=1)
        ],
        api_responses=[make_response(1, "Career", key, body((["POINTS"], [[2]])))],
    )
    for policy, points in (("stacking", 1), ("replacing", 2)):
        refreshed_df = stacked.apply_refresh_policy(
            spark, folder, endpoint="Career", policy=policy
        )
        assert [row.points for row in refreshed_df.collect()] == [points]


def test_refresh_resolves_current_season_per_league(spark, collection):
    keys = list(product(["Apex", "Sol-2"], ["2025", "2026"]))
    row = dict(endpoint_name="Career", dataset="a", player_id=1, points=1)
    payload = body((["POINTS"], [[2]]))
    folder = collection(
        leagues=LEAGUES,
        keyed_stats=[
            dict(row, league_name=league, season=season) for league, season in keys
        ],
        api_responses=[
            make_response(
                n,
                "Career",
                dict(player_id=1, season=season),
                payload,
                league_name=league,
            )
            for n, (league, season) in enumerate(keys)
        ],
    )
    july = datetime(2026, 7, 1)
    refreshed_df = stacked.apply_refresh_policy(
        spark, folder, endpoint="Career", as_of=july
    )
    assert [row.points for row in sorted(refreshed_df.collect())] == [2, 1, 1, 2]


def reference_canonical_names(headers):
    assigned = []
    for header in headers:
        lower = header.encode().lower().decode()
        key_match = re.fullmatch(
            "(league|team|player|game|season)_?id(_nullable)?", lower
        )
        if key_match:
            name = f"{key_match[1]}_id".replace("season_id", "season")
        elif re.fullmatch("season(_?type)?(_nullable)?", lower):
            name = "seasontype" if "type" in lower else "season"
        else:
            is_id = re.search("_id|id$|^data_collected_date$", lower)
            name = re.sub("[^a-z0-9_]" if is_id else "[^a-z0-9]", "", lower)
        name = {"to": "turnovers"}.get(name, name + "_field" * (name in RESERVED_WORDS))
        candidates = [name, *(f"{name}_{n}" for n in range(1, len(headers) + 1))]
        assigned.append(
            None if name == "rank" else next(n for n in candidates if n not in assigned)
        )
    return assigned


def test_canonical_column_names_match_reference_for_all_layouts(
    spark, awkward, awkward_dir
):
    uses_by_layout = defaultdict(list)
    for row in deduplicate_responses(awkward["api_responses"]):
        for index, dataset in enumerate(parse_body_datasets(row["body"]) or []):
            layout = row["endpoint_name"], tuple(dataset["headers"])
            uses_by_layout[layout].append(
                (row["response_id"], index, len(dataset["rows"]))
            )
    assert to_multiset(
        layouts.canonical_column_names(spark, awkward_dir)
    ) == to_multiset(
        (
            *min(uses)[:2],
            index,
            endpoint_name,
            header,
            name,
            sum(use[2] for use in uses),
        )
        for (endpoint_name, headers), uses in uses_by_layout.items()
        for index, (header, name) in enumerate(
            zip(headers, reference_canonical_names(headers), strict=True)
        )
    )


def reference_name_candidates(index, dataset):
    headers = dataset["headers"]
    rows = dataset["rows"]
    group_index = (
        headers.index("GROUP_VALUE") if "GROUP_VALUE" in headers else len(headers) + 99
    )
    group_values = str([row[group_index : group_index + 1] for row in rows])
    return {
        "width": ["Overall"] * (len(headers) == 5),
        "content": [
            name
            for name, hints in CONTENT_HINTS.items()
            if any(h in group_values for h in hints)
        ],
        "rows": [
            name for size, name in NAMES_BY_ROW_COUNT.items() if size == len(rows)
        ],
        "leftover": ["ByHalf", "Extra", "Overall", f"dataframe_{index}"],
    }


def test_dataset_names_match_reference(spark, awkward, awkward_dir):
    expected = []
    for row in deduplicate_responses(awkward["api_responses"]):
        if row["endpoint_name"] != "PlayerSplitsDashboard":
            continue
        datasets, assigned = list(enumerate(parse_body_datasets(row["body"]) or [])), {}
        for rule, (index, dataset) in product(
            ["width", "content", "rows", "leftover"], datasets
        ):
            available = [
                name
                for name in reference_name_candidates(index, dataset)[rule]
                if name not in assigned.values()
            ]
            if available and index not in assigned:
                assigned[index] = available[0]
                expected.append((row["response_id"], index, available[0].lower(), rule))
    assert {row[-1] for row in expected} == {"width", "content", "rows", "leftover"}
    assert to_multiset(layouts.match_dataset_names(spark, awkward_dir)) == to_multiset(
        expected
    )
