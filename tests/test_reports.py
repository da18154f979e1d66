"""Tests for report edge cases: rounding, daylight saving time gaps and invalid catalogs."""

from collections import Counter
from datetime import datetime

from statlake.calls.failures import classify_errors
from statlake.calls.traffic import rate_limit_usage
from statlake.fleet.jobs import queue_status_report
from statlake.plans.backlog import next_game_batch
from statlake.plans.workload import catalog_audit
from statlake.quality.coverage import collection_breakdown, completeness_report
from statlake.streaming.fleet import stream_failure_alerts
from tests.tables import LEAGUES, to_multiset, endpoint, make_response


def test_percentages_round_half_up_and_verdicts_round_down(spark, collection):
    # League -> (listed game IDs, stored game IDs, expected percent collected, expected verdict).
    cases = {
        "A": (range(16), range(1), 6.3, "gaps (6%)"),
        "B": (range(2000), range(23), 1.2, "gaps (1%)"),
        "C": (range(3), range(1), 33.3, "gaps (33%)"),
        "D": (range(0), range(0), None, "EMPTY"),
        "E": (range(9), range(9), 100.0, "complete"),
        "F": (range(9), range(7), 77.8, "gaps (77%)"),
        "G": (range(2), range(1, 4), 50.0, "gaps (150%)"),
    }
    listed_games, stored_games = (
        [
            dict(league_name=league, game_id=str(n))
            for league in cases
            for n in cases[league][index]
        ]
        for index in (0, 1)
    )
    folder = collection(
        leagues=[dict(LEAGUES[0], league_name=league) for league in cases],
        endpoints=[endpoint("Box", "game_id")],
        master_games=listed_games,
        game_stats=[
            dict(game, endpoint_name="Box", dataset="a") for game in stored_games
        ],
    )

    percentages = [
        row.collected_pct
        for row in sorted(collection_breakdown(spark, folder).collect())
    ]
    report_rows = sorted(completeness_report(spark, folder).collect())
    verdicts = [row.verdict for row in report_rows if row.section == "per_game"]
    assert list(zip(percentages, verdicts, strict=True)) == [
        case[2:] for case in cases.values()
    ]


def test_next_batch_selects_lowest_ids_from_large_backlog(spark, collection):
    games = [dict(league_name="Apex", game_id=f"{n:03d}") for n in range(300, 0, -1)]
    failure = dict(id_column="gameid", id_value="002")
    folder = collection(
        endpoints=[endpoint("Begun", "game_id"), endpoint("New", "game_id")],
        master_games=games,
        game_stats=[dict(games[-1], endpoint_name="Begun", dataset="a")],
        failed_api_calls=[
            dict(failure, id=1, endpoint_prefix="apex_begun"),
            dict(failure, id=2, endpoint_prefix="apex_new"),
        ],
    )
    batch = sorted(next_game_batch(spark, folder, size=3, first_size=2).collect())
    assert [row.game_id for row in batch] == ["003", "004", "005", "001", "002"]
    assert [row.batch_pos for row in batch] == [1, 2, 3, 1, 2]


def test_timestamps_are_unaffected_by_session_time_zone_dst_gap(spark, collection):
    dst_gap_time = datetime(2026, 3, 8, 2, 34, 59, 999999)
    job = dict(endpoint_name="Box", status="running")
    times_spanning_gap = dict(
        started_at=datetime(2026, 3, 8, 1), completed_at=datetime(2026, 3, 8, 4)
    )
    folder = collection(
        job_queue=[
            dict(job, id=1, **times_spanning_gap),
            dict(job, id=2, started_at=dst_gap_time),
        ],
        api_responses=[
            make_response(
                n, "Box", {}, None, fetched_at=dst_gap_time, error_message="x"
            )
            for n in range(5)
        ],
    )

    finished_job, running_job = sorted(queue_status_report(spark, folder).collect())
    assert (finished_job.duration_hours, running_job.running_since) == (
        3.0,
        "03-08 02:34",
    )
    assert rate_limit_usage(spark, folder).first().peak_at == dst_gap_time
    window_starts = sorted(
        row.window_start for row in stream_failure_alerts(spark, folder).collect()
    )
    assert window_starts == [datetime(2026, 3, 8, 2, 25), datetime(2026, 3, 8, 2, 30)]


def test_error_classification_matches_substrings_case_insensitively(spark, collection):
    messages = [
        "Bad Request",
        "timeout",
        "a\nExpecting value",
        "in 14003 ms",
        "no KEYS",
    ]
    responses = [
        make_response(n, "Box", {}, None, error_message=message)
        for n, message in enumerate(messages)
    ]
    rows = sorted(classify_errors(spark, collection(api_responses=responses)).collect())
    assert [row.permanent for row in rows] == [True, False, True, True, False]
    assert rows[-1].permanent_broad


def test_catalog_audit(spark, awkward, awkward_dir):
    catalog_endpoints = {row["endpoint_name"] for row in awkward["endpoints"]}
    uncataloged_counts = Counter(
        (row["endpoint_name"], table)
        for table in ("api_responses", "game_stats", "keyed_stats", "job_queue")
        for row in awkward[table]
        if row["endpoint_name"] not in catalog_endpoints
    )
    expected = [
        (name, "not_in_catalog", table, row_count)
        for (name, table), row_count in uncataloged_counts.items()
    ]
    expected += [
        ("Almanac", "dependency_cycle", None, None),
        ("SeasonDuels", "dependency_cycle", None, None),
        ("SeasonLadder", "dependency_cycle", None, None),
        ("Coaches", "unknown_master", "coach_id", None),
        ("DailyScores", "no_planning_rule", "date_from", None),
        ("GameBoxWorkloadV3", "unknown_dependency", "Nowhere", None),
    ]
    assert to_multiset(catalog_audit(spark, awkward_dir)) == to_multiset(expected)
