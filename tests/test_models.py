"""Models are accurate on held-out rows, and those rows do not leak into training."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from statlake.models.collector import (
    failure_risk_model,
    job_duration_model,
    unusual_response_model,
)
from statlake.models.games import game_outcome_model, team_strength_ratings
from tests.oracle import run_duckdb
from tests.tables import START, to_multiset, body, make_response, write_tables


def compute_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


@pytest.fixture
def large(data_root):
    return str(data_root / "sf0.1")


def test_failure_risk_auc_on_held_out_calls(spark, large):
    rows = failure_risk_model(spark, large).collect()
    assert len(rows) >= 2000
    assert compute_auc([row.failed for row in rows], [row.risk for row in rows]) >= 0.65


def test_game_outcome_auc_on_held_out_seasons(spark, large):
    rows = game_outcome_model(spark, large).collect()
    assert len(rows) >= 1000
    assert (
        compute_auc([r.home_won for r in rows], [r.home_win_chance for r in rows])
        >= 0.68
    )


def test_job_duration_model_beats_median_baseline(spark, large):
    _, [(median_hours,)] = run_duckdb(
        """SELECT median(epoch(completed_at - started_at)) / 3600 FROM job_queue
           WHERE status = 'completed' AND completed_at > started_at
             AND created_at < '2026-02-01' AND completed_at < '2026-02-01'""",
        large,
    )
    rows = job_duration_model(spark, large).dropna(subset="actual_hours").collect()
    model_error = statistics.mean(
        abs(math.log(row.predicted_hours / row.actual_hours)) for row in rows
    )
    assert len(rows) >= 500
    assert model_error <= 0.6 * statistics.mean(
        abs(math.log(median_hours / row.actual_hours)) for row in rows
    )


def test_failure_risk_has_no_label_leakage_and_saved_model_reproduces_scores(
    spark, awkward, awkward_dir, collection, output
):
    cutoff = datetime(2026, 2, 22)
    baseline_risks = to_multiset(
        failure_risk_model(spark, awkward_dir).select("response_id", "risk")
    )
    altered_outcome = dict(error_message="changed", body=None, elapsed_ms=1)
    folder = collection(
        api_responses=[
            {**row, **altered_outcome} if row["fetched_at"] >= cutoff else row
            for row in awkward["api_responses"][::-1]
        ]
    )
    scored_df = failure_risk_model(spark, folder, cutoff=cutoff, model_dir=output)
    assert to_multiset(scored_df.select("response_id", "risk")) == baseline_risks
    rescored_df = failure_risk_model(
        spark, folder, cutoff=cutoff, model_dir=output, reuse=True
    )
    assert to_multiset(rescored_df.select("response_id", "risk")) == baseline_risks
    assert all(0 <= risk <= 1 for _, risk in baseline_risks)


def test_win_probability_ignores_same_day_and_future_scores(spark, tmp_path):
    def predict_win_probabilities(last_day_points):
        games = [
            dict(
                league_name="Apex",
                game_id=str(n),
                game_date=date(2023, 9, 21) + timedelta(days=n // 2),
                home_team_id=n % 3 if n < 23 else 99,
                away_team_id=(n + 1) % 3,
                home_points=last_day_points if n >= 22 else 90 + 10 * (n % 3),
                away_points=90 + 10 * ((n + 1) % 3),
            )
            for n in range(24)
        ]
        folder = write_tables(
            tmp_path / str(last_day_points), {"master_games": games * 2}
        )
        return dict(
            game_outcome_model(spark, folder)
            .select("game_id", "home_win_chance")
            .collect()
        )

    probs_with_losses = predict_win_probabilities(0)
    assert probs_with_losses == predict_win_probabilities(200)
    assert probs_with_losses["20"] > 0.5 > probs_with_losses["21"]
    assert 0 < probs_with_losses["23"] < 1


def test_models_predict_without_training_data(spark, collection):
    folder = collection(
        job_queue=[dict(id=1, endpoint_name="New", status="pending", created_at=START)],
        api_responses=[
            {**make_response(1, "New", {}, None, worker_ip=None), "params": None}
        ],
    )
    assert (
        0
        < job_duration_model(spark, folder, cutoff=START).first().predicted_hours
        < math.inf
    )
    assert failure_risk_model(spark, folder, cutoff=START).first().risk == 0.5


def test_injected_anomalies_are_flagged_with_expected_reason(spark, collection, output):
    def make_box_body(points, row_count=10, header="POINTS"):
        return body((["PLAYER_ID", header], [[n, points] for n in range(row_count)]))

    history = [
        make_response(-n, "Box", {}, make_box_body(15 + n % 10, 9 + n % 3))
        for n in range(1, 200)
    ]
    # Synthetic anomalies, keyed by the reason the model should report.
    anomalies = {
        "unreadable body": make_box_body(20)[:-5],
        "row count": make_box_body(20, row_count=400),
        "least points": make_box_body(9000),
        "string column points": make_box_body("many"),
        "bigint column score": make_box_body(20, header="SCORE"),
        "absent bigint column points": body((["PLAYER_ID"], [[n] for n in range(10)])),
    }
    new_responses = [
        make_response(n, "Box", {}, text)
        for n, text in enumerate([*anomalies.values(), make_box_body(18)])
    ]
    folder = collection(
        api_responses=[
            *history,
            *new_responses,
            *new_responses,
            make_response(50, "Unseen", {}, make_box_body(1)),
        ]
    )
    scored_rows = sorted(
        unusual_response_model(spark, folder, cutoff=START, model_dir=output).collect()
    )
    assert [row.is_unusual for row in scored_rows] == [True] * len(anomalies) + [
        False,
        False,
    ]
    assert [row.reason for row in scored_rows[: len(anomalies)]] == list(anomalies)
    rescored_df = unusual_response_model(
        spark, folder, cutoff=START, model_dir=output, reuse=True
    )
    assert sorted(rescored_df.collect()) == scored_rows


def reference_ratings(master_games):
    columns = [
        "league_name",
        "season",
        "game_id",
        "home_team_id",
        "away_team_id",
        "home_points",
        "away_points",
    ]
    games_by_team = defaultdict(list)
    for game in {tuple(row[name] for name in columns) for row in master_games}:
        league, season, _, home, away, home_points, away_points = game
        if None not in game and home != away and re.fullmatch(r"\d{4}(-\d\d)?", season):
            games_by_team[league, season, home].append(
                ((league, season, away), home_points - away_points)
            )
            games_by_team[league, season, away].append(
                ((league, season, home), away_points - home_points)
            )
    strength = dict.fromkeys(games_by_team, 0.0)
    for _ in range(200):
        strength = {
            team: statistics.fmean(
                margin + 0.8 * strength[opponent] for opponent, margin in games
            )
            for team, games in games_by_team.items()
        }
    return {
        team: (
            len(games),
            statistics.fmean(margin for _, margin in games),
            100 + strength[team],
        )
        for team, games in games_by_team.items()
    }


def test_ratings_match_brute_force_reference(spark, awkward, awkward_dir):
    expected = reference_ratings(awkward["master_games"])
    assert max(Counter(team[:2] for team in expected).values()) > 2
    ratings_df = team_strength_ratings(spark, awkward_dir)
    rows = ratings_df.collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row[3:] == pytest.approx(expected[row[:3]], abs=1e-6)
