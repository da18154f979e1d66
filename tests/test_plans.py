"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from statlake.calls.traffic import rate_limit_usage, weekly_quality_report
from statlake.ingest.layouts import infer_table_schemas
from statlake.ingest.open_columns import store_open_ended_columns
from statlake.ingest.validation import load_validated_replies
from statlake.models.collector import unusual_response_model
from statlake.plans import requests
from statlake.plans.backlog import missing_games_in_seasons, missing_player_seasons
from statlake.plans.workload import approx_missing_games
from statlake.quality.coverage import breakdown_samples, partial_landings
from statlake.quality.linkage import repair_game_ids
from statlake.quality.soundness import box_score_reconciliation


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Yield a function that returns a query's plan with automatic broadcast joins disabled."""

    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_plan_operators(plan, operator_name):
    """Return the descriptions of the plan nodes with the given operator name."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator_name}\b", node)
    ]


def test_missing_games_query_pushes_down_filters_and_reads_only_key_columns(plan_of):
    plan = plan_of(missing_games_in_seasons)
    (scan,) = [
        node
        for node in find_plan_operators(plan, "Scan parquet")
        if "game_stats" in node
    ]
    assert "In(endpoint_name" in scan and "EqualTo(dataset,a)" in scan
    assert (
        "struct<game_id:string,league_name:string,endpoint_name:string,dataset:string>"
        in scan
    )
    shuffles = find_plan_operators(plan, "Exchange")
    assert len(shuffles) == 2
    assert all("game_id" in node.split("Arguments")[1] for node in shuffles)
    assert not any("endpoint_name" in node for node in shuffles)


def test_season_grid_is_never_shuffled(plan_of):
    shuffles = find_plan_operators(plan_of(missing_player_seasons), "Exchange")
    assert shuffles and not any("season" in node for node in shuffles)


def test_response_bodies_are_parsed_once_and_not_shuffled(plan_of):
    plan = plan_of(weekly_quality_report)
    assert plan.count("from_json") == 1
    assert not any("body#" in node for node in find_plan_operators(plan, "Exchange"))


@pytest.mark.parametrize("query", [breakdown_samples, requests.test_mode_sample])
def test_sampling_applies_partial_group_limit_before_shuffle(plan_of, query):
    assert any(
        "Partial" in node
        for node in find_plan_operators(plan_of(query), "WindowGroupLimit")
    )


def test_rate_limit_windows_are_partitioned_by_worker_and_minute(plan_of):
    windows = find_plan_operators(plan_of(rate_limit_usage), "Window")
    assert windows and all(
        re.search(r"definition\(worker_ip#\d+, minute#", node) for node in windows
    )


@pytest.fixture
def every_plan_of(spark, plan_of, monkeypatch):
    """Like `plan_of`, but also capture the plan of each write, count, collect and checkpoint."""

    def wrap_with_explain(action, get_df=lambda df: df):
        def wrapper(instance, *args, **kwargs):
            get_df(instance).explain("formatted")
            return action(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    for method_name in ("checkpoint", "count", "collect"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            wrap_with_explain(getattr(dataframe_cls, method_name)),
        )
    patched_parquet = wrap_with_explain(
        DataFrameWriter.parquet, lambda writer: writer._df
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)
    return plan_of


@pytest.mark.parametrize(
    "query", [box_score_reconciliation, partial_landings, approx_missing_games]
)
def test_game_stats_is_scanned_once(every_plan_of, query):
    scans = find_plan_operators(every_plan_of(query), "Scan parquet")
    assert sum("game_stats" in scan for scan in scans) == 1


@pytest.mark.parametrize("query", [infer_table_schemas, unusual_response_model])
def test_response_bodies_are_reduced_before_any_shuffle(every_plan_of, query):
    shuffles = find_plan_operators(every_plan_of(query), "Exchange")
    assert shuffles and not any(
        "body#" in node or "datasets#" in node for node in shuffles
    )


def test_approx_missing_games_does_one_lookup_per_game(plan_of):
    shuffles = find_plan_operators(plan_of(approx_missing_games), "Exchange")
    assert shuffles and not any("endpoint_name" in node for node in shuffles)


@pytest.mark.parametrize("query", [load_validated_replies, store_open_ended_columns])
def test_load_and_report_read_and_parse_each_body_once(every_plan_of, query):
    plans = every_plan_of(query)
    assert (
        sum(
            "body:string" in scan for scan in find_plan_operators(plans, "Scan parquet")
        )
        == 1
    )
    assert len(re.findall(r'"content":\[, [^\n,]*body#', plans)) == 1


def test_game_id_repair_uses_only_equi_joins(every_plan_of):
    assert not re.search("NestedLoop|Cartesian", every_plan_of(repair_game_ids))
