"""End-to-end CLI tests on small collections."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from statlake import cli
from statlake.functions.catalog import AS_OF
from tests.tables import LEAGUES, body, endpoint, make_response, read_stored_table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a job on a collection and returns its stdout."""

    def run_job(data_dir, job, *args):
        assert cli.main([job, data_dir, *map(str, args)], now=AS_OF) == 0
        return capsys.readouterr().out

    return run_job


def test_dry_run_prints_changes_without_writing(run, collection):
    job = dict(
        id=1,
        endpoint_name="Box",
        status="running",
        started_at=datetime(2026, 2, 28, 20),
    )
    data_dir = collection(job_queue=[job])
    assert "pending" in run(
        data_dir, "reset_stale_jobs", "--dry-run", "--timeout-hours", 3
    )
    assert not Path(data_dir, "loads").exists()
    assert "pending" not in run(data_dir, "reset_stale_jobs")
    assert "pending" in run(data_dir, "reset_stale_jobs", "--as-of", "2026-03-02")


def test_streaming_jobs_ingest_from_landing_directory(spark, run, collection, tmp_path):
    responses = [make_response(n, "Box", {}, body((["N"], [[n]]))) for n in (1, 2, 30)]
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path)
    read_stored_table(
        spark, "api_responses", collection(api_responses=responses)
    ).write.json(str(landing_dir))

    run(data_dir, "stream_land_responses", "--landing-dir", landing_dir)
    assert read_stored_table(spark, "loaded_datasets", data_dir).count() == 3
    run(data_dir, "import_landing", "--landing-dir", landing_dir)
    run(data_dir, "stream_worker_sessions")
    assert sorted(
        row.calls
        for row in read_stored_table(spark, "worker_sessions", data_dir).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    ("now", "last_shard"),
    [
        ("2026-03-01", "--since-season 2016-17 --until-season 2025-26"),
        ("2026-10-01", "--since-season 2018-19 --until-season 2026-27"),
    ],
)
def test_saves_results_with_season_ranges_based_on_as_of_date(
    spark, run, collection, now, last_shard
):
    data_dir = collection(leagues=LEAGUES, endpoints=[endpoint("Box", "game_id")])
    options = [
        "--endpoints",
        "Box",
        "--shard-count",
        3,
        "--extra-args=-v",
        "--as-of",
        now,
    ]
    run(data_dir, "enqueue_jobs", *options, "--save", f"{data_dir}/result")
    saved_args = sorted(
        row.extra_args for row in spark.read.parquet(f"{data_dir}/result").collect()
    )
    assert saved_args[-1] == f"-v {last_shard}"


@pytest.mark.parametrize(
    "arguments",
    [
        ["collect_game_endpoint", "--since-season", "22023"],
        ["collect_game_endpoint", "--endpoint", "Unknown"],
        ["no_such_job"],
        ["classify_errors", "--workers", "3"],
    ],
)
def test_invalid_arguments_exit_with_error_instead_of_traceback(
    run, collection, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        run(collection(), *arguments)
    assert exc_info.value.code
