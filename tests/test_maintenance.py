"""Jobs that rewrite the job queue, the failure log or the stored games are idempotent."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull

from statlake.calls import failures
from statlake.fleet import jobs
from statlake.functions.catalog import AS_OF
from statlake.plans.backlog import missing_games_newest_first, plan_missing_work
from statlake.plans.workload import assign_work_round_robin
from statlake.quality.soundness import compact_repeated_collections
from tests.tables import (
    COLUMN_TYPES_BY_TABLE,
    LEAGUES,
    START,
    to_multiset,
    endpoint,
    read_stored_table,
)


@pytest.fixture
def folders(awkward_dir, output):
    return awkward_dir, output


def test_enqueue_creates_the_queue_and_skips_active_jobs(spark, collection):
    folder = collection(endpoints=[endpoint("Box", shard_count=4), endpoint("Career")])
    options = dict(extra_args="--league Apex", shard_count=2)
    jobs.enqueue_jobs(spark, folder, folder, endpoints=["Box"], **options)
    second_run_df = jobs.enqueue_jobs(spark, folder, folder, **options)
    assert to_multiset(second_run_df.select("endpoint_name", "action")) == to_multiset(
        [("Box", "skipped"), ("Career", "added")] * 2
    )

    queued_jobs = sorted(read_stored_table(spark, "job_queue", folder).collect())
    assert [job.id for job in queued_jobs] == [1, 2, 3, 4]
    assert {(job.status, job.created_at) for job in queued_jobs} == {("pending", AS_OF)}
    assert (
        queued_jobs[0].extra_args
        == "--league Apex --since-season 1996-97 --until-season 2010-11"
    )


def test_queue_repairs_are_persisted_and_idempotent(spark, folders, awkward):
    assert jobs.apply_job_outcomes(spark, *folders).filter(col("changed")).count() > 0
    assert jobs.apply_job_outcomes(spark, *folders).filter(col("changed")).count() == 0
    assert jobs.reset_stale_jobs(spark, *folders).filter(col("was_reset")).count() > 0
    assert jobs.reset_stale_jobs(spark, *folders).filter(col("was_reset")).count() == 0
    queue_df = read_stored_table(spark, "job_queue", *folders)
    assert (queue_df.columns, queue_df.count()) == (
        list(COLUMN_TYPES_BY_TABLE["job_queue"]),
        len(awkward["job_queue"]),
    )


def test_failure_log_upsert_is_idempotent(spark, folders):
    first_run_rows = failures.upsert_failure_log(spark, *folders).collect()
    assert to_multiset(failures.upsert_failure_log(spark, *folders)) == to_multiset(
        first_run_rows
    )
    assert len({row.id for row in first_run_rows}) == len(first_run_rows)


def test_purging_keeps_exactly_the_unresolved_failures(spark, folders):
    original_rows = read_stored_table(spark, "failed_api_calls", *folders).collect()
    resolved_by_id = dict(
        failures.purge_resolved_failures(spark, *folders)["id", "resolved"].collect()
    )
    assert set(resolved_by_id.values()) == {True, False}
    unresolved_rows = to_multiset(
        row for row in original_rows if not resolved_by_id[row.id]
    )
    assert (
        to_multiset(read_stored_table(spark, "failed_api_calls", *folders))
        == unresolved_rows
    )


def test_released_failures_move_from_log_to_backlog(spark, collection):
    # Synthetic error messages.
    entries = [
        ("timeout", START),
        ("timeout", None),
        ("timeout", AS_OF),
        ("Bad request", START),
    ]
    key_fields = dict(endpoint_prefix="apex_box", id_column="game_id")
    folder = collection(
        endpoints=[endpoint("Box", "game_id")],
        master_games=[dict(league_name="Apex", game_id=str(n)) for n in range(4)],
        failed_api_calls=[
            dict(
                key_fields,
                id=n,
                id_value=str(n),
                error_message=message,
                failed_at=failed_at,
            )
            for n, (message, failed_at) in enumerate(entries)
        ],
    )
    assert missing_games_newest_first(spark, folder).count() == 0
    failures.release_retryable_failures(spark, folder, folder)
    backlog = missing_games_newest_first(spark, folder).collect()
    assert sorted(row.game_id for row in backlog) == ["0", "1"]


def test_compaction_preserves_all_columns_and_rows_with_null_game_id(spark, folders):
    null_id_rows = to_multiset(
        read_stored_table(spark, "game_stats", *folders).filter(isnull("game_id"))
    )
    retained_count = sum(
        row.rows_after
        for row in compact_repeated_collections(spark, *folders).collect()
    )

    game_stats_df = read_stored_table(spark, "game_stats", *folders)
    assert to_multiset(game_stats_df.filter(isnull("game_id"))) == null_id_rows
    assert game_stats_df.count() == retained_count + null_id_rows.total()
    second_run_rows = compact_repeated_collections(spark, *folders).collect()
    assert all(row.rows_after == row.rows_before for row in second_run_rows)


def test_hot_key_handling_does_not_change_compaction_results(spark, awkward_dir):
    baseline_rows = compact_repeated_collections(spark, awkward_dir).collect()
    assert {row.rows_before >= 4 for row in baseline_rows} == {True, False}
    assert to_multiset(
        compact_repeated_collections(spark, awkward_dir, hot_key_rows=4)
    ) == to_multiset(baseline_rows)


def test_planning_overwrites_previous_plan_and_warns_of_unplannable_endpoints(
    spark, collection, caplog
):
    catalog = [endpoint("Almanac"), endpoint("Daily", "date_from")]
    folder = collection(leagues=LEAGUES, endpoints=catalog)
    plan_missing_work(spark, folder, folder)
    plan_missing_work(spark, folder, folder)
    assert read_stored_table(spark, "work_plan", folder).count() == len(LEAGUES)
    assert "No rule plans Daily" in caplog.text


@pytest.mark.usefixtures("many_partitions")
def test_worker_partitions_are_sorted_across_files(spark, folders):
    files = sorted(assign_work_round_robin(spark, *folders, workers=3).inputFiles())
    row_counts = []
    for worker in range(3):
        worker_files = [
            path.removeprefix("file://")
            for path in files
            if f"worker_no={worker}/" in path
        ]
        positions = [
            pos
            for path in worker_files
            for pos in pq.read_table(path)["worker_pos"].to_pylist()
        ]
        assert len(worker_files) > 1
        assert positions == list(range(1, len(positions) + 1))
        row_counts.append(len(positions))
    assert max(row_counts) - min(row_counts) <= 1
