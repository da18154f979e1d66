"""Updates and deletes rewrite only the affected files, and a rerun writes nothing."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statlake.calls.failures import purge_resolved_failures, release_retryable_failures
from statlake.fleet.jobs import apply_job_outcomes, reset_stale_jobs
from statlake.functions.catalog import AS_OF
from statlake.sources.folders import TablePaths
from tests.tables import (
    list_all_paths,
    to_multiset,
    stopped_before_writing,
    read_stored_table,
    write_file,
)

OLD_TIMESTAMP = datetime(2026, 1, 1)
RUNNING_JOB = dict(endpoint_name="Box", status="running", worker_ip="w1.invalid")
FAILED_CALL_ROW = dict(
    endpoint_prefix="apex_box", id_column="gameid", error_message="Read timed out"
)


@pytest.fixture
def folder(collection):
    """A job queue and failure log of three files each. Only id 3, in the second file, should change."""
    # Synthetic log line.
    log_line = "2026-01-01 01:00:00,000 - INFO - Job #3 (Box) completed successfully."
    collection_dir = collection(
        worker_logs=[
            dict(RUNNING_JOB, log_name="worker.log", line_no=1, log_line=log_line)
        ],
        game_stats=[
            dict(league_name="Apex", endpoint_name="Box", dataset="a", game_id="3")
        ],
    )
    for file_index, ids in enumerate([(1, 2), (3, 4), (5,)]):
        timestamps = {row_id: OLD_TIMESTAMP if row_id == 3 else AS_OF for row_id in ids}
        jobs = [
            dict(RUNNING_JOB, id=row_id, started_at=timestamps[row_id])
            for row_id in ids
        ]
        failed_calls = [
            dict(
                FAILED_CALL_ROW,
                id=row_id,
                id_value=str(row_id),
                failed_at=timestamps[row_id],
            )
            for row_id in ids
        ]
        for table, rows in (("job_queue", jobs), ("failed_api_calls", failed_calls)):
            path = Path(collection_dir, f"{table}.parquet", f"{file_index}.parquet")
            write_file(path, table, rows)
            pq.write_table(
                pq.read_table(path).append_column("ticket", pa.array(ids)), path
            )
    return collection_dir


@pytest.mark.parametrize(
    ("job", "table", "status"),
    [
        (reset_stale_jobs, "job_queue", "pending"),
        (apply_job_outcomes, "job_queue", "completed"),
        (purge_resolved_failures, "failed_api_calls", None),
        (release_retryable_failures, "failed_api_calls", None),
    ],
)
def test_changing_one_row_rewrites_one_file(spark, folder, job, table, status):
    rows_before = to_multiset(read_stored_table(spark, table, folder))
    with stopped_before_writing(table):
        job(spark, folder, folder)
    assert to_multiset(read_stored_table(spark, table, folder)) == rows_before

    assert job(spark, folder, folder).count() == 5
    *unchanged_paths, patch_path = TablePaths(spark, folder)[table]
    assert [Path(path).name for path in unchanged_paths] == ["0.parquet", "2.parquet"]
    rows = [row.asDict() for row in spark.read.parquet(patch_path).collect()]
    expected = {3: status, 4: "running"} if status else {4: None}
    assert {row["ticket"]: row.get("status") for row in rows} == expected

    paths_before_rerun = list_all_paths(folder)
    job(spark, folder, folder)
    assert list_all_paths(folder) == paths_before_rerun


def test_updating_partitioned_table_preserves_partition_columns(spark, tmp_path):
    for region, started_at in (("east", OLD_TIMESTAMP), ("west", AS_OF)):
        path = tmp_path / "job_queue.parquet" / f"region={region}" / "0.parquet"
        write_file(path, "job_queue", [dict(RUNNING_JOB, id=1, started_at=started_at)])
    reset_stale_jobs(spark, str(tmp_path), str(tmp_path))
    queue_df = read_stored_table(spark, "job_queue", tmp_path).select(
        "region", "status"
    )
    assert to_multiset(queue_df) == to_multiset(
        [("east", "pending"), ("west", "running")]
    )
