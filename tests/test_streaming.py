"""Streams end up with the batch answer, whatever the order, repeats, stops and replays."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from statlake.sources.files import compact_table
from statlake.sources.folders import TablePaths
from statlake.streaming.collection import (
    stream_coverage_progress,
    stream_land_responses,
    stream_live_play_totals,
    stream_master_games,
)
from statlake.streaming.fleet import (
    stream_failure_alerts,
    stream_job_tracking,
    stream_worker_sessions,
)
from tests.tables import (
    START,
    to_multiset,
    body,
    endpoint,
    make_response,
    read_stored_table,
    write_file,
    write_tables,
)

# Each job with the table that it follows, and a log that it keeps.
STREAMS = {
    stream_master_games: ("api_responses", "live_master_games"),
    stream_coverage_progress: ("api_responses", "backfill_moves"),
    stream_failure_alerts: ("api_responses", "failure_alerts"),
    stream_worker_sessions: ("api_responses", "worker_sessions"),
    stream_job_tracking: ("worker_logs", "job_states"),
    stream_live_play_totals: ("game_stats", "live_play_totals"),
}


def append_table_file(folder, table, rows):
    """Drop one more file into a table's folder."""
    home = Path(folder, f"{table}.parquet")
    write_file(home / f"part-{len(list(home.glob('*')))}.parquet", table, rows)


@contextmanager
def crashing_after_each_batch():
    """Streams die after a batch's tables are written, but before Spark notes the batch as done."""
    register = DataStreamWriter.foreachBatch

    def register_crashing(writer, process):
        def crash(batch, batch_id):
            process(batch, batch_id)
            raise InterruptedError("stopped by the test")

        return register(writer, crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", register_crashing)
        yield


@pytest.fixture(scope="module")
def streamed(spark, awkward, tmp_path_factory):
    """Each job's result and folder after three deliveries that overlap.

    The second is written and compacted, and then replayed because the stream died.
    """
    folders = {job: str(tmp_path_factory.mktemp(job.__name__)) for job in STREAMS}
    shuffled = {
        name: random.Random(3).sample(rows, len(rows)) for name, rows in awkward.items()
    }

    def run(job, delivery):
        source, folder = STREAMS[job][0], folders[job]
        append_table_file(
            folder, source, shuffled[source][delivery::3] + shuffled[source][::7]
        )
        return job(spark, folder, folder), folder

    def begin(job):
        still = {
            name: rows for name, rows in awkward.items() if name != STREAMS[job][0]
        }
        write_tables(Path(folders[job]), still)
        run(job, 0)

    def crash(job):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run(job, 1)

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        list(pool.map(begin, STREAMS))
        with crashing_after_each_batch():
            list(pool.map(crash, STREAMS))
        return {job: pool.submit(run, job, 2) for job in STREAMS}


def make_responses_at(seconds, **changes):
    return [
        make_response(
            second,
            "Box",
            {},
            None,
            fetched_at=START + timedelta(seconds=second),
            **changes,
        )
        for second in seconds
    ]


def test_late_successes_withdraw_an_alert(spark, collection):
    folder = collection()
    append_table_file(
        folder,
        "api_responses",
        make_responses_at([0, 1, 2], error_message="x") + make_responses_at([3, 4]),
    )
    assert stream_failure_alerts(spark, folder, folder).count() == 2
    append_table_file(folder, "api_responses", make_responses_at([-1, -2]))
    alerts = stream_failure_alerts(spark, folder, folder)
    assert [row.window_start for row in alerts.collect()] == [START]


def test_a_late_call_unites_two_sessions(spark, collection):
    folder = collection()
    for seconds in ([0, 600, 901, 5000], [300]):
        append_table_file(folder, "api_responses", make_responses_at(seconds))
        sessions = sorted(stream_worker_sessions(spark, folder, folder).collect())
    found = [((row.first_call_at - START).seconds, row.calls) for row in sessions]
    assert found == [(0, 3), (901, 1), (5000, 1)]


def test_a_replayed_batch_appends_nothing(spark, collection):
    folder = collection()
    append_table_file(
        folder, "api_responses", make_responses_at(range(5), error_message="x")
    )
    with crashing_after_each_batch(), pytest.raises(StreamingQueryException):
        stream_failure_alerts(spark, folder, folder)
    stream_failure_alerts(spark, folder, folder)
    assert read_stored_table(spark, "failure_alerts", folder).count() == 2


def test_streams_read_the_first_snapshot_and_then_only_finished_appends(
    spark, collection
):
    play = dict(
        league_name="Apex", endpoint_name="GamePlaysV3", dataset="a", action_number=1
    )
    folder = collection(game_stats=[dict(play, game_id="replaced")])

    def load(kind, game_id):
        path = Path(
            TablePaths(spark, folder).new_load("game_stats", kind).removeprefix("file:")
        )
        write_file(path / "rows.parquet", "game_stats", [dict(play, game_id=game_id)])
        return path / "_SUCCESS"

    def streamed_games():
        return sorted(
            row.game_id
            for row in stream_live_play_totals(spark, folder, folder).collect()
        )

    load("snapshot", "1").touch()
    marker = load("append", "2")
    assert streamed_games() == ["1"]
    marker.touch()
    compact_table(spark, folder, folder, table="game_stats")
    assert streamed_games() == ["1", "2"]
    assert read_stored_table(spark, "live_plays", folder).count() == 2


def test_a_correction_can_take_a_teams_only_play(spark, collection):
    folder = collection()
    play = dict(
        league_name="Apex", endpoint_name="GamePlaysV3", dataset="a", game_id="1"
    )
    corrections = [
        dict(team_id=9, points=3),
        dict(team_id=2, points=2, data_collected_date=START),
    ]
    for correction in corrections:
        append_table_file(
            folder, "game_stats", [dict(play, action_number=4, **correction)]
        )
        totals = stream_live_play_totals(spark, folder, folder)
    assert to_multiset(totals) == to_multiset([("Apex", "1", 2, 1, 2, 4)])
