"""Landing files, log files and database tables are ingested without data loss.

The database is Derby, embedded in Spark's JVM.
"""

import uuid
from collections import Counter
from pathlib import Path

import pytest
from statlake.sources import files
from tests.tables import to_multiset, read_stored_table
from tests.test_ingest import RESPONSES


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes a collection's responses as three JSON landing files."""

    def write_landing_files(folder):
        responses_df = read_stored_table(spark, "api_responses", folder).repartition(3)
        writer = responses_df.write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.json(str(tmp_path / "landing"))
        return str(tmp_path / "landing")

    return write_landing_files


def test_landing_files_round_trip_exactly(spark, awkward_dir, land, tmp_path):
    assert files.read_landed_lines(spark, str(tmp_path / "landing")).count() == 0
    responses_df = read_stored_table(spark, "api_responses", awkward_dir)
    landed_df = files.read_landed_lines(spark, land(awkward_dir))
    assert to_multiset(landed_df.select(*responses_df.columns)) == to_multiset(
        responses_df
    )
    assert landed_df.select("source_file").distinct().count() == 3


def test_landed_responses_are_imported_once(spark, awkward_dir, land, collection):
    landing_dir = land(awkward_dir)
    folder = collection()
    expected = to_multiset(
        read_stored_table(spark, "api_responses", awkward_dir).distinct()
    )
    assert (
        to_multiset(
            files.import_landing(spark, folder, folder, landing_dir=landing_dir)
        )
        == expected
    )
    assert (
        files.import_landing(spark, folder, folder, landing_dir=landing_dir).count()
        == 0
    )
    assert to_multiset(read_stored_table(spark, "api_responses", folder)) == expected


def test_inspection_quarantines_unreadable_responses_and_malformed_lines(
    spark, land, collection
):
    folder = collection(api_responses=RESPONSES * 2)
    landing_dir = land(folder)
    # Synthetic corrupt records: a truncated line and a JSON object that is not a response.
    Path(landing_dir, "damaged.json").write_text(
        '{"response_id": 77, "bo\n{"note": 1}\n'
    )

    files.inspect_landing(spark, folder, folder, landing_dir=landing_dir)
    report_df = files.inspect_landing(spark, folder, folder, landing_dir=landing_dir)
    assert Counter(row.status for row in report_df.collect()) == {
        "ok": 6,
        "empty": 2,
        "unreadable": 1,
    }
    (quarantined_row,) = read_stored_table(
        spark, "quarantined_responses", folder
    ).collect()
    assert (quarantined_row.body, "/landing/" in quarantined_row.source_file) == (
        RESPONSES[3]["body"],
        True,
    )
    assert read_stored_table(spark, "quarantined_lines", folder).count() == 2


def test_log_line_numbers_are_continuous_across_input_splits(
    spark, collection, tmp_path
):
    # Synthetic log lines.
    logs = {"w1": [f"line {n}" * (n % 3) for n in range(1, 600)], "w2": ["only"]}
    for worker, lines in logs.items():
        (tmp_path / "logs" / worker).mkdir(parents=True)
        (tmp_path / "logs" / worker / "runner.log").write_text("\n".join(lines))

    folder = collection()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        files.import_logs(spark, folder, folder, log_dir=str(tmp_path / "logs"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert to_multiset(read_stored_table(spark, "worker_logs", folder)) == to_multiset(
        (worker, "runner.log", line_no, line)
        for worker, lines in logs.items()
        for line_no, line in enumerate(lines, start=1)
    )


@pytest.fixture
def url(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
