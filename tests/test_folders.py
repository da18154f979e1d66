"""Tests that readers see only committed loads and that written data is never lost."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from statlake.sources.files import compact_table
from statlake.sources.folders import (
    SUCCESS_MARKER_CONFIG_KEY,
    TablePaths,
    ensure_checkpoint_dir,
    staging_folder,
)
from statlake.sources.schemas import MASTER_TEAMS_SCHEMA
from tests.tables import to_multiset, read_stored_table

TEAMS = [dict(team_id=1, league_name="Apex"), dict(team_id=2, league_name="Sol-2")]


def read_team_ids(spark, paths):
    teams_df = spark.read.schema(MASTER_TEAMS_SCHEMA).parquet(*paths["master_teams"])
    return sorted(row.team_id for row in teams_df.collect())


def write_team(spark, paths, team_id, kind="append"):
    team_df = spark.range(team_id, team_id + 1, 1, 1).toDF("team_id")
    team_df.write.parquet(paths.new_load("master_teams", kind))


def test_missing_tables_and_invalid_paths(spark, collection, tmp_path):
    assert read_team_ids(spark, TablePaths(spark, collection())) == []
    with pytest.raises(FileNotFoundError):
        compact_table(spark, collection(), table="no_such_table")
    with pytest.raises(FileNotFoundError):
        TablePaths(spark, str(tmp_path / "mistyped"))
    with pytest.raises(ValueError, match="plain table name"):
        TablePaths(spark, collection()).new_load("../outside", "append")


def test_failed_and_partial_loads_are_ignored(spark, collection):
    folder = collection(master_teams=TEAMS)
    failing_df = spark.range(1).select(
        raise_error("lost").cast("bigint").alias("team_id")
    )
    with pytest.raises(PySparkException):
        failing_df.write.parquet(
            TablePaths(spark, folder).new_load("master_teams", "snapshot")
        )

    # A job that crashes mid-commit leaves some data files but no success marker.
    partial_load = Path(
        TablePaths(spark, folder).new_load("master_teams", "append").split(":")[1]
    )
    partial_load.mkdir()
    shutil.copy(Path(folder, "master_teams.parquet"), partial_load)
    assert read_team_ids(spark, TablePaths(spark, folder)) == [1, 2]

    write_team(spark, TablePaths(spark, folder), 3)
    assert read_team_ids(spark, TablePaths(spark, folder)) == [1, 2, 3]


def test_new_load_raises_when_success_markers_are_disabled(spark, collection):
    spark.conf.set(SUCCESS_MARKER_CONFIG_KEY, "false")
    try:
        with pytest.raises(RuntimeError, match="would never count"):
            TablePaths(spark, collection()).new_load("master_teams", "append")
    finally:
        spark.conf.unset(SUCCESS_MARKER_CONFIG_KEY)


def test_old_versions_stay_readable_and_copies_are_self_contained(
    spark, collection, tmp_path
):
    folder = collection(master_teams=TEAMS)
    write_team(spark, TablePaths(spark, folder), 3)
    old_paths = TablePaths(spark, folder)
    assert read_team_ids(spark, old_paths) == [1, 2, 3]

    write_team(spark, TablePaths(spark, folder), 4, "snapshot")
    write_team(spark, TablePaths(spark, folder), 5)
    assert read_team_ids(spark, old_paths) == [1, 2, 3]
    copied_paths = TablePaths(spark, str(shutil.copytree(folder, tmp_path / "a copy")))
    assert read_team_ids(spark, copied_paths) == [4, 5]
    assert all("/a copy/" in path for path in copied_paths["master_teams"])


def test_writing_to_output_folder_leaves_input_unchanged(spark, collection, output):
    folder = collection(master_teams=TEAMS)
    write_team(spark, TablePaths(spark, folder, output), 3)
    assert read_team_ids(spark, TablePaths(spark, folder, output)) == [1, 2, 3]
    assert read_team_ids(spark, TablePaths(spark, folder, f"file:{folder}/")) == [1, 2]
    assert [path.name for path in Path(folder).iterdir()] == ["master_teams.parquet"]


def test_write_raises_on_concurrent_modification(spark, collection):
    folder = collection(master_teams=TEAMS)
    first = TablePaths(spark, folder)
    second = TablePaths(spark, folder)
    assert read_team_ids(spark, first) == read_team_ids(spark, second)
    write_team(spark, first, 3)
    spark.range(1).write.parquet(second.new_load("other", "snapshot"))
    with pytest.raises(RuntimeError, match="Another job changed master_teams"):
        write_team(spark, second, 4)
    assert read_team_ids(spark, TablePaths(spark, folder)) == [1, 2, 3]


def test_partition_load_replaces_only_its_partition_and_unpartitioned_loads(
    spark, collection
):
    folder = collection(master_teams=TEAMS)
    for kind, rows in (
        ("part=a", [(3, "a"), (4, "b")]),
        ("part=b", [(5, "a"), (6, "b")]),
    ):
        teams_df = spark.createDataFrame(rows, "team_id bigint, part string")
        load_path = TablePaths(spark, folder).new_load("master_teams", kind)
        teams_df.write.partitionBy("part").parquet(load_path)
    assert read_team_ids(spark, TablePaths(spark, folder)) == [3, 5, 6]


def test_compaction_merges_loads_and_preserves_rows(spark, collection):
    folder = collection(master_teams=TEAMS)
    for team_id in (3, 3, 4):
        write_team(spark, TablePaths(spark, folder), team_id)
    expected = to_multiset(read_stored_table(spark, "master_teams", folder))
    compact_table(spark, folder, folder, table="master_teams")
    compacted_df = read_stored_table(spark, "master_teams", folder)
    assert (to_multiset(compacted_df), len(compacted_df.inputFiles())) == (expected, 1)


def test_log_compaction_keeps_latest_entry_per_key(spark, collection):
    folder = collection()
    entries = [
        (1, "a", 0),
        (None, "b", 0),
        (2, "c", 0),
        (1, "changed", 1),
        (None, "later", 2),
    ]
    log_df = spark.createDataFrame(entries, "id int, text string, batch_id bigint")
    log_df.write.parquet(TablePaths(spark, folder).new_load("log", "append"))
    compacted_df = compact_table(
        spark, folder, table="log", cluster_by=["id"], log_keys=["id"]
    )
    assert to_multiset(compacted_df) == to_multiset(entries[2:])


def test_staging_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    original_dir = ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        with staging_folder(spark) as folder:
            assert Path(folder).parent == tmp_path
            assert Path(folder).is_dir()
        assert list(tmp_path.iterdir()) == []
    finally:
        spark.conf.set("spark.checkpoint.dir", original_dir)
