"""Tests that jobs return the same rows on the code paths for large or skewed tables."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from statlake.cli import JOB_MODULES, JOBS
from statlake.ingest import arrivals
from statlake.operators import joins, ordering
from tests.tables import to_multiset


@contextmanager
def as_if_large():
    """Temporarily treat every duplicate key as a hot key and disable row-count-based broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(joins.join_around_hot_keys.__kwdefaults__, "hot_key_rows", 2)
        for module in [*JOB_MODULES, arrivals, joins, ordering]:
            patch.setattr(module, "MAX_BROADCAST_ROWS", -1, raising=False)
        yield


def test_response_scores_are_unchanged_on_large_model_path(spark, data_root):
    folder = str(data_root / "sf0.001")
    expected = to_multiset(JOBS["unusual_response_model"](spark, folder))
    with as_if_large():
        assert (
            expected
            and to_multiset(JOBS["unusual_response_model"](spark, folder)) == expected
        )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_status_stays_distributed_across_partitions(spark, tmp_path):
    status = when(col("id") % 2 == 0, "completed").otherwise(col("id").cast("string"))
    queue_df = spark.range(400, numPartitions=4).withColumn("status", status)
    queue_df.write.parquet(str(tmp_path / "job_queue.parquet"))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with as_if_large():
            report_df = JOBS["queue_status_report"](spark, str(tmp_path))
        rows = report_df.select("status", spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({row.task for row in rows if row.status == "completed"}) > 1
