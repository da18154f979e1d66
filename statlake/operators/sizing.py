"""Partition sizing helpers that bound per-task memory use as tables grow.

Spark sizes tasks by compressed bytes, and the stored tables compress about 30x. By default, a task
that sorts or groups full rows would hold millions of them, taking gigabytes of memory.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 300_000

BYTES_PER_TASK = 8 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_task_count(n_rows: int) -> int:
    """Return the number of tasks needed to sort or group `n_rows` rows."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def spread(rows: DataFrame, keys: Sequence[str | Column], n_rows: int) -> DataFrame:
    """Repartition by `keys` into enough partitions to join or group about `n_rows` rows on them.

    If one task per core is enough, Spark chooses the partition count.
    """
    spark = rows.sparkSession
    n_tasks = estimate_task_count(n_rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*keys)
    return rows.repartition(max(n_tasks, shuffle_partitions), *keys)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target size of scan and shuffle partitions at BYTES_PER_TASK.

    This covers what `spread` cannot control: map-side shuffle buffers and the merging of partial
    aggregates. Smaller session settings are left unchanged, and larger ones are restored on exit.
    """
    original_sizes = {}
    for setting in TASK_SIZE_SETTINGS:
        if _parse_byte_size(size := spark.conf.get(setting)) > BYTES_PER_TASK:
            original_sizes[setting] = size
            spark.conf.set(setting, BYTES_PER_TASK)
    try:
        yield
    finally:
        for setting, size in original_sizes.items():
            spark.conf.set(setting, size)
