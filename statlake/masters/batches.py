"""Incremental batch upserts into the master tables and failure log, with a per-key change log.

A batch contains the responses fetched in a time window. Each table applies its own merge rules and
rewrites only the files containing the batch's keys. The table, its ledger of merged responses, the
`change_log` and the `merge_history` are committed atomically, so an interrupted batch can safely be
rerun, and a replayed or empty batch writes nothing.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import pairwise
from operator import ge, lt

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from statlake.calls.failures import FAILURE_LOG, get_final_failures, log_failures
from statlake.functions.catalog import AS_OF
from statlake.masters.tables import STAGES, merge_listings
from statlake.operators.merges import CHANGE_LOG, MERGE_HISTORY, Batch
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import API_RESPONSES_SCHEMA

MASTERS_BY_TABLE = {master.table: master for master in STAGES.values()}
KEYED_TABLES = (*MASTERS_BY_TABLE, FAILURE_LOG.name)


def _next_batch_no(paths: TablePaths) -> int:
    history = paths.spark.read.schema(MERGE_HISTORY).parquet(*paths["merge_history"])
    return (history.agg(F.max("batch_no")).first()[0] or 0) + 1


def merge_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime | None,
    until: datetime | None,
    tables: Sequence[str] = KEYED_TABLES,
    batch_no: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge the responses fetched in the window `[since, until)` into the keyed `tables`.

    Returns one merge history row per changed table, reporting the files read, rewritten and kept.
    `batch_no` defaults to the next available batch number.
    """
    if unknown := set(tables) - set(KEYED_TABLES):
        raise ValueError(
            f"Not tables that are merged by key: {', '.join(sorted(unknown))}"
        )
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))
    batch_no = _next_batch_no(paths) if batch_no is None else batch_no

    responses = spark.read.schema(API_RESPONSES_SCHEMA).parquet(*paths["api_responses"])
    for compare, bound in ((ge, since), (lt, until)):
        if bound is not None:
            bound_ts = lit(bound.isoformat()).cast("timestamp_ntz")
            responses = responses.filter(compare(col("fetched_at"), bound_ts))

    batch = Batch(
        batch_no, *responses.agg(F.min("response_id"), F.max("response_id")).first()
    )

    def merge(table: str) -> None:
        if table in MASTERS_BY_TABLE:
            merge_listings(
                paths, MASTERS_BY_TABLE[table], responses, as_of, logged_as=batch
            )
        else:
            log_failures(get_final_failures(responses), paths, logged_as=batch)

    if batch.first_response is not None:
        # Merge concurrently: each merge is many short steps, and tables share only append-only logs.
        ensure_checkpoint_dir(spark)
        with ThreadPoolExecutor(len(KEYED_TABLES)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(merge), t)
                for t in set(tables)
            ]
        for future in futures:
            future.result()

    history = spark.read.schema(MERGE_HISTORY).parquet(
        *paths.current()["merge_history"]
    )
    return history.filter(col("batch_no") == batch_no)


def merge_daily_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 2,
    tables: Sequence[str] = KEYED_TABLES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill older responses in one batch, then merge one batch for each of the last `days` days.

    The final batch also includes all later responses. Returns the full change log: one row per
    batch, table and inserted or updated key, with the response that supplied its values, the key's
    `rows_before`, and the post-merge `table_rows`. Keys containing nulls are merged but not logged.
    """
    output_dir = output_dir or new_scratch_path(spark)
    paths = TablePaths(spark, data_dir, output_dir)
    midnight = datetime.combine(as_of.date(), datetime.min.time())
    bounds = [
        None,
        *(midnight - timedelta(days=days_ago) for days_ago in range(days, 0, -1)),
        None,
    ]

    for batch_no, (since, until) in enumerate(pairwise(bounds), _next_batch_no(paths)):
        batch_kwargs = {"since": since, "until": until, "batch_no": batch_no}
        merge_batch(
            spark, data_dir, output_dir, **batch_kwargs, tables=tables, as_of=as_of
        )
    return spark.read.schema(CHANGE_LOG).parquet(*paths.current()["change_log"])
