"""Copy-on-write updates and deletes that rewrite only the files containing affected rows."""

import logging
from collections.abc import Callable
from posixpath import dirname

from pyspark.sql import DataFrame

from statlake.sources.folders import TablePaths, get_merged_schema
from statlake.sources.schemas import TABLE_SCHEMAS
from statlake.sources.stored_files import collect_file_paths

log = logging.getLogger(__name__)


def rewrite_files(
    paths: TablePaths,
    table: str,
    changed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the files listed in `changed.file_path` by applying `transform` to their rows.

    The affected files are replaced atomically, and other files are untouched. If `changed` is
    empty, nothing is written, except to create a missing table. Hive-partitioned tables are
    rewritten in full, because reading an individual file would lose its partition columns.
    """
    files = collect_file_paths(changed)
    if paths[table] and not files:
        return
    current_paths = set(paths[table])
    if all(file in current_paths or dirname(file) in current_paths for file in files):
        output_path = paths.new_patch(table, files)
    else:
        files, output_path = paths[table], paths.new_load(table, "snapshot")

    schema = get_merged_schema(paths.spark, TABLE_SCHEMAS[table], files)
    rows = paths.spark.read.schema(schema).parquet(*files)
    transform(rows).select(*rows.columns).write.parquet(output_path)
    log.info("%s: rewrote %d paths", table, len(files))
