"""File metadata helpers for jobs that index or rewrite a subset of a table's files."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64


def file_path() -> Column:
    """Return the URI of a row's source file."""
    return col("_metadata.file_path").alias("file_path")


def file_id() -> Column:
    """Return a hash identifying a row's source file. It changes if the file is overwritten."""
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    metadata_cols = "_metadata.file_size", "_metadata.file_modification_time"
    return xxhash64(path_suffix, *metadata_cols).alias("file_id")


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List each file's `file_id`, `file_path`, `bytes` and `written_at` without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .select(
            file_id(),
            file_path(),
            col("length").alias("bytes"),
            col("modificationTime").alias("written_at"),
        )
    )


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct `file_path` values, normalized to the format TablePaths uses.

    This is safe to collect because the driver already holds the path of every file Spark scans.
    """
    uris = df.select("file_path").distinct().collect()
    return sorted(re.sub(r"\A([\w+.-]+):///", r"\1:/", unquote(uri)) for (uri,) in uris)
