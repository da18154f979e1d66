"""Resolve the paths of each table and allocate folders for new loads and intermediate data.

A table starts as the file or folder `<table>.parquet`, which jobs never modify or delete. Each
write goes to a new folder `loads/<table>/<number>-<token>-<load type>` and is committed once Spark
writes its `_SUCCESS` marker. Writes are therefore atomic: even if a job fails, readers see either
the old table or the new one.

    append        adds rows to the table
    snapshot      replaces the entire table
    import        is an external snapshot, which may contain rows the table never had
    part=<name>   is partitioned by `part` and replaces every path that may overlap that partition
    patch         replaces some files; a manifest in `loads/<table>/kept/` lists the retained paths

A partition is named `<endpoint>` or, at a finer grain, `<endpoint>.<league>.<season>`. An empty
partition name refers to the entire table.

A load can be linked to a parent load of another table through `along_with`. It shares the parent's
token and is committed only once the parent is, so a table and its metadata tables commit together.

Concurrent writes to the same table are not supported.
"""

import re
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from posixpath import basename, dirname

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, crc32, lit, regexp_replace, when
from pyspark.sql.types import StructType

TABLE_NAME_PATTERN = re.compile(r"\w[\w-]*")
FULL_LOAD_MARKERS = ("-snapshot", "-import", "-part=")
SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TablePaths(dict[str, list[str]]):
    """Lazy mapping from table name to its current paths. A missing table maps to an empty list.

    Loads in `output_dir` are applied on top of the tables in `data_dir`, and new loads are written
    to `output_dir`. A job modifies `data_dir` only if both are the same folder.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        if not self._glob(data_dir):
            raise FileNotFoundError(f"No such folder: {data_dir}")
        folders = [
            self._hadoop_path(folder) for folder in (data_dir, output_dir) if folder
        ]
        qualified = [
            folder.getFileSystem(self._hadoop_conf).makeQualified(folder).toString()
            for folder in folders
        ]
        self._folders = list(dict.fromkeys(qualified))
        self._written = set()

    def current(self) -> "TablePaths":
        """Return a new instance for the same folders, with no cached paths."""
        return TablePaths(self.spark, *self._folders)

    def __missing__(self, table: str) -> list[str]:
        return self.setdefault(table, self._look_up(table))

    def _look_up(self, table: str) -> list[str]:
        if not TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} is not a plain table name")
        paths = []
        for folder in self._folders:
            paths += self._glob(f"{folder}/{table}.parquet")
            loads = self._finished_loads(f"{folder}/loads/{table}")
            base_suffixes = (*FULL_LOAD_MARKERS, "-patch")
            base_indices = [
                i for i, load in enumerate(loads) if load.endswith(base_suffixes)
            ]
            for load in loads[max(base_indices, default=0) :]:
                load_type = basename(load).split("-", 2)[2]
                if load_type == "append":
                    paths.append(load)
                elif load_type in ("snapshot", "import"):
                    paths = [load]
                elif load_type == "patch":
                    manifest = self._read_lines(
                        f"{dirname(load)}/kept/{basename(load)}"
                    )
                    paths = [
                        folder + path if path.startswith("/") else path
                        for path in manifest
                    ]
                    paths += self._glob(f"{load}/part=*") or [load]
                else:
                    paths = [
                        path
                        for path in paths
                        if not may_contain_partition(path, load_type)
                    ]
                    paths += self._glob(f"{load}/part=*")
        return paths

    def _finished_loads(self, loads_dir: str) -> list[str]:
        def get_successful_load_tokens(folder: str) -> dict[str, str]:
            loads = map(dirname, self._glob(f"{folder}/[0-9]*/_SUCCESS"))
            return {load: basename(load).split("-")[1] for load in loads}

        tokens = get_successful_load_tokens(loads_dir)
        parent_tables = {token.partition(".")[2] for token in tokens.values()} - {""}
        committed = {
            f"{token}.{parent_table}"
            for parent_table in parent_tables
            for token in get_successful_load_tokens(
                f"{dirname(loads_dir)}/{parent_table}"
            ).values()
        }
        return [
            load
            for load, token in tokens.items()
            if "." not in token or token in committed
        ]

    def new_load(
        self, table: str, load_type: str, along_with: str | None = None
    ) -> str:
        """Return the path for a table's next load, ordered after all others, even uncommitted ones.

        If `along_with` gives the path of a parent load, this load must be written before it.
        """
        if not TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} is not a plain table name")
        if not self._hadoop_conf.getBoolean(SUCCESS_MARKER_CONFIG_KEY, True):
            raise RuntimeError(
                f"A load would never count while {SUCCESS_MARKER_CONFIG_KEY} is off"
            )
        if (
            table in self
            and table not in self._written
            and self[table] != self._look_up(table)
        ):
            raise RuntimeError(
                f"Another job changed {table} after this one read it; run it again"
            )
        self._written.add(table)
        loads_dir = f"{self._folders[-1]}/loads/{table}"
        versions = [
            int(basename(load).split("-")[0])
            for load in self._glob(f"{loads_dir}/[0-9]*")
        ]
        token = uuid.uuid4().hex[:12]
        if along_with is not None:
            token = (
                f"{basename(along_with).split('-')[1]}.{basename(dirname(along_with))}"
            )
        return f"{loads_dir}/{max(versions, default=0) + 1:08d}-{token}-{load_type}"

    def new_patch(self, table: str, replaced_files: Collection[str]) -> str:
        """Write the manifest for a patch load that replaces the given files; return its folder."""
        replaced_files, current_paths = set(replaced_files), []
        affected_dirs = {dirname(file) for file in replaced_files}
        for path in self[table]:
            current_paths += (
                self._glob(f"{path}/[^_.]*") if path in affected_dirs else [path]
            )
        if unmatched := replaced_files.difference(current_paths):
            raise ValueError(
                f"{min(unmatched)} is in a subfolder of {table}; run compact_table first"
            )

        target = self.new_load(table, "patch")
        # Store paths under the root as relative paths, so a copy of the folder is self-contained.
        root = self._folders[-1]
        retained = [path for path in current_paths if path not in replaced_files]
        manifest = [
            path[len(root) :] if path.startswith(f"{root}/") else path
            for path in retained
        ]
        self._write_lines(f"{dirname(target)}/kept/{basename(target)}", manifest)
        return target

    def _read_lines(self, file_path: str) -> list[str]:
        path = self._hadoop_path(file_path)
        with closing(path.getFileSystem(self._hadoop_conf).open(path)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def _write_lines(self, file_path: str, lines: list[str]) -> None:
        path = self._hadoop_path(file_path)
        with closing(
            path.getFileSystem(self._hadoop_conf).create(path, False)
        ) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def arrivals(self, table: str, checkpoint: str, *change_tables: str) -> str:
        """Build a streaming source glob for the table as of the first run, plus rows added since.

        A file stream cannot check `_SUCCESS`, so the glob lists each committed load and must be
        rebuilt for every run. Later rewrites are excluded: those that correct rows record this in
        one of `change_tables`, whose loads are all included. The stream's starting load is
        persisted in a folder next to `checkpoint`.
        """
        root = self._folders[0]
        loads = self._finished_loads(f"{root}/loads/{table}")
        if not (start_markers := self._glob(f"{checkpoint}-start/*")):
            full_loads = [
                basename(load) for load in loads if load.endswith(FULL_LOAD_MARKERS)
            ]
            start_markers = [f"{checkpoint}-start/{max(full_loads, default='0')}"]
            marker = self._hadoop_path(start_markers[0])
            marker.getFileSystem(self._hadoop_conf).mkdirs(marker)

        start_load = basename(start_markers[0])
        base_path = (
            f"{table}.parquet" if start_load == "0" else f"loads/{table}/{start_load}"
        )
        later_loads = [load for load in loads if basename(load) > start_load]
        incremental_loads = [
            load for load in later_loads if load.endswith(("-append", "-import"))
        ]
        for change_table in change_tables:
            incremental_loads += self._finished_loads(f"{root}/loads/{change_table}")
        patterns = [base_path.replace("-part=", "-part=/part=*")]
        patterns += [load.removeprefix(f"{root}/") for load in incremental_loads]
        # The last alternative matches nothing, but keeps this a glob if the table does not exist.
        return f"{root}/{{{','.join(patterns)},loads/{table}/none}}"

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern under the data or output folder."""
        return [
            path
            for folder in self._folders
            for path in self._glob(f"{folder}/{pattern}")
        ]

    def table_names(self) -> set[str]:
        """Return the names of all tables that have a file or folder."""
        paths = self.find("{*.parquet,loads/*}")
        names = {basename(path).removesuffix(".parquet") for path in paths}
        return set(filter(TABLE_NAME_PATTERN.fullmatch, names))

    def _glob(self, pattern: str) -> list[str]:
        path = self._hadoop_path(pattern)
        matches = path.getFileSystem(self._hadoop_conf).globStatus(path) or []
        return sorted(
            matches[index].getPath().toString() for index in range(len(matches))
        )


def build_partition_name(*values: Column) -> Column:
    """Build a path-safe partition name, appending a checksum to any value that was sanitized."""
    segments = []
    for value in (value.cast("string") for value in values):
        sanitized = concat_ws(
            "-", regexp_replace(value, r"\W", "_").substr(1, 40), crc32(value)
        )
        segment = when(value.rlike(r"\A\w{1,60}\z"), value).when(
            value.isNotNull(), sanitized
        )
        segments.append(coalesce(segment, lit("-")))
    return concat_ws(".", *segments)


def part_of(path: str) -> str | None:
    """Return `part=<name>` for a partition folder or a file in it, or None for any other path."""
    return next(
        (name for name in path.split("/")[-2:] if name.startswith("part=")), None
    )


def may_contain_partition(path: str, partition: str) -> bool:
    """Return whether a path is unpartitioned or overlaps the given `part=<name>` partition."""
    if partition == "part=" or not (path_partition := part_of(path)):
        return True
    return all(a == b for a, b in zip(path_partition.split("."), partition.split(".")))


def get_merged_schema(
    spark: SparkSession, schema_ddl: str, paths: list[str]
) -> StructType:
    """Return the declared schema plus any extra columns in the files, so rewrites preserve them."""
    schema = StructType.fromDDL(schema_ddl)
    inferred = (
        spark.read.option("mergeSchema", True).parquet(*paths).schema if paths else []
    )
    return StructType(
        [*schema, *(field for field in inferred if field.name not in schema.names)]
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `checkpoint()` at the shared folder named by `spark.checkpoint.dir`, and return it.

    Only local mode may leave that unset and get a temporary folder: on a cluster, a folder on one
    machine would be invisible to the others.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="statlake-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint folder, used by jobs with no output folder."""
    return f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return bool(file_system.globStatus(path))


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's full URI as Spark resolves it, for tasks that open files outside Spark."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.makeQualified(path).toUri().toASCIIString()


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique staging folder in the shared checkpoint folder and delete it on exit."""
    folder = new_scratch_path(spark)
    staging_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    file_system = staging_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    file_system.mkdirs(staging_path)
    try:
        yield folder
    finally:
        file_system.delete(staging_path, True)
