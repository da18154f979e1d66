"""Link padded, truncated or mistyped game ids to their master game, and repair the tables.

A *valid* id is 13 ASCII digits, and a league's *known* ids are its valid ids in master_games. The
candidates for a malformed id are the known ids that are one edit away or end with all its digits.

To avoid a cross join, each malformed id is expanded to its few valid single-edit variants, and the
known ids are counted by suffix, so both kinds of candidate come from equi-joins.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    substr,
    transform,
    when,
    zeroifnull,
)

from statlake.operators.joins import GAME_KEY, join_lookup
from statlake.sources.folders import (
    TablePaths,
    ensure_checkpoint_dir,
    get_merged_schema,
    new_scratch_path,
)
from statlake.sources.partitions import correction_notices, replace_files
from statlake.sources.schemas import TABLE_SCHEMAS
from statlake.sources.stored_files import collect_file_paths, file_path

log = logging.getLogger(__name__)

# master_games comes first because the other tables are partitioned by its seasons.
GAME_ID_TABLES = ["master_games", "game_stats", "player_game_logs"]

ID_DIGITS = 13
VALID_ID_PATTERN = rf"\A[0-9]{{{ID_DIGITS}}}\z"

# Shorter suffixes are not enough for a reliable match.
MIN_SUFFIX_DIGITS = 8


def _generate_single_edit_ids(raw_id: Column) -> Column:
    """Return the valid ids one insertion, substitution or deletion away from a malformed id."""
    positions = sequence(lit(0), lit(ID_DIGITS))

    def splice(pos: Column, n_removed: int, replacement: Column) -> Column:
        return concat(
            left(raw_id, pos), replacement, substr(raw_id, pos + n_removed + 1)
        )

    def splice_digits(pos: Column, n_removed: int) -> Column:
        return transform(
            lit(list("0123456789")), lambda digit: splice(pos, n_removed, digit)
        )

    # If the length is correct, the only possible fix is to replace the first non-digit.
    first_non_digit_pos = length(regexp_extract(raw_id, r"\A[0-9]*", 0))
    len_diff = length(raw_id) - ID_DIGITS
    edits = (
        when(
            len_diff == -1,
            flatten(transform(positions, lambda pos: splice_digits(pos, 0))),
        )
        .when(len_diff == 0, splice_digits(first_non_digit_pos, 1))
        .when(len_diff == 1, transform(positions, lambda pos: splice(pos, 1, lit(""))))
    )
    return F.filter(array_distinct(edits), lambda edit: edit.rlike(VALID_ID_PATTERN))


def link_game_ids(ids: DataFrame, known: DataFrame) -> DataFrame:
    """Match distinct orphan `ids` to `known`, adding `candidates`, `verdict` and `master_game_id`.

    Both inputs have league_name and game_id. A valid id is marked `unlisted`, since similar ids
    belong to other games. A malformed id is marked `linked`, `ambiguous` or `no_match`.
    """
    game_id = col("game_id")
    known = known.select("league_name", col("game_id").alias("known"))
    malformed = ids.filter(~game_id.rlike(VALID_ID_PATTERN))
    malformed = malformed.withColumn("ending", regexp_replace(game_id, "[^0-9]+", ""))

    lengths = sequence(lit(MIN_SUFFIX_DIGITS), lit(ID_DIGITS))
    suffix_counts = (
        known.withColumn(
            "ending", explode(transform(lengths, lambda n: right("known", n)))
        )
        .groupBy("league_name", "ending")
        .agg(count("*").alias("found"), F.min("known").alias("known"))
    )
    suffix_matches = malformed.filter(
        length("ending").between(MIN_SUFFIX_DIGITS, ID_DIGITS)
    ).join(suffix_counts, ["league_name", "ending"])
    suffix = col("ending")
    is_suffix_match = (length(suffix) >= MIN_SUFFIX_DIGITS) & col("known").endswith(
        suffix
    )
    edit_matches = (
        malformed.withColumn("known", explode(_generate_single_edit_ids(game_id)))
        .filter(~is_suffix_match)
        .join(known, ["league_name", "known"], "left_semi")
        .withColumn("found", lit(1))
    )
    match_counts = (
        suffix_matches.unionByName(edit_matches)
        .groupBy(*GAME_KEY)
        .agg(F.sum("found").alias("candidates"), F.min("known").alias("known"))
    )

    n_candidates = zeroifnull("candidates")
    verdict = (
        when(game_id.rlike(VALID_ID_PATTERN), "unlisted")
        .when(n_candidates == 0, "no_match")
        .when(n_candidates == 1, "linked")
        .otherwise("ambiguous")
    )
    return ids.join(match_counts, GAME_KEY, "left").select(
        *GAME_KEY,
        n_candidates.alias("candidates"),
        verdict.alias("verdict"),
        when(n_candidates == 1, col("known")).alias("master_game_id"),
    )


def _repair_game_ids(
    paths: TablePaths, table: str, files: list[str], links: DataFrame
) -> None:
    """Rewrite a table's `files` with corrected ids, and record the links in the same operation."""
    rows = paths.spark.read.schema(
        get_merged_schema(paths.spark, TABLE_SCHEMAS[table], files)
    ).parquet(*files)
    repaired = (
        join_lookup(rows, links.select(*GAME_KEY, "master_game_id"), GAME_KEY, "left")
        .withColumn("game_id", coalesce("master_game_id", "game_id"))
        .select(*rows.columns)
    )
    audit_logs = {
        "game_id_links": links.select(
            "table_name", *GAME_KEY, "master_game_id", "row_count"
        )
    }
    if table == "game_stats":
        affected_ids = explode(array("game_id", "master_game_id")).alias("game_id")
        audit_logs["corrected_games"] = correction_notices(
            links.select("league_name", affected_ids)
        )
    replace_files(paths, table, files, repaired, audit_logs)


def repair_game_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    league: str | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Report game ids missing from their league's known ids, and replace those that can be linked.

    Returns one row per table, league and id. A repair changes only the linked ids, rewrites only
    the files that contain them, and records the original ids in `game_id_links`. Logs the number of
    orphan ids per table before and after the repair.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir, output_dir or new_scratch_path(spark))

    scans = [
        spark.read.schema(TABLE_SCHEMAS[table])
        .parquet(*paths[table])
        .select(lit(table).alias("table_name"), *GAME_KEY, file_path())
        for table in GAME_ID_TABLES
    ]
    rows = reduce(DataFrame.unionByName, scans).dropna(subset="game_id")
    if league is not None:
        rows = rows.filter(col("league_name") == league)

    # Count all ids and capture the file paths of the malformed ones in a single scan.
    is_valid = col("game_id").rlike(VALID_ID_PATTERN)
    malformed_id_path = when(~is_valid, col("file_path")).alias("file_path")
    id_counts = (
        rows.groupBy("table_name", *GAME_KEY, malformed_id_path).count().checkpoint()
    )
    known = id_counts.filter((col("table_name") == "master_games") & is_valid).select(
        *GAME_KEY
    )
    orphans = (
        id_counts.groupBy("table_name", *GAME_KEY)
        .agg(F.sum("count").alias("row_count"))
        .join(known, GAME_KEY, "left_anti")
        .checkpoint()
    )
    verdicts = link_game_ids(orphans.select(*GAME_KEY).distinct(), known)
    report = orphans.join(verdicts, GAME_KEY).checkpoint()

    is_linked = col("verdict") == "linked"
    counts = report.groupBy("table_name").agg(count("*"), count_if(is_linked)).collect()
    counts = {table: table_counts for table, *table_counts in counts}
    for table in GAME_ID_TABLES:
        n_orphans, n_linked = counts.get(table, (0, 0))
        log.info(
            "%s: %d orphan ids before a repair, and %d after",
            table,
            n_orphans,
            n_orphans - n_linked,
        )
        if n_linked and not report_only:
            links = report.filter(is_linked & (col("table_name") == table))
            files = collect_file_paths(
                id_counts.join(links, ["table_name", *GAME_KEY], "left_semi")
            )
            _repair_game_ids(paths.current(), table, files, links)
    return report.select(
        "table_name", *GAME_KEY, "row_count", *verdicts.drop(*GAME_KEY).columns
    )
