"""Detect and mask personal data (PII) using seed regexes and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as
seeds. Strings that look like access keys are also seeds, but are reported only when a reliable
pattern matches them. An identifier's context patterns are the one or two preceding words and the
surrounding punctuation. Patterns and identifiers form a bipartite graph that is scored iteratively:
a pattern is reliable if it mostly matches trusted identifiers, and an identifier is trusted if a
reliable pattern matches it. For example, "call me on" is learnt from international numbers and
finds local ones, and `token = "_"` is learnt from hexadecimal keys and finds secrets of any format.

Only built-in Spark expressions are used, so rows never leave the JVM.
"""

from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    forall,
    format_string,
    inline,
    least,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
)

from statlake.operators.joins import MAX_BROADCAST_ROWS
from statlake.sources.folders import ensure_checkpoint_dir

# The possessive quantifiers and lookbehinds don't change what matches: they prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidates for discovery by context: six or more of these characters, including a digit or an @.
DISCOVERED_KIND = "identifier"
CANDIDATE_REGEX = (
    r"(?<![\p{L}\p{N}._%+@/-])(?=[A-Za-z._%+/-]*+[0-9@])"
    r"[A-Za-z0-9@+][A-Za-z0-9._%+@/-]{4,}[A-Za-z0-9]"
)

PII_REGEXES = {**SEED_REGEXES, DISCOVERED_KIND: CANDIDATE_REGEX}

# Common access key formats: 128, 160 or 256 bits in hexadecimal, or a vendor prefix.
SECRET_KEY_REGEX = (
    r"\A(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}"
    r"|AKIA[0-9A-Z]{16}|(?:gh[opsu]_|sk-|xox[bp]-).{20,})\z"
)

WORD = r"[\p{L}\p{N}]++"
BETWEEN_WORDS = r"[^\p{L}\p{N}]++"

# Matches a context frame: a word, a separator, a word or identifier, and the next character.
CONTEXT_REGEX = rf"({WORD})(\s*+{BETWEEN_WORDS}){WORD}(?:[._%+@/-]++{WORD})*+(\S?)"

# Trust decays by this factor with each hop from the seeds, to prevent semantic drift.
DAMPING = 0.9


def _row_key() -> Column:
    """Hash doc_id and text into a row key. The id spreads duplicate texts across partitions."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(" ", doc_id, "text"))).alias("row_key")


def _is_valid(kind: Column, value: Column) -> Column:
    """Check whether a match passes the validation rule for its kind."""
    digits = regexp_replace(value, "[^0-9]+", "")

    def luhn_term(digit: Column, position: Column) -> Column:
        term = digit.cast("int") * (1 + position % 2)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(split(reverse(digits), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    octets = transform(split(value, r"\."), lambda part: part.try_cast("int"))
    return (
        when(
            kind == "ip",
            forall(octets, lambda octet: octet.isNotNull() & (octet <= 255)),
        )
        .when(kind == "card", when(F.length(digits).between(14, 19), passes_luhn))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _build_patterns(previous: Column, last: Column) -> Column:
    """Build the unigram and bigram ending in the word `last`. Each is null if a word is missing."""
    return array(last, concat(previous, lit(" "), last))


def _extract_context_patterns(frame: Column) -> Column:
    """Extract patterns such as `token="_"` and `="_"` from a leading CONTEXT_REGEX match."""
    word, opening, closing = (
        regexp_extract(frame, rf"\A{CONTEXT_REGEX}", group) for group in (1, 2, 3)
    )
    opening = nullif(regexp_replace(opening, r"\s+", ""), lit(""))
    punctuation = concat(opening, lit("_"), closing)
    return array(concat(word, punctuation), punctuation)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract seeds, and candidates that overlap no seed, with offsets and context patterns."""
    text = col("text")
    # Splitting on a regex gives the text preceding each of its matches.
    matches_by_kind = [
        struct(
            lit(kind).alias("kind"),
            arrays_zip(
                regexp_extract_all(text, lit(regex), 0).alias("value"),
                split(text, regex).alias("gap"),
                regexp_extract_all(text, lit(rf"{regex}(?=(\S?))"), 1).alias("closing"),
            ).alias("matches"),
        )
        for kind, regex in PII_REGEXES.items()
    ]
    value = col("match.value")
    gap = col("match.gap")
    # Reverse the gap so that a start-anchored regex can match its end.
    two_words_regex = rf"\A(?:{BETWEEN_WORDS})?(?:{WORD}(?:{BETWEEN_WORDS}{WORD})?)?"
    left_context = lower(reverse(regexp_extract(reverse(gap), two_words_regex, 0)))
    frame_prefix = reverse(
        regexp_extract(reverse("lead"), rf"\A{BETWEEN_WORDS}{WORD}", 0)
    )
    frame = lower(concat(nullif(frame_prefix, lit("")), value, "match.closing"))
    previous, last = (try_element_at("context", lit(index)) for index in (-2, -1))
    matches = (
        documents.filter(text.rlike("[0-9@]"))
        .select(_row_key(), "text")
        .select("row_key", inline(array(*matches_by_kind)))
        .select("row_key", "kind", posexplode_outer("matches").alias("number", "match"))
        .filter(value.isNotNull())
        .withColumn("lead", left_context)
        .withColumn("context", array_remove(split("lead", BETWEEN_WORDS), ""))
        .select(
            "row_key",
            "kind",
            "number",
            value.alias("value"),
            (F.length(gap) + F.length(value)).alias("chars"),
            (octet_length(gap) + F.length(value)).alias("bytes"),
            concat(
                _build_patterns(previous, last), _extract_context_patterns(frame)
            ).alias("patterns"),
        )
        .distinct()
    )

    # Windows are partitioned by document. Matches are ASCII, so byte and character lengths agree.
    offset_window = Window.partitionBy("row_key", "kind").orderBy("number")
    asc_window = Window.partitionBy("row_key").orderBy("start")
    desc_window = Window.partitionBy("row_key").orderBy(desc("start"))
    is_seed = col("kind") != DISCOVERED_KIND
    start = col("start")
    end = col("end")
    overlaps_seed = (F.max(when(is_seed, end)).over(asc_window) > start) | (
        F.min(when(is_seed, start)).over(desc_window) < end
    )
    return (
        matches.repartition("row_key")
        .withColumn("end", F.sum("chars").over(offset_window))
        .withColumn("byte_end", F.sum("bytes").over(offset_window))
        .withColumn("start", end - F.length("value"))
        .filter(_is_valid(col("kind"), col("value")))
        .withColumn("overlaps_seed", overlaps_seed.eqNullSafe(True))
        .filter(is_seed | ~col("overlaps_seed"))
        .select(
            "row_key",
            "kind",
            "start",
            "end",
            "byte_end",
            "patterns",
            lower("value").alias("instance"),
            (is_seed | col("value").rlike(SECRET_KEY_REGEX)).alias("is_seed"),
        )
        .checkpoint()
    )


def _find_reliable_patterns(
    documents: DataFrame,
    mentions: DataFrame,
    rounds: int | None,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Return the patterns that reach `min_confidence`, with their `confidence`.

    A pattern's confidence is the mean trust of what follows it, over all its occurrences in the
    corpus. Ordinary words have zero trust, so "the" scores low despite preceding many identifiers.
    """
    edges = (
        mentions.select("instance", "is_seed", explode("patterns").alias("pattern"))
        .dropna()
        .groupBy("pattern", "instance", "is_seed")
        .agg(F.count("*").alias("mentions"))
    )
    supported = (
        edges.groupBy("pattern")
        .count()
        .filter(col("count") >= min_support)
        .checkpoint()
    )
    if supported.count() <= MAX_BROADCAST_ROWS:
        supported = broadcast(supported)

    # Catalyst pushes a broadcast join below the aggregation; other joins get one row per pattern.
    words = array_remove(split(lower("text"), BETWEEN_WORDS), "")
    previous_words = array_prepend("last", lit(None).cast("string")).alias("previous")
    frames = regexp_extract_all(
        lower("text"), lit(rf"(?=({CONTEXT_REGEX})){WORD}|{WORD}"), 1
    )
    exploded_frames = documents.select(explode(array_remove(frames, "")).alias("frame"))
    occurrences = (
        documents.select(words.alias("last"))
        .select(inline(arrays_zip(previous_words, "last")))
        .select(explode(_build_patterns(col("previous"), col("last"))).alias("pattern"))
        .union(exploded_frames.select(explode(_extract_context_patterns(col("frame")))))
        .groupBy("pattern")
        .agg(F.count("*").alias("occurrences"))
        .join(supported, "pattern", "left_semi")
        .checkpoint()
    )
    # Smooth the denominator by one so that rare patterns can't reach full confidence.
    weight = (col("mentions") / (col("occurrences") + 1)).alias("weight")
    graph = edges.join(occurrences, "pattern").select(
        "pattern", "instance", "is_seed", weight
    )
    graph = graph.checkpoint()

    trust = when(col("is_seed"), 1.0).otherwise(col("trust"))
    scored_edges = graph.withColumn("trust", lit(None).cast("double"))
    score = 0
    for _ in islice(count(), rounds):
        reliable = (
            scored_edges.groupBy("pattern")
            .agg(
                least(F.sum(col("weight") * trust), lit(1.0)).alias("confidence"),
                F.count(trust).alias("support"),
            )
            .filter(
                (col("support") >= min_support) & (col("confidence") >= min_confidence)
            )
            .checkpoint()
        )
        # Confidences never decrease, so an unchanged sum means convergence.
        previous_score = score
        score = reliable.agg(F.sum("confidence")).first()[0] or 0
        if score - previous_score < 1e-6:
            break
        trust_scores = (
            graph.join(reliable, "pattern")
            .groupBy("instance")
            .agg((DAMPING * F.max("confidence")).alias("trust"))
        )
        scored_edges = graph.join(trust_scores, "instance", "left")
    return reliable


def _detect_spans(
    documents: DataFrame,
    rounds: int | None = None,
    min_support: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the `spans` of each `row_key` that has any, sorted by start then PII_REGEXES order."""
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    mentions = _extract_mentions(documents)
    reliable = _find_reliable_patterns(
        documents, mentions, rounds, min_support, min_confidence
    )

    rank = array_position(lit(list(PII_REGEXES)), col("kind")).alias("rank")
    span = struct("start", rank, "kind", "end", "byte_end")
    discovered = (
        mentions.filter(col("kind") == DISCOVERED_KIND)
        .withColumn("pattern", explode(array_compact("patterns")))
        .join(reliable, "pattern", "left_semi")
        .drop("pattern")
    )
    return (
        mentions.filter(col("kind") != DISCOVERED_KIND)
        .unionByName(discovered)
        .groupBy("row_key")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def find_personal_data(documents: DataFrame, **settings) -> DataFrame:
    """Return the doc_id and `spans` (kind, start, end) for every row of `documents` (doc_id, text).

    Offsets are in code points, with an exclusive end. Matches of one regex are leftmost and
    non-overlapping. Those that fail validation (IP: octets up to 255; card: 14 to 19 digits and the
    Luhn checksum; phone: 10 to 15 digits) are dropped without rematching. Seeds of different kinds
    may overlap; discovered spans, of kind `identifier`, never overlap another span.

    `settings` accepts the thresholds for a reliable pattern, `min_support` (distinct trusted
    identifiers, default 5) and `min_confidence` (default 0.5), and the iteration limit `rounds`
    (default: run until convergence). Null text has no spans, and long texts are searched in full.
    Rows with null or duplicate ids are searched like any other, and other columns are ignored.
    """
    spans = transform(
        coalesce("spans", array()),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return (
        documents.select("doc_id", _row_key())
        .join(_detect_spans(documents, **settings), "row_key", "left")
        .select("doc_id", spans.alias("spans"))
    )


def mask_personal_data(documents: DataFrame, **settings) -> DataFrame:
    """Replace each PII span in `text` with a tag like [EMAIL], keeping all rows and columns.

    Spans are detected as in `find_personal_data`. A span nested inside another gets no tag of its
    own. Text without spans, including null, is left unchanged.
    """
    # Slice by byte offset, which takes constant time; finding a code point requires a linear scan.
    text_bytes = col("bytes")
    span_window = Window.partitionBy("row_key").orderBy("start", desc("end"), "rank")
    previous_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = struct(
        "gap_start",
        (col("byte_end") - col("end") + col("start") - col("gap_start")).alias(
            "gap_bytes"
        ),
        format_string("[%s]", upper("kind")).alias("tag"),
    )
    edits = (
        _detect_spans(documents, **settings)
        .select("row_key", inline("spans"))
        .withColumn("gap_start", coalesce(previous_end, lit(0)))
        .filter(col("byte_end") > col("gap_start"))
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(edit)).alias("cuts"),
            F.max("byte_end").alias("rest"),
        )
    )

    def slice_text(start: Column, length: Column) -> Column:
        return substring(text_bytes, start + 1, length).cast("string")

    tagged = transform(
        "cuts", lambda e: concat(slice_text(e["gap_start"], e["gap_bytes"]), e["tag"])
    )
    masked = concat(
        array_join(tagged, ""), slice_text(col("rest"), F.length(text_bytes))
    )
    # Only text containing a digit or an @ can have a span, so other rows skip the shuffle.
    may_contain_pii = col("text").rlike("[0-9@]").eqNullSafe(True)
    return documents.filter(~may_contain_pii).union(
        documents.filter(may_contain_pii)
        .select(_row_key(), struct("*").alias("row"))
        .join(edits, "row_key", "left")
        .withColumn("bytes", col("row.text").cast("binary"))
        .select(col("row").withField("text", coalesce(masked, "row.text")).alias("row"))
        .select("row.*")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seed spans, and all its spans."""
    detections = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_REGEXES
        ),
        sha2(format_spans(filter_spans(*SEED_REGEXES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
