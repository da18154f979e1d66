"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from statlake.llm import personal_data
from statlake.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    personal_data_spans,
)
from statlake.sources.folders import ensure_checkpoint_dir
from tests.llm.texts import generate_words, table

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_validated_regex_matches(spark):
    rng = random.Random(0)
    fragments = (
        "a@b.c|_d@e.f|x.y+z@mail.example.com|@|.|-| | |\n|é|😀|10.0.0.1|256.1.1.1|"
        "000001.2.3.4|1.2.3.4.5|"
        "4111 1111 1111 1111|4111-1111-1111-1112|+1 (555) 010-0199|+378282246310005|+1|7|)|word"
    ).split("|")
    texts = [
        None,
        "",
        "1." * 3 + "9" * 30,
        *("".join(rng.choices(fragments, k=12)) for _ in range(600)),
    ]
    actual = dict(
        find_personal_data(table(spark, enumerate(texts)), min_support=10**6).collect()
    )
    assert actual == {
        doc_id: find_seed_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {span.kind for spans in actual.values() for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )


def test_handles_long_character_runs_and_many_matches(spark):
    repeated_emails = "é a@b.cd " * 20_000
    texts = [
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "9" * 300_000,
        "a@b" + ".c" * 100_000,
        repeated_emails,
    ]
    documents = table(spark, enumerate(texts))
    actual = dict(find_personal_data(documents).collect())
    assert actual == {
        0: [],
        1: [],
        2: [],
        3: [("email", 0, 200_003)],
        4: find_seed_spans(repeated_emails),
    }
    assert max(mask_personal_data(documents).collect()).text == "é [EMAIL] " * 20_000


@pytest.mark.parametrize("max_broadcast", [100_000, -1])
def test_bootstraps_identifiers_from_seeds_over_multiple_rounds(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(personal_data, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(1)
    phrases = [
        *(f"Reach me: +44 20 7946 09{n:02}" for n in range(40)),
        # Local numbers appear both in the seeds' context and in a context that has no seeds.
        *(f"reach me 555-01{n:02}" for n in range(10)),
        *(f"pager 555-01{n % 10:02}" for n in range(20)),
        "pager ZX-90210",
        # A common word must not become a pattern, even if it precedes many seeds.
        *(
            f"the user{n}@example.com and the cat saw the dog in the yard"
            for n in range(20)
        ),
        "the ISO-8601 format",
    ]
    texts = [
        " ".join([*generate_words(rng, 5), phrase, *generate_words(rng, 5)])
        for phrase in phrases
    ]

    def find_identifiers(**kwargs) -> set[str]:
        rows = find_personal_data(table(spark, enumerate(texts)), **kwargs).collect()
        spans = [(texts[row.doc_id], span) for row in rows for span in row.spans]
        return {
            text[span.start : span.end]
            for text, span in spans
            if span.kind == "identifier"
        }

    local_numbers = {f"555-01{n:02}" for n in range(10)}
    assert find_identifiers(rounds=1) == local_numbers
    assert find_identifiers() == local_numbers | {"ZX-90210"}


def test_context_learned_from_keys_detects_secrets_in_other_formats(spark):
    rng = random.Random(2)
    # The keys and passwords are synthetic.
    keys = [f"{rng.getrandbits(160):040x}" for _ in range(9)]
    phrases = [f'token = "{key}"' for key in keys[:8]]
    phrases += [
        'password = "hunter-2000"',
        f"{'long' * 40} token{' ' * 99}Tr0ub4dor",
        keys[8],
    ]
    phrases += ["version = (build-2000)", 'as in "route-66"']
    texts = [
        " ".join([*generate_words(rng, 5), phrase, *generate_words(rng, 5)])
        for phrase in phrases
    ]
    rows = find_personal_data(table(spark, enumerate(texts))).collect()
    actual = {
        texts[row.doc_id][span.start : span.end] for row in rows for span in row.spans
    }
    assert actual == {*keys[:8], "hunter-2000", "Tr0ub4dor"}


def test_pattern_confidences_match_python_reference(spark):
    rng = random.Random(3)
    seeds = [f"{rng.getrandbits(128):032x}" for _ in range(12)]
    candidates = [f"code{number}" for number in range(10, 22)]
    tokens_by_prefix = {
        "key": seeds * 3 + candidates[:6],
        "pin": candidates[:6] * 5 + candidates[6:9],
        "tag": candidates[6:9] * 9 + candidates[9:],
        "the": seeds + generate_words(rng, 60),
    }
    texts = [
        " ".join(
            [rng.choice(["my", "our"]), word, rng.choice(tokens_by_prefix[word]), "end"]
        )
        for word in rng.choices(list(tokens_by_prefix), k=400)
    ]

    occurrences = Counter()
    edges = defaultdict(Counter)
    for words in map(str.split, texts):
        for i in range(len(words)):
            for pattern in {words[i], " ".join(words[max(i - 1, 0) : i + 1])}:
                occurrences[pattern] += 1
                if i == 1 and words[2] in seeds + candidates:
                    edges[pattern][words[2]] += 1
    instance_scores = dict.fromkeys(seeds, 1.0)
    expected = {}
    for _ in range(200):
        for pattern, instances in edges.items():
            weighted_counts = [
                n * instance_scores[token]
                for token, n in instances.items()
                if token in instance_scores
            ]
            if (
                len(weighted_counts) >= 3
                and (score := sum(weighted_counts) / (occurrences[pattern] + 1)) >= 0.5
            ):
                expected[pattern] = score
        for pattern, confidence in expected.items():
            for instance in edges[pattern]:
                instance_scores[instance] = max(
                    instance_scores.get(instance, 0), personal_data.DAMPING * confidence
                )

    documents = table(spark, enumerate(texts)).select("doc_id", "text")
    ensure_checkpoint_dir(spark)
    mentions = personal_data._extract_mentions(documents)
    patterns_df = personal_data._find_reliable_patterns(
        documents, mentions, None, 3, 0.5
    )
    assert "pin" in expected and "the" not in expected
    confidences = dict(patterns_df.select("pattern", "confidence").collect())
    assert confidences == pytest.approx(expected, abs=1e-3)


def test_masking_changes_only_pii_spans(spark):
    cases = [
        (1, "😀 a@b.cd, é 10.0.0.1.", "😀 [EMAIL], é [IP]."),
        (1, "😀 a@b.cd, é 10.0.0.1.", "😀 [EMAIL], é [IP]."),
        (1, "same id, other text", "same id, other text"),
        (None, "10.0.0.1@example.com", "[EMAIL]"),
        (2, "4111 1111 1111 1111@example.com!", "[CARD][EMAIL]!"),
        (3, None, None),
        (4, "", ""),
    ]
    documents = table(spark, [(doc_id, text) for doc_id, text, _ in cases])
    masked_df = mask_personal_data(documents)
    expected_df = table(spark, [(doc_id, text) for doc_id, _, text in cases])
    assert masked_df.columns == documents.columns
    assert sorted(masked_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert mask_personal_data(table(spark, [])).collect() == []


def test_report_matches_reference_without_python_udfs(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.01")
    report_df = personal_data_spans(spark, data_dir)
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

    expected = []
    for document in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        spans = find_seed_spans(document.text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        ]
        serialized_seeds = ",".join(":".join(map(str, span)) for span in spans)
        secrets = re.finditer(r'(?i)token = "([0-9a-f]{40})"', document.text or "")
        spans += [("identifier", *secret.span(1)) for secret in secrets]
        spans.sort(key=lambda span: span[1])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_seeds.encode()).hexdigest()
        expected.append((document.doc_id, *counts, digest, serialized_spans))
    assert any("identifier" in row[-1] for row in expected)
    assert sorted(report_df.collect()) == sorted(expected)
