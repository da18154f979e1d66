"""Test encoding, packing and token files against the tokenizer and a reference round-robin loop."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from statlake.llm import encoding
from statlake.llm.encoding import TextEncoder
from statlake.llm.packing import (
    assemble_sequences,
    schedule_round_robin,
    pack_documents,
)
from statlake.llm.token_files import (
    TokenFileReader,
    read_token_files,
    shuffle_planes,
    token_file_inventory,
    unshuffle_planes,
    write_token_files,
)
from tests.llm.texts import generate_words, table

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id bigint, source string, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's 12.5% \x01 a\x01b <|endoftext|> ΟΔΟΣ e\u0301 \u0301x 😀\u00a0y\x1cz",
    "x" * 3000,
]


def checksum_token_ids(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode_with_eos(tokenizer: Tokenizer, text: str | None, eos_id: int) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(
    spark, tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(encoding, "LOOKUP_BYTES", 2_000)
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 20_000)
    rng = random.Random(0)
    path = str(tokenizer_dir / name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, 50)) for _ in range(40)),
    ] * 2
    texts += [
        "".join(rng.choices("aZ'st1é\u0301.<|> \n\r\x0b\x85\x01", k=60))
        for _ in range(300)
    ]
    alphabet = encoding.LETTERS + 10 * encoding.MARKS + 60 * " "
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]

    actual = []
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    for _, ids, counts in TextEncoder(spark, 9, path).encode(batches):
        actual += [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
    tokenizer = Tokenizer.from_file(path)
    assert actual == [encode_with_eos(tokenizer, text, 9) for text in texts]


def test_schedule_matches_reference_deficit_round_robin(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr("statlake.llm.packing.ROUNDS_PER_EPOCH", 7)
    # Each queue is (total tokens, quantum, turn size, initial deficit).
    queues = [(500, 7.25, 7.25, 0.0), (37, 0.375, 4.0, 1.5)]
    queues += [(900, 5.875, 5.875, 0.0), (3, 0.125, 3.0, 2.0)]
    queue_positions = [[] for _ in queues]
    position = 0
    deficits = [deficit for *_, deficit in queues]
    while position < sum(total for total, *_ in queues):
        for queue, (total, quantum, turn_size, _) in enumerate(queues):
            deficits[queue] += quantum
            remaining = total - len(queue_positions[queue])
            if deficits[queue] >= min(turn_size, remaining):
                emitted = min(
                    int(deficits[queue] if turn_size == quantum else turn_size),
                    remaining,
                )
                queue_positions[queue] += range(position, position + emitted)
                deficits[queue], position = (
                    deficits[queue] - emitted,
                    position + emitted,
                )

    rows = [
        (
            1000 * queue + offset,
            1000 * queue,
            offset,
            min(33, config[0] - offset),
            *config,
        )
        for queue, config in enumerate(queues)
        for offset in range(0, config[0], 33)
    ]
    columns = [
        "row",
        "queue",
        "first",
        "doc_tokens",
        "total",
        "quantum",
        "turn",
        "deficit",
    ]
    spans = schedule_round_robin(spark.createDataFrame(rows, columns)).collect()
    span_positions = {
        row + start: output_position for row, start, output_position in spans
    }
    for queue, expected in enumerate(queue_positions):
        actual = [span_positions[1000 * queue]]
        for token_index in range(1, len(expected)):
            actual.append(
                span_positions.get(1000 * queue + token_index, actual[-1] + 1)
            )
        assert actual == expected


@pytest.mark.parametrize("n_sources", [129, 1000])
def test_small_sources_stay_within_one_turn_of_target_share(
    spark, many_partitions, n_sources
):
    rng = random.Random(5)
    rows = [
        (n, f"site {n % n_sources}", " ".join(generate_words(rng, 30)))
        for n in range(2 * n_sources)
    ]
    pieces = pack_documents(
        table(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA), sequence_length=256
    ).drop("ids")
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    source_totals = Counter()
    emitted = Counter()
    position = 0
    for piece in pieces:
        source_totals[piece.source] += piece.length
    total_tokens = source_totals.total()
    for piece in pieces:
        target = position * source_totals[piece.source] / total_tokens
        # Allow extra tolerance because the output can slightly lead or lag the scheduling rounds.
        assert abs(emitted[piece.source] - target) <= 16 + 10
        emitted[piece.source] += piece.length
        position += piece.length
    assert len({piece.source for piece in pieces if piece.sequence_id == 20}) >= 16


def test_packs_each_token_exactly_once_without_gaps(spark, tokenizer, small_batches):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 20_000))]
    texts += [" ".join(generate_words(rng, rng.randrange(200))) for _ in range(60)]
    sources = rng.choices(["hot", "cold", "rare", None], [20, 9, 1, 2], k=len(texts))
    documents = table(
        spark, zip(range(len(texts)), sources, texts), DOCUMENTS_WITH_SOURCE_SCHEMA
    )
    pieces = pack_documents(documents, sequence_length=512).collect()

    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids),
            checksum_token_ids(piece.ids),
        )
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {
        doc_id: encode_with_eos(tokenizer, text, 1) for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)

    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 512)
        assert 0 < piece.length <= 512 - piece.offset
        position += piece.length

    repacked = pack_documents(documents.repartition(5), sequence_length=512).collect()
    assert sorted(repacked, key=lambda piece: piece[:2]) == sorted(
        pieces, key=lambda piece: piece[:2]
    )


def test_sequences_match_mixture_weights_until_a_source_is_exhausted(
    spark, small_batches
):
    rng = random.Random(2)
    weights = {"web": 0.6, "books": 0.3, "code": 0.1}
    rows = [
        (n, source, " ".join(generate_words(rng, 80)))
        for n, source in enumerate([*weights] * 40)
    ]
    pieces = pack_documents(
        table(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA),
        weights=weights,
        sequence_length=128,
    )
    token_counts = Counter()
    for piece in pieces.collect():
        token_counts[piece.sequence_id, piece.source] += piece.length

    n_mixed = (
        max(sequence_id for sequence_id, source in token_counts if source == "web") - 1
    )
    assert n_mixed > 100
    for source, weight in weights.items():
        source_counts = [
            token_counts[sequence_id, source] for sequence_id in range(n_mixed)
        ]
        assert max(abs(count - 128 * weight) for count in source_counts) <= 3
        # Deficits carry over, so per-sequence rounding errors don't accumulate.
        assert abs(sum(source_counts) - 128 * weight * n_mixed) <= 3


@pytest.mark.parametrize("n_words, last_length", [(7, 4), (8, 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_words, last_length
):
    rows = [
        (None, "s", "a"),
        (1, "s", "a " * n_words),
        (1, "s", "a " * n_words),
        (2, "s", "b"),
    ]
    pieces = pack_documents(
        table(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA), sequence_length=16
    )
    sequences = sorted(assemble_sequences(pieces, sequence_length=16).collect())
    assert [len(row.input_ids) for row in sequences] == [16, last_length]
    assert sum(row.n_tokens for row in sequences) == 2 * n_words + 6


def test_empty_input_produces_no_pieces_or_files(spark, output):
    assert (
        pack_documents(table(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA)).collect() == []
    )
    assert write_token_files(table(spark, []), output).collect() == []
    assert read_token_files(spark, output).collect() == []


@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_shuffle_round_trip(dtype, plane_bits):
    ids = np.random.default_rng(0).integers(0, np.iinfo(dtype).max, 1001).astype(dtype)
    planes = shuffle_planes(ids, plane_bits)
    assert len(planes) == 8 * ids.itemsize // plane_bits
    assert unshuffle_planes(planes, plane_bits, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_all_rows_in_order(
    spark, tokenizer, small_batches, tmp_path, plane_bits
):
    rng = random.Random(3)
    output = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 30_000)),
        *(" ".join(generate_words(rng, 40)) for _ in range(40)),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    documents = table(spark, rng.sample(rows, len(rows)))
    manifest = write_token_files(
        documents, str(output), plane_bits=plane_bits, chunk_ids=1000
    )
    files = sorted(manifest.collect())
    assert len(files) > 1
    # Simulate a partial file left by a task whose executor was lost.
    (output / "files" / "tokens-000000-lost.bin").write_bytes(b"cut off")

    encoded = [encode_with_eos(tokenizer, text, 2) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), checksum_token_ids(ids), ids)
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert read_token_files(spark, str(output)).orderBy("start").collect() == expected

    with pa.OSFile(str(output / "files" / files[0].name)) as source:
        assert (
            TokenFileReader(source).read(990, 3010).tolist()
            == sum(encoded, [])[990:3010]
        )
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(b"cut off"))


def test_inventory_checksums_match_generated_documents(spark, tokenizer, data_root):
    data_dir = str(data_root / "sf0.001")
    documents = sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect())
    inventory = sorted(token_file_inventory(spark, data_dir).collect())
    assert [row.ids_crc32 for row in inventory] == [
        checksum_token_ids(encode_with_eos(tokenizer, doc.text, 2)) for doc in documents
    ]
