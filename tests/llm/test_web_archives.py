"""Test that archives store each page once, are readable as WARC, and support random access."""

import base64
import hashlib
import random
import struct
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
import zstandard

from statlake.llm import web_archives
from statlake.llm.web_archives import parse_record, read_archive, write_archive
from tests.llm.texts import generate_words, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def generate_synthetic_pages() -> list[tuple]:
    """Generate test pages, including some that mimic WARC records and headers."""
    rng = random.Random(0)
    return [
        *(
            (n, f"https://example.org/{n}", " ".join(generate_words(rng, 99)))
            for n in range(100, 140)
        ),
        *(
            (n, f"https://example.org/copy/{n}", "<p>común</p>")
            for n in range(60, 20, -1)
        ),
        (3, "https://example.org/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n😀"),
        *[(5, None, None), (4, "https://example.org/é", "")],
        *[(6, "https://example.org/thrice", "thrice")] * 3,
        *[(None, "https://example.org/no-id", "thrice"), (7, None, "x" * 3_000_000)],
    ]


@pytest.mark.parametrize("max_broadcast", [100_000, -1])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, output, small_batches, monkeypatch, max_broadcast
):
    monkeypatch.setattr(web_archives, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(web_archives, "REPEATS_PER_ROW", 2)
    pages = generate_synthetic_pages()
    write_archive(
        table(spark, pages, PAGES_SCHEMA), output, frame_bytes=3000, frames_per_bundle=2
    )
    records = read_archive(spark, output).collect()

    expected, first_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if payload in first_id_by_payload
            else ("response", None, payload)
        )
        expected[page_id, len(payload), digest, *record_fields] += 1
        first_id_by_payload.setdefault(payload, page_id)
    assert Counter((*record[:5], record.payload) for record in records) == expected

    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(pages)
    for revisit in (record for record in records if record.record_type == "revisit"):
        response = records_by_id[revisit.refers_to_record]
        assert (response.record_type, response.page_id) == (
            "response",
            revisit.refers_to,
        )


def test_bundles_are_seekable_zstandard_containing_valid_warc(spark, output):
    pages = table(spark, generate_synthetic_pages(), PAGES_SCHEMA)
    options = dict(frame_bytes=3000, fetched_at=datetime(2026, 3, 1))
    index = write_archive(pages, output, **options).collect()
    for entry in index:
        data = Path(output, "bundles", entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1
        assert struct.unpack_from("<II", data, -17 - 8 * n_frames) == (
            0x184D2A5E,
            8 * n_frames + 9,
        )
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))

        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        start = sum(size for _, size in frame_sizes[: entry.frame]) + entry.offset
        header, body = decompressed[start : start + entry.length].split(b"\r\n\r\n", 1)
        header_lines = header.decode().split("\r\n")
        assert header_lines[0] == "WARC/1.1" and "WARC-Type: forged" not in header_lines
        assert f"WARC-Record-ID: {entry.record_id}" in header_lines
        assert "WARC-Date: 2026-03-01T00:00:00Z" in header_lines
        assert f"Content-Length: {len(body) - 4}" in header_lines and body.endswith(
            b"\r\n\r\n"
        )

    # A corrupted payload must fail digest verification.
    entry = next(entry for entry in index if entry.page_id == 7)
    data = Path(output, "bundles", entry.bundle).read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    start = decompressed.rindex(
        b"WARC/1.1\r\nWARC-Type", 0, decompressed.index(b"xxxx")
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(decompressed.replace(b"xxxx", b"xxxy", 1), start)


def test_record_lookup_does_not_read_other_bundles(spark, output):
    pages = generate_synthetic_pages()
    index = write_archive(
        table(spark, pages, PAGES_SCHEMA), output, frame_bytes=3000, frames_per_bundle=3
    )
    filtered_index = index.filter(index.page_id == 120)
    target_bundle = filtered_index.first().bundle
    for bundle in Path(output, "bundles").iterdir():
        if bundle.name != target_bundle:
            bundle.write_bytes(b"")
    (record,) = read_archive(spark, output, filtered_index).collect()
    assert (record.page_id, record.url, record.payload.decode()) == pages[20]


def test_empty_input_produces_empty_archive(spark, output):
    write_archive(table(spark, [], PAGES_SCHEMA), output)
    assert read_archive(spark, output).collect() == []
