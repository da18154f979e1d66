"""Test that words and shingles match a Python reference regardless of position in the batch."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statlake.llm.words import Words, slice_by_bytes, iter_text_chunks
from tests.llm.texts import shingles

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00., \n\u2003", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_str_split(texts):
    words = Words(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        word_slice = slice(words.bounds[i], words.bounds[i + 1])
        actual = [
            text[start:end]
            for start, end in zip(words.starts[word_slice], words.ends[word_slice])
        ]
        assert actual == (text or "").split()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    pairs = set()
    for batch in (texts, texts[::-1], texts[:1]):
        shingle_hashes = Words(pa.array(batch, pa.string())).shingles(
            3, keep_short=True
        )
        for i, text in enumerate(batch):
            words = (text or "").lower().split()
            expected = shingles(words, 3) or [tuple(words)] * bool(words)
            pairs.update(zip(expected, shingle_hashes.of(i), strict=True))
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_prefix_hash_matches_equivalent_whole_word_hash():
    hashes = Words(pa.array(["Lowland, low!"]), str.isalnum).hashes(max_chars=3)
    assert hashes[0] == hashes[1] == Words(pa.array(["low"])).hashes()[0]


def test_slices_cover_all_rows_and_isolate_oversized_text():
    slices = list(
        slice_by_bytes(pa.array(["a", None, "b" * 5000, "", "c"]), max_bytes=200)
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_chunking_long_text_does_not_change_result(monkeypatch):
    texts = pa.array(
        ["tiny", "Über  den\nZaun " * 400 + "x" * 300 + " end", None, "a b"]
    )
    unchunked = Words(texts)
    expected = [
        unchunked.bounds,
        unchunked.starts,
        unchunked.ends,
        unchunked.hashes(),
        unchunked.hashes(3),
    ]

    monkeypatch.setattr("statlake.llm.words.SLICE_BYTES", 100)
    assert (
        max(len(chunk.firsts) for *_, chunk in iter_text_chunks(texts, str.isalnum))
        < 30
    )
    chunked = Words(texts)
    actual = [
        chunked.bounds,
        chunked.starts,
        chunked.ends,
        chunked.hashes(),
        chunked.hashes(3),
    ]
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]
