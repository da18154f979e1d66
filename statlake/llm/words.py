"""Vectorized tokenization, word hashing and shingling with NumPy, for use inside a Spark task.

Hashes depend only on the words, so they are deterministic across tasks, machines and runs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 40 bytes per character, and are fastest when they fit in CPU cache.
SLICE_BYTES = 1 << 18

# By default Spark sends Python Arrow batches of up to 64 MB, and every copy of a batch is held
# outside the executor's heap. Jobs that process long texts set this lower limit on their session.
ARROW_BATCH_SIZE_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text. An oversized text gets its own slice."""
    # Add a fixed per-row overhead so that slices of empty texts are bounded too.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Shingles:
    """Hashed word n-grams. The shingles of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return one text's shingle hashes in order, including duplicates."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


class CharacterBuffer:
    """Strings concatenated into one character array, with constant-time substring hashing.

    Words occupy the spans `firsts:stops`, and string `i` has `counts[i]` words. Every non-word
    character hashes like a space, and each word has at least one such separator on both sides.
    """

    def __init__(self, strings: list[str], is_word_char: Callable[[str], bool]) -> None:
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        code_points = code_points.astype(np.intp)

        # Map separators to 0, and word characters to their lowercase code point plus one.
        char_counts = np.bincount(code_points)
        code_lookup = np.zeros(len(char_counts), np.uint64)
        for char in filter(is_word_char, map(chr, np.flatnonzero(char_counts))):
            code_lookup[ord(char)] = ord(char.lower()[0]) + 1
        codes = code_lookup[code_points]

        word_mask = codes > 0
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.firsts = boundaries[0::2]
        self.stops = boundaries[1::2]
        text_offsets = np.cumsum([1, *(len(string) + 1 for string in strings)])
        self.counts = np.diff(np.searchsorted(self.firsts, text_offsets))
        self.origins = text_offsets[:-1]

        self._powers = np.cumprod(np.full(len(codes), GOLDEN_GAMMA, np.uint64))
        codes *= self._powers
        self._sums = np.cumsum(codes, out=codes)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span `starts:stops`, ignoring trailing separators."""
        size = len(self._powers)
        # A prefix-sum difference is the span's polynomial hash times a position-dependent power
        # of the base, which is then divided out.
        sums = self._sums[stops - 1] - self._sums[np.maximum(starts - 1, 0)]
        polynomials = sums * self._powers[size - 1 - starts]
        return mix64(polynomials * np.uint64(pow(GOLDEN_GAMMA, 1 - size, 1 << 64)))


def iter_text_chunks(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> Iterator[tuple[slice, int, CharacterBuffer]]:
    """Yield (row slice, code point offset within the text, character buffer) for each chunk.

    Long texts are split at word boundaries, so intermediate arrays don't grow with text length.
    """
    for rows in slice_by_bytes(texts, SLICE_BYTES):
        strings = [
            raw.decode(errors="replace") if raw else ""
            for raw in texts[rows].cast(pa.large_binary()).to_pylist()
        ]
        if len(text := strings[0]) <= SLICE_BYTES:
            yield rows, 0, CharacterBuffer(strings, is_word_char)
            continue
        stop = 0
        while (start := stop) < len(text):
            stop += SLICE_BYTES
            while stop < len(text) and is_word_char(text[stop]):
                stop += 1
            yield rows, start, CharacterBuffer([text[start:stop]], is_word_char)


class Words:
    """A batch of tokenized texts. The words of text `i` have indices `bounds[i]:bounds[i + 1]`.

    A word is a maximal sequence of characters matching `is_word_char` (non-whitespace by default).
    Case is ignored, and null texts are treated as empty. `starts` and `ends` are code point offsets
    within the word's own text. For long texts, memory use scales with words rather than characters.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_char: Callable[[str], bool] = lambda char: not char.isspace(),
    ) -> None:
        self._texts, self._in_word = texts, is_word_char
        self.counts = np.zeros(len(texts), np.intp)
        starts = []
        ends = []
        for rows, chunk_offset, chunk in iter_text_chunks(texts, is_word_char):
            self.counts[rows] += chunk.counts
            text_offsets = np.repeat(chunk.origins - chunk_offset, chunk.counts)
            starts.append(chunk.firsts - text_offsets)
            ends.append(chunk.stops - text_offsets)
        self._whole = [chunk] if len(starts) == 1 else None
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        self.starts, self.ends = (
            np.concatenate([self.counts[:0], *arrays]) for arrays in (starts, ends)
        )

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_chars` characters."""
        hashes = [np.empty(0, np.uint64)]
        for chunk in self._whole or (
            buf for *_, buf in iter_text_chunks(self._texts, self._in_word)
        ):
            stops = (
                np.minimum(chunk.stops, chunk.firsts + max_chars)
                if max_chars
                else chunk.stops
            )
            hashes.append(chunk.hashes(chunk.firsts, stops))
        return np.concatenate(hashes)

    def shingles(self, width: int, keep_short: bool = False) -> Shingles:
        """Hash each `width`-word n-gram. With `keep_short`, a shorter text is a single shingle."""
        word_hashes = self.hashes()
        padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
        ngrams = word_hashes.copy()
        for offset in range(1, width):
            ngrams *= np.uint64(GOLDEN_GAMMA)
            ngrams += padded[offset : offset + len(word_hashes)]

        counts = np.maximum(self.counts - width + 1, 0)
        if keep_short:
            for i in np.flatnonzero((self.counts > 0) & (counts == 0)):
                words = word_hashes[self.bounds[i] : self.bounds[i + 1]]
                ngrams[self.bounds[i]] = (
                    words * np.cumprod(np.full_like(words, GOLDEN_GAMMA))
                ).sum()
                counts[i] = 1
        hashes = mix64(ngrams[concat_ranges(self.bounds[:-1], counts)])
        return Shingles(hashes, np.concatenate([[0], np.cumsum(counts)]))
