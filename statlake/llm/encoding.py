"""Tokenize text on Spark executors using a Hugging Face `tokenizers` file."""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from statlake.llm.words import concat_ranges, slice_by_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Target batch size for distinct-word lookups, and the size limit of each worker's token cache.
LOOKUP_BYTES = 8 << 20
MEMORY_BYTES = 64 << 20

# Words are batched into one tokenizer call, delimited by a standalone control character.
WORDS_PER_CALL = 256
SEPARATOR = "\x01"

WHITE_SPACE_PROBE = " One  two,\tthree's\n\n4.5\r\né\x0b\x0c- six "

# Most words are plain Latin letters, optionally followed by one of these punctuation marks.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
MARKS = ".,!?;:"


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive record batches into batches of about `batch_bytes`."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= batch_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


class TextEncoder:
    """Encodes full texts without special tokens and appends `end_id`. Nulls are treated as empty.

    The tokenizer file is only needed on the driver and defaults to DEFAULT_TOKENIZER under
    TOKENIZER_DIR. If the tokenizer discards whitespace, words can be encoded independently, so each
    worker encodes a word once and caches the result. Otherwise, full texts are passed to the
    tokenizer. Both paths produce the same token ids.

    Two optimizations apply where probing the tokenizer shows they are safe: trailing punctuation is
    encoded separately from its word, and letter-only words go directly to the subword model.
    """

    def __init__(
        self, spark: SparkSession, end_id: int, tokenizer_path: str | None = None
    ) -> None:
        path = tokenizer_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        # Workers reuse broadcast values across tasks, so this also serves as a per-worker cache.
        self._memory = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer, size=None)
        )

        self._separator, text_ids, *ids_per_word = self._encode(
            [SEPARATOR, WHITE_SPACE_PROBE, *WHITE_SPACE_PROBE.split()]
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._drops_white_space = text_ids == list(chain(*ids_per_word)) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

        has_reserved = any(
            token.content.strip(LETTERS + MARKS) == "" for token in added_tokens
        )
        self._spellings = {} if has_reserved else self._probe_letters(tokenizer)
        self._letters = (
            f"[{''.join(map(chr, self._spellings))}]+" if self._spellings else r"\b\B"
        )
        self._marks = self._probe_marks()
        self._ignores_case = (
            ascii_uppercase.translate(self._spellings) == ascii_lowercase
        )

    def _probe_letters(self, tokenizer: Tokenizer) -> dict[int, str]:
        """Map each letter's code point to its normalized form, if independent of position."""
        normalizer = tokenizer.normalizer
        splitter = tokenizer.pre_tokenizer

        def pre_tokenize(word: str) -> list[str]:
            normalized = normalizer.normalize_str(word) if normalizer else word
            return (
                [piece for piece, _ in splitter.pre_tokenize_str(normalized)]
                if splitter
                else []
            )

        normalized_forms = {letter: "".join(pre_tokenize(letter)) for letter in LETTERS}
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if pre_tokenize(f"{letter}a{letter}{letter}") == [f"{form}a{form}{form}"]
        }

    def _probe_marks(self) -> dict[str, int]:
        """Map each punctuation mark that is always a separate token after a letter to its id."""
        words = [f"a{chr(code_point)}" for code_point in self._spellings]
        mark_to_id = {}
        for mark, mark_ids in zip(MARKS, self._encode(list(MARKS))):
            encoded = self._encode([word + mark for word in words])
            if len(mark_ids) == 1 and encoded == [
                ids + mark_ids for ids in self._encode(words)
            ]:
                mark_to_id[mark] = mark_ids[0]
        return mark_to_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode `text` in chunks, yielding the rows, flattened token ids and tokens per row."""
        encode_fn = self._by_words if self._drops_white_space else self._by_texts
        for batch in rebatch(batches, LOOKUP_BYTES):
            for rows, ids, ends in encode_fn(batch["text"].fill_null("")):
                yield batch[rows], np.insert(ids, ends, self.end_id), np.diff(
                    ends, prepend=0
                ) + 1

    def _by_texts(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for rows in slice_by_bytes(texts):
            ids = self._encode(texts[rows].to_pylist())
            yield rows, np.fromiter(chain(*ids), self.dtype), np.cumsum(
                [*map(len, ids)]
            )

    def _by_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        word_lists = pc.ascii_split_whitespace(texts)
        offsets = word_lists.offsets.to_numpy()
        words = word_lists.values.dictionary_encode()
        ids, token_counts = self._look_up(words.dictionary.cast(pa.string()))
        word_starts = np.cumsum(token_counts) - token_counts
        word_indices = words.indices.to_numpy()
        for rows in slice_by_bytes(texts):
            chunk_offsets = offsets[rows.start : rows.stop + 1]
            chunk_indices = word_indices[chunk_offsets[0] : chunk_offsets[-1]]
            counts = token_counts[chunk_indices]
            token_offsets = np.concatenate([[0], np.cumsum(counts)])
            ends = token_offsets[chunk_offsets[1:] - chunk_offsets[0]]
            yield rows, ids[concat_ranges(word_starts[chunk_indices], counts)], ends

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word token counts for distinct `words`."""
        marks = pa.array(list(self._marks), pa.string())
        mark_idx = pc.index_in(pc.utf8_slice_codeunits(words, -1), value_set=marks)
        suffix_pattern = "|".join(["", *map(re.escape, self._marks)])
        is_plain = pc.match_substring_regex(
            words, f"^{self._letters}({suffix_pattern})$"
        )
        if self._ignores_case:
            words = pc.if_else(is_plain, pc.ascii_lower(words), words)
        has_trailing_mark = pc.and_(is_plain, mark_idx.is_valid())
        stems = pc.if_else(
            has_trailing_mark, pc.utf8_slice_codeunits(words, 0, -1), words
        )
        stems = stems.dictionary_encode()

        cache_idx = self._remember(stems.dictionary)[stems.indices.to_numpy()]
        cache = self._memory.value
        punctuated = pc.indices_nonzero(has_trailing_mark).to_numpy()
        counts = cache.starts[cache_idx + 1] - cache.starts[cache_idx]
        ids = cache.ids[concat_ranges(cache.starts[cache_idx], counts)]
        suffix_ids = np.array(list(self._marks.values()), self.dtype)[
            mark_idx.take(punctuated).to_numpy()
        ]
        ids = np.insert(ids, np.cumsum(counts)[punctuated], suffix_ids)
        counts[punctuated] += 1
        return ids, counts

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding any cache misses."""
        cache = self._memory.value
        if cache.size is None or cache.size > MEMORY_BYTES:
            cache.words = pa.array([], pa.string())
            cache.ids, cache.starts = np.empty(0, self.dtype), np.zeros(1, np.int64)
        words = words.cast(pa.string())
        positions = pc.index_in(cache.words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(words.take(misses), f"^{self._letters}$")
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain = misses[is_plain]
        others = misses[~is_plain]
        misses = np.concatenate([plain, others])
        cache_idx[misses] = len(cache.words) + np.arange(len(misses))

        ids, starts = [cache.ids], [cache.starts]
        for indices, encode_fn in (
            (plain, self._encode_plain_words),
            (others, self._encode_words),
        ):
            strings = words.take(indices).to_numpy(zero_copy_only=False).tolist()
            for offset in range(0, len(indices), WORDS_PER_CALL):
                new_ids, ends = encode_fn(strings[offset : offset + WORDS_PER_CALL])
                ids.append(new_ids)
                starts.append(starts[-1][-1] + ends)
        cache.words = pa.concat_arrays([cache.words, words.take(misses)])
        cache.ids, cache.starts = np.concatenate(ids), np.concatenate(starts)
        cache.size = cache.words.nbytes + cache.ids.nbytes + cache.starts.nbytes
        return cache_idx

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_words`, but skip the normalizer and pre-tokenizer, the costliest steps."""
        normalized = " ".join(words).translate(self._spellings).split(" ")
        tokens = list(map(self._memory.value.tokenizer.model.tokenize, normalized))
        ids = np.array([token.id for token in chain(*tokens)], self.dtype)
        return ids, np.cumsum([*map(len, tokens)])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `words` and each word's end offset."""
        if len(self._separator) == 1:
            (joined_ids,) = self._encode([f" {SEPARATOR} ".join([*words, ""])])
            ids = np.array(joined_ids, self.dtype)
            separator_idx = np.flatnonzero(ids == self._separator[0])
            # A word containing the separator adds extra matches and forces per-word encoding.
            if len(separator_idx) == len(words):
                return np.delete(ids, separator_idx), separator_idx - np.arange(
                    len(words)
                )
        ids_per_word = self._encode(words)
        return np.fromiter(chain(*ids_per_word), self.dtype), np.cumsum(
            [*map(len, ids_per_word)]
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._memory.value.tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]
