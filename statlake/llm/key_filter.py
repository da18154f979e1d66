"""A size-bounded Bloom filter for pruning non-matching rows before a join.

False positives are possible, so it must be followed by an exact join. Exceeding the filter's
capacity only increases the false positive rate.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Allocate one 64-bit word per key, up to this limit. Each key sets four bits in a single word.
MAX_WORDS = 1 << 22
BIT_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24


class KeyFilter:
    """A broadcast Bloom filter built from a single column of uniformly hashed 64-bit keys."""

    def __init__(self, keys: DataFrame) -> None:
        key, one = keys[0], lit(1).cast("bigint")
        words = np.zeros(min(keys.count() + 1, MAX_WORDS), np.uint64)
        bit_positions = (shiftright(key, shift).bitwiseAND(63) for shift in BIT_SHIFTS)
        masks = (
            call_function("shiftleft", one, position) for position in bit_positions
        )
        nonzero_words = (
            keys.groupBy(shiftrightunsigned(key, WORD_SHIFT) % len(words))
            .agg(bit_or(reduce(Column.bitwiseOR, masks)))
            .toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        keys, words = keys.view(np.uint64), self._words.value
        masks = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in BIT_SHIFTS)
        )
        return words[(keys >> WORD_SHIFT) % len(words)] & masks == masks

    def may_hold(self, key: Column) -> Column:
        """Apply the `passes` membership test to a column, which must not contain nulls."""

        @arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.passes(keys.to_numpy()))

        return might_contain(key)
