"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

# Cap the filter at 32 MiB. Exceeding its capacity only raises the false positive rate.
_MAX_BITS = 1 << 28
_BITS_PER_HASH = 64

# The input hashes are already uniform, so three of their bit fields serve as the filter's hash functions.
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    bits: np.ndarray

    def possible_members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_index = (hashes >> shift) & (64 * len(self.bits) - 1)
            matches = np.flatnonzero(
                (self.bits[bit_index >> 6] >> (bit_index & 63)) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices


def build_bloom_filter(df: DataFrame, hash_col: str) -> BloomFilter:
    """Build a Bloom filter from a hash column. Spark aggregates the bits, so only the filter is collected."""
    num_bits = min(1 << (_BITS_PER_HASH * max(df.count(), 1)).bit_length(), _MAX_BITS)
    bit_indices = array(
        *[shiftright(hash_col, shift).bitwiseAND(num_bits - 1) for shift in _SHIFTS]
    )
    nonzero_slots = (
        df.select(explode(bit_indices).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("slot"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    slots = np.zeros(num_bits // 64, dtype=np.int64)
    slots[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return BloomFilter(slots)
