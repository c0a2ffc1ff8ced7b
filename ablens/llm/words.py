"""Vectorized word splitting and shingling for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ablens.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    mix64,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a flat byte buffer.

    Word j is ``data[word_bounds[j]:word_bounds[j + 1]]``, and ``bounds`` groups the words into texts.
    ``positions`` holds each word's byte offset in the concatenated input texts.
    """

    data: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        return to_binary_array(self.data, self.word_bounds).view(pa.large_string())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary and each word's index into it, so expensive work runs once per distinct word."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word. Words of up to 16 bytes are read as two uint64 values."""
        starts = self.word_bounds[:-1]
        lengths = np.diff(self.word_bounds)
        padded = self.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        hashes = mix64(
            uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        over_8_idx = np.flatnonzero(lengths > 8)
        hashes[over_8_idx] = (
            mix64(hashes[over_8_idx])
            ^ uint64_view[starts[over_8_idx] + lengths[over_8_idx] - 8]
        )
        over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
        spans = zip(
            starts[over_16_idx].tolist(),
            self.word_bounds[over_16_idx + 1].tolist(),
            strict=True,
        )
        hashes[over_16_idx] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return mix64(hashes)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts on ASCII ``separators``, lowercasing A-Z if ``lower`` is set. Null texts yield no words."""
    data, text_bounds = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), np.bool_
    )

    continues_word = np.zeros(len(raw) + 1, dtype=np.bool_)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    return Words(
        word_bytes,
        lengths_to_bounds(lengths),
        np.searchsorted(starts, text_bounds),
        starts,
    )


def shingle_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``size``-word shingle within a text, and each text's shingle bounds."""
    shingle_counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return concat_ranges(bounds[:-1], shingle_counts), lengths_to_bounds(shingle_counts)


def shingle_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return a signed 64-bit hash of the ``size``-word shingle at each start index."""
    num_windows = max(len(word_hashes) - size + 1, 0)
    combined = np.zeros(num_windows, dtype=np.uint64)
    for offset in range(size):
        combined *= _ODD_MULTIPLIER
        combined += word_hashes[offset : offset + num_windows]
    return mix64(combined[starts]).view(np.int64)


class WordCache:
    """A bounded per-task cache mapping words to token ids."""

    def __init__(self):
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: Words, encode_new: Callable[[pa.Array], pa.ListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's bounds, calling ``encode_new`` on distinct cache misses."""
        vocabulary, codes = words.distinct()
        vocab_idx = (
            pc.index_in(self.words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1, dtype=np.int32)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)

        new_words = vocabulary.filter(cache_idx < 0)
        new_ids = encode_new(new_words)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(new_words))
        token_ids = pa.concat_arrays([self.ids, new_ids]).take(cache_idx[codes])

        is_short = pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        cacheable_idx = np.flatnonzero(is_short)[: _MAX_CACHED_WORDS - len(self.words)]
        self.words = pa.concat_arrays([self.words, new_words.take(cacheable_idx)])
        self.ids = pa.concat_arrays([self.ids, new_ids.take(cacheable_idx)])
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)
