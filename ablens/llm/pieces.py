"""SentencePiece encoding (using shared-prefix Viterbi) and decoding.

Pieces never cross word boundaries, so each task encodes each distinct word once. Processing the words in
sorted order is a depth-first trie traversal: each word reuses the forward pass for the prefix it shares with
the previous word and computes only the remaining suffix.

For a unigram model, the best path has the highest sum of piece scores. A BPE model's scores are merge
ranks, which are not additive. However, a piece sequence is the BPE encoding if and only if every adjacent
pair is unchanged when encoded on its own (Berglund and van der Merwe, 2023). For BPE, the forward pass allows
only those transitions, leaving a single path. In both cases the ids match the SentencePiece library's.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from ablens.llm.arrays import (
    lengths_to_bounds,
    chunk_slices,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    iter_task_chunks,
    iter_text_chunks,
)
from ablens.llm.words import WordCache, Words

# SentencePiece's whitespace marker, and the unknown piece's text and score penalty relative to the rarest piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_CHUNK_BYTES = 2 << 20
_MAX_CACHED_STEPS = 200_000


def encode_pieces(text: Column, model_file: str) -> Column:
    """Encode each full text as piece ids, returning an empty array for empty text and null for null.

    ``model_file`` must be a unigram or BPE model without user-defined symbols. It only needs to exist where
    the query plan is built.
    """
    model = Path(model_file).read_bytes()

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in iter_task_chunks(batches, _CHUNK_BYTES):
            yield encoder.encode(texts)

    return encode(text.cast("string"))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode piece ids to the original text as normalised by the model, returning null for null.

    Control pieces produce no text, null or out-of-vocabulary ids decode as the unknown piece, and
    byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    model = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceDecoder(model).decode, batches)

    return decode(ids)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Return a struct of ``token_ids`` and their ``decoded`` text, to check for round-trip loss in one pass."""
    model = Path(model_file).read_bytes()

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)
        for ids in map(encoder.encode, iter_task_chunks(batches, _CHUNK_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["token_ids", "decoded"]
            )

    return round_trip(text.cast("string"))


class PieceEncoder:
    """Viterbi encoder that uses the SentencePiece library only to load the model and normalise text."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = list(range(len(processor)))
        is_normal = ~np.any([check(piece_ids) for check in special_checks], axis=0)
        piece_ids = np.flatnonzero(is_normal).tolist()
        self.ids = dict(zip(processor.id_to_piece(piece_ids), piece_ids, strict=True))
        self.scores = dict(zip(self.ids, processor.get_score(piece_ids), strict=True))
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids):
            raise ValueError("The model has pieces that reach across words")
        self.prefixes = {
            piece[:length] for piece in self.ids for length in range(len(piece))
        }
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        self.is_bpe = not _supports_n_best(processor)
        self.memory = WordCache()
        self.steps = {}
        self.neighbours = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalised = (
            self.processor.normalize(text) if text else b""
            for text in texts.cast(pa.large_binary()).tolist()
        )
        words = _split_at_space_marks(pa.array(normalised, pa.large_binary()))
        return to_list_array(
            *self.memory.encode(words, self._encode_distinct), nulls=texts.is_null()
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        encoded = [
            self._encode_sorted(chunk.tolist())
            for chunk in iter_text_chunks([words.take(order)], 1 << 18)
        ]
        return pa.concat_arrays(encoded or [self._encode_sorted([])]).take(
            np.argsort(order)
        )

    def _encode_sorted(self, words: list[str]) -> pa.ListArray:
        """Encode sorted words. ``lattice[n]`` is the trie node after n characters of the current word.

        Each node holds the pending piece prefix, the last piece of the best path, its forward score, and a
        backpointer to the node where that piece starts. Backtracking emits ids in reverse, so the words are
        also processed in reverse.
        """
        transitions = self.steps
        pair_cache = self.neighbours
        is_bpe = self.is_bpe
        ids = self.ids
        lattice = [("", "", 0.0, None)]
        prev_word = ""
        reversed_ids = []
        bounds = [0]
        for word in reversed(words):
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word, strict=False):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del lattice[prefix_len + 1 :]
            node, prev_word = lattice[-1], word

            for character in word[prefix_len:]:
                state, candidates = transitions.get(node[0] + character) or self._step(
                    node[0] + character
                )
                node = (state, "", -inf, None)
                for piece, offset, score in candidates:
                    start_node = lattice[offset]
                    if is_bpe:
                        is_valid_pair = pair_cache.get((start_node[1], piece))
                        if (
                            is_valid_pair
                            or is_valid_pair is None
                            and self._stay_apart(start_node[1], piece)
                        ):
                            node = (state, piece, 0.0, start_node)
                            break
                    elif start_node[2] + score > node[2]:
                        node = (state, piece, start_node[2] + score, start_node)
                lattice.append(node)

            while piece := node[1]:
                if piece in ids:
                    reversed_ids.append(ids[piece])
                else:
                    reversed_ids += self._unknown_ids(piece, after=node[3][1])[::-1]
                node = node[3]
            bounds.append(len(reversed_ids))
        return to_list_array(
            np.array(reversed_ids[::-1], dtype=np.int32),
            lengths_to_bounds(np.diff(bounds)[::-1]),
        )

    def _step(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest piece prefix that ``text`` ends with, and all pieces it ends with, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self.scores or len(suffix) == 1
        ]
        candidates = [
            (piece, -len(piece), self.scores.get(piece, self.unknown_score))
            for piece in pieces
        ]
        return _cache_put(
            self.steps,
            text,
            (
                next(suffix for suffix in suffixes if suffix in self.prefixes),
                candidates,
            ),
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to the characters of two pieces yields the same two pieces."""
        symbols = list(left + right)
        get_score = self.scores.get
        while merge_scores := [
            get_score(first + second, -inf) for first, second in pairwise(symbols)
        ]:
            if (best_score := max(merge_scores)) == -inf:
                break
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return _cache_put(
            self.neighbours,
            (left, right),
            symbols == ([left, right] if left else [right]),
        )

    def _unknown_ids(self, character: str, after: str) -> list[int]:
        """Return byte fallback ids if the model has them, otherwise one unknown id per run of unknown characters."""
        if self.byte_ids[0] != self.byte_ids[1]:
            return [self.byte_ids[byte] for byte in character.encode()]
        return [] if after and after not in self.ids else [self.processor.unk_id()]


class PieceDecoder:
    """Decoder that maps each piece id to its surface bytes."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(piece_ids)
        self.unknown = processor.unk_id()
        pieces_with_flags = zip(
            pieces,
            processor.is_byte(piece_ids),
            processor.is_control(piece_ids),
            strict=True,
        )
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else b"" if is_control else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte, is_control in pieces_with_flags
        ]
        surfaces[self.unknown] = UNKNOWN_TEXT.encode()
        self.surfaces = pa.array(surfaces, pa.large_binary())

        normalised = processor.normalize("a")
        self.has_added_space = [
            normalised.startswith(SPACE_MARK) and piece.startswith(SPACE_MARK)
            for piece in pieces
        ]
        self.is_silent_at_start = [not surface for surface in surfaces]
        if SPACE_MARK in pieces and processor.normalize(" a") == normalised:
            self.is_silent_at_start[pieces.index(SPACE_MARK)] = True

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        chunks = chunk_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), 1 << 19
        )
        return pa.chunked_array(
            [self._decode(id_lists[rows]) for rows in chunks], pa.string()
        ).combine_chunks()

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = flatten_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown
        ).astype(np.int32)
        data, piece_bounds = flatten_bytes(self.surfaces.take(ids))
        texts = []
        for first, stop in pairwise(bounds.tolist()):
            while first < stop and self.is_silent_at_start[ids[first]]:
                first += 1
            start_byte = piece_bounds[first] + (
                first < stop and self.has_added_space[ids[first]]
            )
            texts.append(str(data[start_byte : piece_bounds[stop]], "utf-8", "replace"))
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _split_at_space_marks(texts: pa.Array) -> Words:
    """Split normalised texts into words before each run of whitespace markers."""
    data, text_bounds = flatten_bytes(texts)
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    mark_offsets = np.flatnonzero(data == first_byte)
    mark_offsets = mark_offsets[
        (data[mark_offsets + 1] == second_byte) & (data[mark_offsets + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, dtype=np.bool_)
    is_boundary[mark_offsets[np.diff(mark_offsets, prepend=-1) != 3]] = is_boundary[
        text_bounds
    ] = True
    word_bounds = np.flatnonzero(is_boundary)
    return Words(
        data, word_bounds, np.searchsorted(word_bounds, text_bounds), word_bounds[:-1]
    )


def _supports_n_best(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _cache_put(cache: dict, key: object, value: object) -> object:
    if len(cache) >= _MAX_CACHED_STEPS:
        cache.clear()
    cache[key] = value
    return value
