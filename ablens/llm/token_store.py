"""Binary storage for token ids, with random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly by themselves, so all of them
share a dictionary trained on serialized token id arrays. A store is a directory containing:

``dictionary.zdict``
    The shared compression dictionary.
``tokens/part-<n>-<attempt>.zst``
    A skippable frame with the dictionary's SHA-256, then one frame per document in ``doc_id`` order. A frame
    holds little-endian uint16 token ids, or uint32 if the vocabulary requires it.
``index``
    A Parquet table with each document's file, byte offset, byte length and token count. Spark commits
    it, so it references only files from successful task attempts.
``manifest.json``
    The token dtype, the dictionary and tokenizer hashes, and each partition's token offset. It is written last.
"""

import hashlib
import json
import math
import os
import struct
import uuid
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from tokenizers import Tokenizer

from ablens.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    chunk_slices,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    iter_task_chunks,
    iter_text_chunks,
)
from ablens.llm.frames import deterministic_uniform
from ablens.llm.words import WordCache, split_words
from ablens.sources import folders

_INDEX = "doc_id long, part int, file string, offset long, length long, start_in_part long, n_tokens long"

# Zstandard's skippable frame magic number, followed by the length of the SHA-256 payload.
_SKIPPABLE_FRAME = struct.pack("<II", 0x184D2A50, 32)

_DICTIONARY_BYTES = 64 << 10
_SHORT_TEXT_BYTES = 8 << 10
_CHUNK_BYTES = 3 << 20

# Lowest UTF-8 lead byte of a combining accent. Some accents compose only with a lowercase letter.
_FIRST_BYTE_OF_ACCENTS = 0xCC


class Encoder:
    """Encodes texts to token ids with a ``tokenizers`` tokenizer, without adding special tokens.

    With ``by_word``, each distinct word is encoded once and cached. This is many times faster, and gives
    the same ids for tokenizers that lowercase, drop whitespace and split on punctuation.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = by_word
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = WordCache()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(["One, \n two. Three", *added_tokens])
        if not np.array_equal(
            self.encode(probe_texts)[0], self._encode_each(probe_texts).values
        ):
            raise ValueError(
                "This tokenizer encodes white space or case, so it cannot work word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's bounds. Nulls are treated as empty strings."""
        if not self.by_word:
            return flatten_lists(self._encode_each(texts.fill_null("")))
        return self.memory.encode(
            split_words(_normalize_texts(texts), lower=False), self._encode_each
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [self.memory.ids[:0]]
        for chunk in iter_text_chunks([texts], 8 << 10):
            encodings = self.tokenizer.encode_batch_fast(
                chunk.tolist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], id_chunks[0].type)
            )
        return pa.concat_arrays(id_chunks)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    dictionary_docs: int = 1_000,
    part_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each document, and write a new store at ``path``.

    The dictionary is trained on a sample of at most ``dictionary_docs`` short texts. Each partition holds about
    ``part_bytes`` of text. Tasks write through PyArrow, so ``path`` must be on a file system it supports.
    Null texts are treated as empty, null ids sort first, and duplicate rows are kept.
    """
    spark = docs.sparkSession
    path = folders.qualify_path(spark, path)
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    is_short = octet_length("text") <= _SHORT_TEXT_BYTES
    short_count, text_bytes = docs.agg(
        count_if(is_short), zeroifnull(F.sum(octet_length("text")))
    ).first()

    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, by_word)
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    sample = docs.filter(
        is_short & (deterministic_uniform("doc_id") * short_count < dictionary_docs)
    ).orderBy("doc_id", "text")
    texts = sample.limit(dictionary_docs).toArrow()["text"].combine_chunks()
    dictionary = _train_dictionary(_serialize(encoder, texts, end_id, id_type))
    _write_file(f"{path}/dictionary.zdict", dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        task_encoder = Encoder(tokenizer_json, by_word)
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.zst"
        token_offset = 0
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        with _open_output_stream(f"{path}/tokens/{file_name}") as file:
            byte_offset = file.write(_header(dictionary))
            for chunk in iter_task_chunks(batches, _CHUNK_BYTES):
                payloads = _serialize(task_encoder, chunk["text"], end_id, id_type)
                frames = [compressor.compress(payload) for payload in payloads]
                file.write(b"".join(frames))
                byte_offsets = byte_offset + lengths_to_bounds(list(map(len, frames)))
                token_offsets = (
                    token_offset
                    + lengths_to_bounds(list(map(len, payloads)))
                    // np.dtype(id_type).itemsize
                )
                byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
                yield _index_rows(
                    chunk["doc_id"],
                    partition_id,
                    file_name,
                    byte_offsets,
                    token_offsets,
                )

    num_partitions = max(
        math.ceil(text_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )
    # Use the input partition id as a secondary range key so that a heavily skewed doc_id can span partitions.
    keyed_docs = docs.withColumn("origin", spark_partition_id())
    sorted_docs = keyed_docs.repartitionByRange(
        num_partitions, "doc_id", "origin"
    ).sortWithinPartitions("doc_id", "text")
    index = folders.write_table(
        sorted_docs.mapInArrow(write_partition, _INDEX), f"{path}/index"
    )

    totals = dict(index.groupBy("part").agg(F.sum("n_tokens")).collect())
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "part_bounds": lengths_to_bounds(
            [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
        ).tolist(),
    }
    _write_file(f"{path}/manifest.json", json.dumps(manifest).encode())


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id, start, token_ids`` for all stored documents, or only those in ``doc_ids``.

    ``start`` is the document's global token offset. ``token_ids`` is an array, or little-endian uint32
    bytes if ``packed``. Only the requested frames are read. Fails if a frame is corrupt or the dictionary
    does not match the manifest or a file header.
    """
    path = folders.qualify_path(spark, path)
    manifest = json.loads(_read_file(f"{path}/manifest.json"))
    dictionary = _read_file(f"{path}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that its manifest names"
        )
    part_bounds = np.array(manifest["part_bounds"])
    id_type = manifest["id_type"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for row_slice in chunk_slices(batch["n_tokens"].to_numpy(), 1 << 20):
                entries = batch[row_slice]
                frames = _read_frames(
                    f"{path}/tokens/{entries['file'][0].as_py()}",
                    entries,
                    _header(dictionary),
                )
                arrays = [
                    np.frombuffer(decompressor.decompress(frame), id_type)
                    for frame in frames
                ]
                ids = np.concatenate(arrays).astype("<i4")
                bounds = lengths_to_bounds(list(map(len, arrays)))
                token_ids = (
                    to_binary_array(ids, 4 * bounds).cast(pa.binary())
                    if packed
                    else to_list_array(ids, bounds)
                )
                token_offsets = (
                    part_bounds[entries["part"].to_numpy()]
                    + entries["start_in_part"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "doc_id": entries["doc_id"],
                        "start": token_offsets,
                        "token_ids": token_ids,
                    }
                )

    index = spark.read.schema(_INDEX).parquet(f"{path}/index")
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    by_file = index.repartitionById(len(part_bounds) - 1, "part").sortWithinPartitions(
        "offset"
    )
    return by_file.mapInArrow(
        read_partition,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and split off periods and commas to reduce the number of distinct words."""
    data, bounds = flatten_bytes(texts)
    padded = np.pad(data, 1, constant_values=ord(" "))
    before = padded[:-2]
    data = padded[1:-1]
    after = padded[2:]

    capitals = np.flatnonzero(data - ord("A") < 26)
    data[
        capitals[
            (before[capitals] <= ord(" ")) & (after[capitals] < _FIRST_BYTE_OF_ACCENTS)
        ]
    ] += ord("a") - ord("A")
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punctuation = punctuation[before[punctuation] - ord("a") < 26]
    return to_binary_array(
        np.insert(data, punctuation, ord(" ")),
        bounds + np.searchsorted(punctuation, bounds),
    )


def _serialize(
    encoder: Encoder, texts: pa.Array, end_id: int, id_type: str
) -> list[bytes]:
    ids, bounds = encoder.encode(texts)
    ids, end_bytes = ids.astype(id_type), np.array(end_id, id_type).tobytes()
    return [
        ids[start:stop].tobytes() + end_bytes
        for start, stop in pairwise(bounds.tolist())
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw sample bytes if there is too little data."""
    content = b"".join(samples)
    if len(content) <= _DICTIONARY_BYTES or len(samples) < 16:
        return content[:_DICTIONARY_BYTES].rjust(8, b"\0")
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=6).as_bytes()


def _index_rows(
    doc_ids: pa.Array, part: int, file: str, offsets: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "part": np.full(len(doc_ids), part, dtype=np.int32),
            "file": pa.repeat(file, len(doc_ids)),
            "offset": offsets[:-1],
            "length": np.diff(offsets),
            "start_in_part": starts[:-1],
            "n_tokens": np.diff(starts),
        }
    )


def _read_frames(path: str, entries: pa.RecordBatch, header: bytes) -> Iterator[bytes]:
    """Yield the frames for the given index entries from one file, coalescing adjacent frames into a single read."""
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    file_system, location = _resolve_path(path)
    with file_system.open_input_file(location) as file:
        if file.read_at(len(header), 0) != header:
            raise ValueError(f"{path} was written with another dictionary")
        for first, stop in pairwise(
            [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(starts)]
        ):
            base_offset = starts[first]
            data = file.read_at(ends[stop - 1] - base_offset, base_offset)
            yield from (
                data[starts[row] - base_offset : ends[row] - base_offset]
                for row in range(first, stop)
            )


def _header(dictionary: bytes) -> bytes:
    return _SKIPPABLE_FRAME + hashlib.sha256(dictionary).digest()


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _open_output_stream(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location, compression=None)


def _write_file(path: str, content: bytes) -> None:
    with _open_output_stream(path) as file:
        file.write(content)


def _read_file(path: str) -> bytes:
    file_system, location = _resolve_path(path)
    with file_system.open_input_file(location) as file:
        return file.read()
