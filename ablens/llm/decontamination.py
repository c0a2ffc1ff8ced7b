"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency. A text with
m of a window's n shingles must contain one of the n - m + 1 rarest, so only this prefix is joined with the
corpus. Candidates that pass the length and position filters are verified word by word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    asc_nulls_first,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ablens.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    concat_ranges,
    iter_task_chunks,
)
from ablens.llm.bloom import BloomFilter, build_bloom_filter
from ablens.llm.frames import attach, materialize, anti_join
from ablens.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    shingle_hashes,
    shingle_starts,
    split_words,
)

SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_percent: int = 100,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` for each document (``doc_id, text``).

    Text is split into words on ASCII punctuation, control characters and spaces, with A to Z lowercased.
    A window is ``window_words`` consecutive words of a benchmark item (``item_id, text``), or the whole item
    if shorter. It matches any span of equal length with at least ``min_percent`` of its shingles at the same
    offsets, so 100 means an exact match. ``spans`` lists the matches as half-open ranges of word indices,
    ``n_hit`` counts the words they cover, and ``item_ids`` lists the matched items, sorted as strings.

    Null texts have no words or windows. Duplicate rows in either table count once; documents with the same id
    but different text are treated separately. An item with a null id still matches but is not listed.
    """
    return _compute_contamination(docs, benchmark, window_words, min_percent).select(
        "document.doc_id", "n_words", "n_hit", "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_percent: int = 100,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match."""
    contamination = _compute_contamination(docs, benchmark, window_words, min_percent)
    return anti_join(
        docs, _document_key(), contamination.filter("n_hit > 0").select("document")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_percent: int
) -> DataFrame:
    if window_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            f"Cannot look for {min_percent}% of windows of {window_words} words"
        )
    texts = docs.select(_document_key().alias("document"), col("text").cast("string"))
    shingles = materialize(_window_shingles(benchmark, window_words), "window-shingles")
    sizes = sorted(
        row.shingle_words
        for row in shingles.select("shingle_words").distinct().collect()
    )

    frequencies = _corpus_frequencies(
        texts, build_bloom_filter(shingles, "shingle"), sizes
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, frequencies, min_percent), "window-prefixes"
    )
    occurrences = _find_occurrences(
        texts, build_bloom_filter(prefixes, "shingle"), sizes, window_words
    )
    matches = attach(
        materialize(occurrences, "sightings"), prefixes, ["shingle"]
    ).withColumn("span", _verified_span())

    item_ids = flatten(collect_set(when(isnotnull("span"), col("item_ids"))))
    doc_matches = matches.groupBy("document", "n_words").agg(
        sort_array(collect_set("span")).alias("spans"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
    )
    return doc_matches.withColumn("n_hit", _count_covered_words(col("spans")))


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``words, item_ids, shingle_words, offset, shingle`` for each shingle of each distinct window."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_task_chunks(batches, (4 << 20) // window_words):
            words = split_words(chunk["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes()
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                item_indices = np.flatnonzero(lengths == length)
                window_counts = words.counts[item_indices] - length + 1
                shingle_size = min(length, SHINGLE_WORDS)
                starts = concat_ranges(words.bounds[item_indices], window_counts)
                shingle_counts = np.full(len(starts), length - shingle_size + 1)
                shingles = shingle_hashes(
                    hashes, concat_ranges(starts, shingle_counts), shingle_size
                )
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(
                            np.repeat(item_indices, window_counts)
                        ),
                        "words": _word_lists(words, starts, starts + length),
                        "shingles": to_list_array(
                            shingles, lengths_to_bounds(shingle_counts)
                        ),
                    }
                )

    return (
        benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
        .mapInArrow(
            extract_windows, "item_id string, words array<string>, shingles array<long>"
        )
        .groupBy("words", "shingles")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("shingle_words", F.size("words") - F.size("shingles") + 1)
        .select(
            "words",
            "item_ids",
            "shingle_words",
            posexplode("shingles").alias("offset", "shingle"),
        )
    )


def _corpus_frequencies(
    texts: DataFrame, bloom_filter: BloomFilter, sizes: list[int]
) -> DataFrame:
    """Return corpus-wide ``shingle, frequency`` for the shingles in ``texts`` that pass the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_task_chunks(batches):
            _, shingles = _find_shingles(
                split_words(chunk["text"], NOT_ALPHANUMERIC), bloom_filter, sizes
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)),
                names=["shingle", "frequency"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_percent: int
) -> DataFrame:
    """Select each window's ``max_mismatches + 1`` rarest shingles, then drop those absent from the corpus."""
    rarest_first = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    max_mismatches = expr(
        f"(size(words) - shingle_words + 1) * {100 - min_percent} div 100"
    )
    return (
        attach(shingles, frequencies, ["shingle"])
        .withColumns(
            {"spare": max_mismatches, "place": row_number().over(rarest_first)}
        )
        .filter("place <= spare + 1 AND frequency > 0")
        .drop("place", "frequency")
    )


def _find_occurrences(
    texts: DataFrame, bloom_filter: BloomFilter, sizes: list[int], window_words: int
) -> DataFrame:
    """Return each candidate shingle occurrence with its context words, plus one placeholder row per document."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_task_chunks(batches):
            words = split_words(chunk["text"], NOT_ALPHANUMERIC)
            positions, shingles = _find_shingles(words, bloom_filter, sizes)
            for indices in np.array_split(
                np.arange(len(positions)),
                len(positions) * window_words // (1 << 19) + 1,
            ):
                batch = _with_context(
                    chunk["document"],
                    words,
                    positions[indices],
                    shingles[indices],
                    window_words,
                )
                yield batch
            null_columns = [
                pa.nulls(len(chunk), column.type) for column in batch.columns[2:]
            ]
            yield pa.record_batch(
                [chunk["document"], words.counts, *null_columns], schema=batch.schema
            )

    document_type = texts.schema["document"].dataType.simpleString()
    columns_ddl = "n_words long, shingle long, position long, context_start long, context array<string>"
    return texts.mapInArrow(scan_batches, f"document {document_type}, {columns_ddl}")


def _with_context(
    documents: pa.Array,
    words: Words,
    positions: np.ndarray,
    shingles: np.ndarray,
    window_words: int,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    text_start = words.bounds[row_indices]
    text_end = words.bounds[row_indices + 1]
    context_start = np.maximum(positions - window_words + 1, text_start)
    return pa.record_batch(
        {
            "document": documents.take(row_indices),
            "n_words": text_end - text_start,
            "shingle": shingles,
            "position": positions - text_start,
            "context_start": context_start - text_start,
            "context": _word_lists(
                words, context_start, np.minimum(positions + window_words, text_end)
            ),
        }
    )


def _find_shingles(
    words: Words, bloom_filter: BloomFilter, sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk-relative word positions and the hashes of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    candidates = [np.empty((2, 0), dtype=np.int64)]
    for size in sizes:
        starts, _ = shingle_starts(words.bounds, size)
        shingles = shingle_hashes(hashes, starts, size)
        match_indices = bloom_filter.possible_members(shingles)
        candidates.append(np.stack([starts[match_indices], shingles[match_indices]]))
    return tuple(np.concatenate(candidates, axis=1))


def _word_lists(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return to_list_array(
        words.strings().take(concat_ranges(starts, ends - starts)).cast(pa.string()),
        lengths_to_bounds(ends - starts),
    )


def _verified_span() -> Column:
    """Return the word span of a window aligned to an occurrence, or null if it is out of bounds or does not match."""
    start = col("position") - col("offset")
    length = array_size("words")
    size = col("shingle_words")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    context_pos = (start - col("context_start") + 1).cast("int")
    mismatches = F.filter(
        sequence(lit(0), length - size),
        lambda offset: F.slice("context", context_pos + offset, size)
        != F.slice("words", offset + 1, size),
    )
    span = struct(start.alias("start"), (start + length).alias("end"))
    return when(in_bounds, when(F.size(mismatches) <= col("spare"), span))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        new_words = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    return aggregate(spans, expr("named_struct('words', 0L, 'end', 0L)"), merge_span)[
        "words"
    ]
