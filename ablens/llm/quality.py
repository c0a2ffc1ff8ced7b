"""Document quality scoring with a factorisation machine over hashed words, structural statistics and metadata.

The pairwise terms capture feature interactions: for example, a low ratio of distinct words is normal in a
long text but indicates low quality in a short one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, struct, xxhash64

from ablens.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    flatten_lists,
    owners,
    reduce_lists,
    sigmoid,
    iter_task_chunks,
    iter_text_chunks,
)
from ablens.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from ablens.llm.training import labelled_sample
from ablens.llm.words import split_words

WORD_FEATURES = 1 << 14
METADATA_FEATURES = 1 << 10

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+/<=>@\\^_|~{}[]",
    b"\n",
)

_WORD_PENALTY, _OTHER_PENALTY = 1e-3, 1e-4
_MAX_DEVIATION = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its metadata column names and feature standardisation parameters."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the probability of high quality for each row of ``text`` and hashed ``metadata``."""
        word_features, stats = _extract_text_features(batch["text"])
        rows = _build_feature_rows(
            word_features,
            (stats - self.centre) / self.scale,
            batch["metadata"],
            len(self.metadata),
        )
        return sigmoid(self.machine.log_odds(rows))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    *,
    max_docs: int = 8_000,
    max_bytes: int = 24 << 20,
    rank: int = 8,
    epochs: int = 3,
) -> QualityModel:
    """Train a quality model on a ``labelled_sample`` of the documents.

    ``metadata`` lists categorical feature columns, in which null is treated as its own category.
    If there are no labelled rows, the model scores every document 0.5.
    """
    sample = labelled_sample(
        docs, labels, label_col, max_docs, max_bytes, [_hash_metadata(metadata)]
    )
    return fit_quality_model(sample, tuple(metadata), rank, epochs)


def fit_quality_model(
    sample: pa.Table, metadata: tuple[str, ...], rank: int, epochs: int
) -> QualityModel:
    """Fit a quality model on an Arrow table with ``text``, hashed ``metadata`` and ``label`` columns."""
    texts = sample["text"].combine_chunks()
    word_chunks, stats_chunks = zip(
        *map(_extract_text_features, [texts[:0], *iter_text_chunks([texts])]),
        strict=True,
    )
    word_features = SparseRows(
        np.concatenate([chunk.features for chunk in word_chunks]),
        np.concatenate([chunk.values for chunk in word_chunks]),
        lengths_to_bounds(
            np.concatenate([np.diff(chunk.bounds) for chunk in word_chunks])
        ),
    )
    stats = np.concatenate(stats_chunks)
    centre = stats.sum(axis=0) / max(len(texts), 1)
    scale = np.sqrt(((stats - centre) ** 2).sum(axis=0) / max(len(texts), 1)) + 0.02

    rows = _build_feature_rows(
        word_features, (stats - centre) / scale, sample["metadata"], len(metadata)
    )
    penalties = np.repeat(
        [_WORD_PENALTY, _OTHER_PENALTY],
        [WORD_FEATURES, METADATA_FEATURES + len(centre) + 1],
    )
    return QualityModel(
        fit_factorisation_machine(
            rows, sample["label"].to_numpy(), penalties, rank, epochs
        ),
        metadata,
        centre,
        scale,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add a column with the probability that the full ``text`` is high quality. Null text is scored as empty."""

    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_task_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.array(model.scores(chunk))

    return docs.withColumn(
        output_col,
        predict_quality(
            struct(
                col("text").cast("string").alias("text"), _hash_metadata(model.metadata)
            )
        ),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(name), col(name).cast("string")) for name in metadata]
    return array(*hashes).cast("array<long>").alias("metadata")


def _extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return an L2-normalised hashed bag-of-words vector and a row of structural statistics for each text."""
    words, (data, byte_bounds) = split_words(texts), flatten_bytes(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(byte_bounds), 1)
    keys = owners(words.bounds) << 32 | (words.hashes() >> np.uint64(32)).view(np.int64)
    unique_keys, term_counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1))
    values = np.sqrt(term_counts / n_words[unique_keys >> 32]).astype(np.float32)

    class_lookup = bytes(
        next((i for i, chars in enumerate(CHARACTER_CLASSES, 1) if code in chars), 0)
        for code in range(256)
    )
    class_ids = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids)
    class_ids, class_bounds = class_ids[positions], np.searchsorted(
        positions, byte_bounds
    )
    word_lengths = np.diff(words.word_bounds)

    # Smooth with pseudocounts so that very short texts do not produce extreme ratios.
    ratios = [
        *(
            reduce_lists(np.add, class_ids == i + 1, class_bounds) / (n_bytes + 20)
            for i in range(len(CHARACTER_CLASSES))
        ),
        reduce_lists(np.add, np.diff(keys, prepend=-1) == 0, words.bounds)
        / (n_words + 4),
        reduce_lists(np.add, word_lengths <= 3, words.bounds) / (n_words + 4),
        reduce_lists(np.add, word_lengths >= 16, words.bounds) / (n_words + 4),
        reduce_lists(np.maximum, term_counts, bounds) / (n_words + 4),
        (words.counts - np.diff(bounds)) / (n_words + 4),
    ]
    stats = np.column_stack(
        [*np.sqrt(ratios), np.log(n_words), np.log((n_bytes + 24) / (n_words + 4))]
    )
    return SparseRows(unique_keys % WORD_FEATURES, values, bounds), stats


def _build_feature_rows(
    word_features: SparseRows, z_scores: np.ndarray, metadata: pa.Array, n_fields: int
) -> SparseRows:
    """Concatenate each text's word features, metadata features, clipped z-scores and a bias term."""
    n_rows, n_stats = z_scores.shape
    categorical_indices = (
        WORD_FEATURES
        + flatten_lists(metadata)[0].reshape(n_rows, n_fields) % METADATA_FEATURES
    )
    numeric_indices = np.tile(
        WORD_FEATURES + METADATA_FEATURES + np.arange(n_stats + 1), (n_rows, 1)
    )
    clipped = np.clip(z_scores, -_MAX_DEVIATION, _MAX_DEVIATION)
    values = np.hstack([np.ones((n_rows, n_fields)), clipped, np.ones((n_rows, 1))])
    insert_positions = np.repeat(word_features.bounds[1:], values.shape[1])
    return SparseRows(
        np.insert(
            word_features.features,
            insert_positions,
            np.hstack([categorical_indices, numeric_indices]).ravel(),
        ),
        np.insert(word_features.values, insert_positions, values.ravel()),
        word_features.bounds + values.shape[1] * np.arange(n_rows + 1),
    )
