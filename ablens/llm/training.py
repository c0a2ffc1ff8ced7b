"""Holdout fold assignment and size-limited training samples for the classifiers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, struct

from ablens.llm.frames import deterministic_uniform, materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    max_bytes: int,
    extra_cols: Sequence[Column] = (),
) -> pa.Table:
    """Sample ``text, label`` and ``extra_cols``, limited to ``max_docs`` documents and ``max_bytes`` of text.

    Texts are not truncated. Sampling depends only on ``doc_id``, so training is reproducible. Documents are
    deduplicated, and count as positive if any of their labels is. Rows with a null id, text or label are
    skipped, as are texts larger than an eighth of ``max_bytes``.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
        .withColumn("draw", deterministic_uniform("doc_id"))
        .orderBy("draw")
        .limit(max_docs)
    )
    row = struct("text", *extra_cols).alias("row")
    eligible = docs.filter(octet_length("text") <= max_bytes // 8).select("doc_id", row)
    deduped = (
        eligible.join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("row").alias("row"))
    )
    sample = materialize(
        deduped.select(
            "draw", "label", "row.*", octet_length("row.text").alias("bytes")
        ),
        "sample",
    )

    sizes = sample.select("draw", "bytes").toArrow().sort_by("draw")
    draws_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    return (
        sample.filter(col("draw") <= float(draws_in_budget.max(initial=-1)))
        .toArrow()
        .sort_by("draw")
    )
