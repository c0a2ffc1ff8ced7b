"""Bayesian language identification from a document's text, declared language and address.

A language's posterior is proportional to the product of three factors: the likelihood of the text's byte
trigrams, the likelihood of the language declared in its markup, and a prior for its address. The prior is
the host's language distribution, hierarchically smoothed towards the domain, suffix and corpus distributions.
The trigram likelihood dominates for long texts; the other factors resolve short and ambiguous ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    struct,
    trim,
    zeroifnull,
)

from ablens.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    reduce_lists,
    iter_task_chunks,
)
from ablens.llm.frames import attach, extract_host, materialize, unique_column_name

# The ISO 639 code for a text in none of the known languages.
UNDETERMINED = "und"

MAX_LANGUAGES = 200
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

# Weight of the uniform distribution used to smooth trigram probabilities, which limits the penalty for a foreign word.
_FOREIGN_SHARE = 0.02
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()

_LEVELS = ("suffix", "domain", "host")
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


@dataclass(frozen=True)
class TextModel:
    """Trigram log probabilities, one row per language. The last row, ``UNDETERMINED``, is a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's likelihood per language, normalised to sum to 1, or all zeros if it has no letters."""
        trigrams, bounds = _trigram_buckets(texts)
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
        log_scores = (
            np.column_stack(
                [
                    reduce_lists(np.add, row.take(trigrams), bounds)
                    for row in self.log_probabilities
                ]
            )
            / 3
        )
        scaled = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        return (
            scaled / scaled.sum(axis=1, keepdims=True) * (np.diff(bounds) > 0)[:, None]
        )


def train_text_model(docs: DataFrame, language_col: str = "lang") -> TextModel:
    """Train a per-language trigram model on each row's full ``text``. Rows without a text or language are ignored."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in iter_task_chunks(batches):
            for language in chunk["language"].unique().tolist():
                trigrams, _ = _trigram_buckets(
                    chunk["text"].filter(pc.equal(chunk["language"], language))
                )
                totals[language] = totals.get(language, 0) + np.bincount(
                    trigrams, minlength=_BUCKETS
                )
        for language, counts in totals.items():
            flat_indices = languages.index(language) * _BUCKETS + np.flatnonzero(counts)
            yield pa.record_batch({"cell": flat_indices, "count": counts[counts > 0]})

    labelled = docs.select(
        col(language_col).cast("string").alias("language"), col("text").cast("string")
    )
    labelled = labelled.filter(col("language") != UNDETERMINED)
    languages = sorted(
        row.language
        for row in labelled.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} holds more than {MAX_LANGUAGES} languages")
    sparse_counts = (
        labelled.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )

    counts = np.zeros((len(languages) + 1, _BUCKETS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    counts[-1] = 1
    discounted_probs = (
        (1 - _FOREIGN_SHARE) * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    return TextModel(
        (*languages, UNDETERMINED),
        np.log(discounted_probs + _FOREIGN_SHARE / _BUCKETS).astype(np.float32),
    )


def identify_language(
    df: DataFrame,
    model: TextModel,
    text: Column,
    address: Column,
    declared: Column | None = None,
    prior_strength: float = 5.0,
) -> DataFrame:
    """Add ``language``, its posterior ``confidence``, and a ``posteriors`` map over all languages.

    ``address`` is a URL or source name, and ``declared`` is a language tag such as ``pt-BR``. Each level of
    the prior is smoothed towards its parent with a pseudocount of ``prior_strength`` rows, and each row is
    excluded from its own prior. The accuracy of declared languages is estimated from the same data.

    Null or unknown declarations are ignored, and rows without an address share one host. A text that is
    null or has no letters is ``UNDETERMINED`` unless it declares a language. Ties go to the first language code.
    """
    host_col, counts_col, result_col = (
        unique_column_name(df, name) for name in ("host", "counts", "identified")
    )
    text = text.cast("string")
    host_name = extract_host(address.cast("string"))
    declared = _declared_language_index(declared, model)
    hosts = materialize(
        _host_totals(df.select(host_name.alias("host"), text, declared), model), "hosts"
    )
    corpus_totals = hosts.agg(
        _sum_vectors("votes", model), F.sum("declarations"), F.sum("confirmed")
    ).first()
    corpus_votes = np.array([votes or 0.0 for votes in corpus_totals[0]])
    markup_accuracy = ((corpus_totals[2] or 0) + 9) / ((corpus_totals[1] or 0) + 10)

    @arrow_udf("language string, confidence double, posteriors array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_task_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            posteriors = _compute_posteriors(
                chunk, model, corpus_votes, markup_accuracy, prior_strength
            )
            predictions = pa.array(model.languages).take(posteriors.argmax(axis=1))
            fields = [predictions, posteriors.max(axis=1), _rows_as_lists(posteriors)]
            yield pa.StructArray.from_arrays(
                fields, ["language", "confidence", "posteriors"]
            )

    with_counts = attach(
        df.withColumn(host_col, host_name),
        _votes_by_level(hosts, model).toDF(host_col, counts_col),
        [host_col],
    )
    features = struct(
        text.alias("text"), declared.alias("declared"), col(counts_col).alias("counts")
    )
    outputs = {name: col(result_col)[name] for name in ("language", "confidence")}
    outputs["posteriors"] = map_from_arrays(
        lit(list(model.languages)), col(result_col)["posteriors"]
    )
    return (
        with_counts.withColumn(result_col, predict(features))
        .withColumns(outputs)
        .drop(host_col, counts_col, result_col)
    )


def is_in_languages(languages: Sequence[str], min_probability: float = 0.5) -> Column:
    """Check whether the ``identify_language`` posteriors for ``languages`` sum to at least ``min_probability``."""
    return (
        sum((zeroifnull(col("posteriors")[code]) for code in languages), lit(0.0))
        >= min_probability
    )


def markup_language(html: Column) -> Column:
    """Extract the html element's ``lang``, falling back to a Content-Language meta element, then to null."""
    patterns = (
        r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?\s*([a-z]+)""",
    )
    return coalesce(
        *[nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in patterns]
    )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigram centred on each letter of each text into a bucket. Non-letters are treated as spaces."""
    data, bounds = flatten_bytes(texts)
    padded = (
        np.insert(data, bounds, ord(" ")).tobytes().translate(_LETTERS_ONLY) + b"   "
    )
    starts = np.flatnonzero(np.frombuffer(padded, np.uint8)[1:] != ord(" "))
    trigrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1) & np.uint32(
        0xFFFFFF
    )
    buckets = (trigrams.take(starts) * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        starts, bounds + np.arange(len(bounds))
    )


def _declared_language_index(declared: Column | None, model: TextModel) -> Column:
    """Return the declared language's index in the model, or -1 if it is missing or unknown."""
    code = regexp_extract(lower(trim(lit(declared).cast("string"))), "^[a-z]+", 0)
    known_codes = lit(list(model.languages[:-1])).cast("array<string>")
    return (zeroifnull(array_position(known_codes, code)) - 1).cast("int")


def _host_totals(df: DataFrame, model: TextModel) -> DataFrame:
    """Sum text likelihoods per host as ``votes``, with the declaration count and the expected number correct."""

    @arrow_udf("array<double>")
    def compute_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_task_chunks(batches):
            yield _rows_as_lists(model.likelihoods(texts))

    with_votes = df.toDF("host", "text", "declared").withColumn(
        "votes", compute_likelihoods("text")
    )
    return with_votes.groupBy("host").agg(
        _sum_vectors("votes", model).alias("votes"),
        count_if((col("declared") >= 0) & (array_max("votes") > 0)).alias(
            "declarations"
        ),
        F.sum(get("votes", "declared")).alias("confirmed"),
    )


def _votes_by_level(hosts: DataFrame, model: TextModel) -> DataFrame:
    """Return each ``host`` with its suffix, domain and host votes concatenated into one array."""
    hosts = hosts.withColumns(
        {
            "suffix": regexp_extract("host", rf"\.({_SUFFIX})$", 1),
            "domain": regexp_extract("host", rf"(?:^|\.)([^.]+\.{_SUFFIX})$", 1),
        }
    )
    joined = hosts.withColumnRenamed("votes", "host_votes")
    for level in _LEVELS[:-1]:
        joined = attach(
            joined,
            hosts.groupBy(level).agg(
                _sum_vectors("votes", model).alias(f"{level}_votes")
            ),
            [level],
        )
    return joined.select("host", concat(*[f"{level}_votes" for level in _LEVELS]))


def _compute_posteriors(
    features: pa.RecordBatch,
    model: TextModel,
    corpus_votes: np.ndarray,
    markup_accuracy: float,
    prior_strength: float,
) -> np.ndarray:
    votes = model.likelihoods(features["text"])
    declared = features["declared"].to_numpy()[:, None]
    n_rows, n_languages = votes.shape
    votes_by_level = (
        flatten_lists(features["counts"])[0]
        .reshape(n_rows, len(_LEVELS), n_languages)
        .swapaxes(0, 1)
    )

    prior = np.full(votes.shape, 1 / n_languages)
    for level_votes in (corpus_votes, *votes_by_level):
        other_votes = np.maximum(level_votes - votes, 0)
        prior = (other_votes + prior_strength * prior) / (
            other_votes.sum(axis=1, keepdims=True) + prior_strength
        )

    is_declared = np.arange(n_languages) == declared
    is_undetermined = np.arange(n_languages) == n_languages - 1
    markup_likelihood = np.where(
        is_declared, markup_accuracy, (1 - markup_accuracy) / max(n_languages - 1, 1)
    )
    text_likelihood = np.where(
        votes.any(axis=1, keepdims=True), votes, is_undetermined | (declared >= 0)
    )
    joint = prior * markup_likelihood * text_likelihood
    return joint / joint.sum(axis=1, keepdims=True)


def _sum_vectors(vector_col: str, model: TextModel) -> Column:
    return array(
        *[F.sum(col(vector_col)[index]) for index in range(len(model.languages))]
    )


def _rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
