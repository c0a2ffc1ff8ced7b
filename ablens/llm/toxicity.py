"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence's score is the maximum over its words, and a text's is the maximum over its sentences. Training
alternates between selecting each sentence's highest-scoring word and fitting the SVM on those words, so the
clean sentences keep supplying hard negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ablens.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    chunk_slices,
    flatten_bytes,
    owners,
    concat_ranges,
    reduce_lists,
    release_memory,
    sigmoid,
    iter_task_chunks,
    iter_text_chunks,
)
from ablens.llm.string_kernel import FEATURE_BITS, KernelSvm, EncodedWords, fit_svm
from ablens.llm.training import labelled_sample
from ablens.llm.words import (
    NOT_ALPHANUMERIC,
    shingle_hashes,
    shingle_starts,
    split_words,
)

# Log odds per unit of margin: a word on the toxic edge of the margin scores 0.98, one on the clean edge 0.02.
_LOG_ODDS = 4.0
_COST = 3.0
_ROUNDS = 4
_NEW_CLEAN_WORDS = 800
_MAX_TOXIC_WORDS = 4_000

# In a toxic text, a sentence is labelled toxic if any of its words reaches the threshold. So is the top-scoring
# sentence, unless it falls below this share of the median top score of toxic texts, which suggests label noise.
_SUSPICION_THRESHOLD = 0.7
_MIN_SHARE_OF_TYPICAL = 0.55

_NOT_LETTERS = NOT_ALPHANUMERIC + b"0123456789"
_MAX_WORD_BYTES = 64
_SENTENCE_END = r"[.!?]\s+|\n"

# Dictionary-encoded words: the vocabulary, the flattened vocabulary indices, and each text's bounds.
_CandidateWords = tuple[pa.Array, np.ndarray, np.ndarray]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_docs: int = 5_000,
    max_bytes: int = 16 << 20,
    landmarks: int = 512,
) -> KernelSvm:
    """Train on a ``labelled_sample`` of sentences or documents. If either class is missing, nothing scores as toxic."""
    sample = labelled_sample(docs, labels, label_col, max_docs, max_bytes)
    sentences, is_toxic = label_sentences(
        sample["text"].combine_chunks(), sample["label"].to_numpy()
    )
    del sample
    release_memory()
    model = fit_sentences(sentences, is_toxic, landmarks)
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: KernelSvm, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full ``text``. Null texts and those without words score lowest."""

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_task_chunks(batches, 4 << 20):
            yield pa.array(toxicity_scores(texts, model))

    return docs.withColumn(output_col, toxicity(col("text").cast("string")))


def toxicity_scores(texts: pa.Array, model: KernelSvm) -> np.ndarray:
    """Return the maximum word score for each text."""
    vocabulary, codes, bounds = _extract_candidate_words(texts)
    return sigmoid(
        _LOG_ODDS
        * reduce_lists(np.maximum, model.margins(vocabulary)[codes], bounds, empty=-1.0)
    )


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Derive sentence-level labels from text-level labels.

    All sentences of a clean text are clean. In a toxic text, sentences containing its highest-scoring word
    or any word that reaches the suspicion threshold are toxic, and the rest are dropped. Near-duplicate
    toxic texts are skipped, since they would inflate the scores of their rare words.
    """
    keep_mask = ~is_toxic
    keep_mask[is_toxic] = _is_original(texts.filter(is_toxic))
    sentence_lists = pc.split_pattern_regex(texts.filter(keep_mask), _SENTENCE_END)
    is_toxic = is_toxic[keep_mask]
    sentences = sentence_lists.flatten()
    text_bounds = sentence_lists.offsets.to_numpy()
    text_idx = owners(text_bounds)

    vocabulary, codes, bounds = _extract_candidate_words(sentences)
    scores = reduce_lists(
        np.maximum,
        _suspicion_scores(vocabulary, codes, bounds[text_bounds], is_toxic)[codes],
        bounds,
    )
    max_scores = reduce_lists(np.maximum, scores, text_bounds)
    median_score = np.median(max_scores[is_toxic]) if is_toxic.any() else 0.0
    thresholds = np.clip(
        max_scores, _MIN_SHARE_OF_TYPICAL * median_score, _SUSPICION_THRESHOLD
    )
    is_labelled = ~is_toxic[text_idx] | (scores >= thresholds[text_idx])
    return sentences.filter(is_labelled), is_toxic[text_idx][is_labelled]


def fit_sentences(
    sentences: pa.Array, is_toxic: np.ndarray, landmarks: int = 512
) -> KernelSvm:
    """Fit the SVM on labelled sentences. Up to half the landmarks are toxic words; the rest are hard negatives."""
    vocabulary, codes, bounds = _extract_candidate_words(sentences)
    is_toxic = is_toxic[np.diff(bounds) > 0]
    bounds = np.unique(bounds)
    if is_toxic.all() or not is_toxic.any():
        return KernelSvm(np.zeros(1 << FEATURE_BITS, dtype=np.float32), bias=-1.0)

    model = None
    clean = np.empty(0, dtype=np.int64)
    sentence_idx = owners(bounds)
    for _ in range(_ROUNDS):
        scores = (
            model.margins(vocabulary)
            if model
            else _suspicion_scores(vocabulary, codes, bounds, is_toxic)
        )
        is_max = (
            scores[codes]
            == reduce_lists(np.maximum, scores[codes], bounds)[sentence_idx]
        )
        top_codes = np.maximum.reduceat(np.where(is_max, codes, -1), bounds[:-1])

        toxic_counts = np.bincount(top_codes[is_toxic], minlength=len(vocabulary))
        toxic = _top_words(np.flatnonzero(toxic_counts), toxic_counts, _MAX_TOXIC_WORDS)
        clean = np.union1d(
            clean,
            _top_words(
                np.setdiff1d(top_codes[~is_toxic], clean), scores, _NEW_CLEAN_WORDS
            ),
        )
        toxic_landmarks = toxic[: landmarks // 2]
        landmark_codes = np.union1d(
            toxic_landmarks, _top_words(clean, scores, landmarks - len(toxic_landmarks))
        )

        clean_counts = np.bincount(
            codes[~is_toxic[sentence_idx]], minlength=len(vocabulary)
        )
        labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        costs = _COST * np.sqrt(np.append(toxic_counts[toxic], clean_counts[clean]))
        model = fit_svm(
            vocabulary.take(np.append(toxic, clean)),
            labels,
            costs,
            vocabulary.take(landmark_codes),
        )
    return model


def _extract_candidate_words(texts: pa.Array) -> _CandidateWords:
    """Extract the candidate words from each text, including obfuscated spellings.

    Candidates are all runs of letters, plus concatenations of runs separated only by punctuation or digits
    (``id.i-ot``) and of consecutive single letters (``i d i o t``).
    """
    vocabularies, codes, bounds = zip(
        *map(_tokenize_chunk, [texts[:0], *iter_text_chunks([texts])]), strict=True
    )
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(), lengths_to_bounds(list(map(len, vocabularies)))[1:-1]
    )
    merged_codes = np.concatenate(list(map(np.take, code_maps, codes)))
    return (
        merged.dictionary,
        merged_codes,
        lengths_to_bounds(np.concatenate(list(map(np.diff, bounds)))),
    )


def _tokenize_chunk(texts: pa.Array) -> _CandidateWords:
    words = split_words(texts, _NOT_LETTERS)
    starts = words.word_bounds[:-1]
    lengths = np.diff(words.word_bounds)
    spaces_before = np.cumsum(flatten_bytes(texts)[0] <= ord(" "), dtype=np.int32)[
        words.positions
    ]
    is_boundary = np.ones(len(starts) + 1, dtype=np.bool_)
    is_boundary[1:-1] = (np.diff(spaces_before) > 0) & (
        (lengths[:-1] > 1) | (lengths[1:] > 1)
    )
    is_boundary[words.bounds] = True
    group_bounds = np.flatnonzero(is_boundary)
    first = group_bounds[:-1][np.diff(group_bounds) > 1]
    stop = group_bounds[1:][np.diff(group_bounds) > 1]

    joined_lengths = words.word_bounds[stop] - starts[first]
    joined = to_binary_array(
        words.data[concat_ranges(starts[first], joined_lengths)],
        lengths_to_bounds(joined_lengths),
    )
    encoded = pa.concat_arrays(
        [words.strings(), joined.view(pa.large_string())]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    codes = np.insert(codes[: len(starts)], first, codes[len(starts) :])
    return _split_long_words(
        encoded.dictionary, codes, words.bounds + np.searchsorted(first, words.bounds)
    )


def _split_long_words(
    vocabulary: pa.Array, codes: np.ndarray, bounds: np.ndarray
) -> _CandidateWords:
    """Replace each word longer than ``_MAX_WORD_BYTES`` with overlapping sliding windows."""
    is_long = pc.binary_length(vocabulary).to_numpy() > _MAX_WORD_BYTES
    if not is_long.any():
        return vocabulary, codes, bounds
    windows = [
        [word[i : i + 16] for i in range(0, len(word) - 8, 8)]
        for word in vocabulary.filter(is_long).tolist()
    ]
    counts = np.ones(len(vocabulary), dtype=np.int64)
    first_codes = lengths_to_bounds(~is_long)
    counts[is_long] = list(map(len, windows))
    first_codes[:-1][is_long] = (
        first_codes[-1] + lengths_to_bounds(counts[is_long])[:-1]
    )
    new_words = pa.array(windows, pa.list_(pa.large_string())).flatten()
    new_vocabulary = pa.concat_arrays([vocabulary.filter(~is_long), new_words])
    return (
        new_vocabulary,
        concat_ranges(first_codes[codes], counts[codes]),
        lengths_to_bounds(counts[codes])[bounds],
    )


def _suspicion_scores(
    vocabulary: pa.Array, codes: np.ndarray, bounds: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word by the highest toxic rate among texts containing it or one of its character 5-grams.

    Rates are shrunk towards 0 so that rare words do not score high by chance.
    """
    vocab_size = len(vocabulary)
    toxic_freq, doc_freq = np.zeros((2, vocab_size))
    for row_slice in chunk_slices(np.diff(bounds), 1 << 18):
        chunk_bounds = bounds[row_slice.start : row_slice.stop + 1]
        pairs = np.sort(
            owners(chunk_bounds) * vocab_size
            + codes[chunk_bounds[0] : chunk_bounds[-1]]
        )
        text_idx, word_codes = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], vocab_size
        )
        toxic_freq += np.bincount(word_codes, is_toxic[row_slice][text_idx], vocab_size)
        doc_freq += np.bincount(word_codes, minlength=vocab_size)

    ngram_chunks = map(
        _char_ngrams, [vocabulary[:0], *iter_text_chunks([vocabulary], 1 << 16)]
    )
    ngrams, counts = map(np.concatenate, zip(*ngram_chunks, strict=True))
    ngram_toxic, ngram_total = (
        np.bincount(ngrams, np.repeat(freq, counts)) for freq in (toxic_freq, doc_freq)
    )
    ngram_scores = reduce_lists(
        np.maximum, (ngram_toxic / (ngram_total + 3))[ngrams], lengths_to_bounds(counts)
    )
    return (
        np.maximum(ngram_scores, toxic_freq / (doc_freq + 3))
        * toxic_freq
        / np.maximum(doc_freq, 1)
    )


def _char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of all character 5-grams, including markers, and the 5-gram count per word."""
    encoded = EncodedWords(words)
    ((features, is_valid, _),) = encoded.subsequences(lengths=(5,), max_skipped=0)
    return features[is_valid], np.bincount(
        encoded.owners[is_valid], minlength=len(words)
    )


def _is_original(texts: pa.Array) -> np.ndarray:
    """Return whether at least half of each text's five-word shingles are first occurrences."""
    words = split_words(texts)
    starts, bounds = shingle_starts(words.bounds, 5)
    _, first_idx = np.unique(
        shingle_hashes(words.hashes(), starts, 5), return_index=True
    )
    return 2 * np.bincount(owners(bounds)[first_idx], minlength=len(texts)) >= np.diff(
        bounds
    )


def _top_words(words: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return words[np.argsort(-scores[words], kind="stable")[:k]]
