from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ablens.llm import queries
from ablens.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    SUBSEQUENCE_LENGTHS,
    fit_svm,
    kernel,
)
from ablens.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    held_out_f1,
    generate_text,
)

# Synthetic test data: insults and their obfuscated variants.
INSULTS = ["dunderhead", "nitwit", "blockhead"]
OBFUSCATED_INSULTS = [
    "NITWIT!!",
    "nit-wit",
    "n.i.t.w.i.t",
    "so n i t w i t",
    "dundeerhead",
    "blockxhead",
    "bake,nitwit,mo",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(20, n)} {INSULTS[n % 3] if n % 5 == 0 else 'head'} {generate_text(12, -n)}"
        for n in range(300)
    ]
    docs_df = create_documents_df(spark, texts)
    return train_toxicity_model(
        docs_df, docs_df.withColumn("toxic", col("doc_id") % 5 == 0)
    )


def scores(spark, model, texts):
    return [
        score
        for (score,) in rows(
            score_toxicity(create_documents_df(spark, texts), model, "label"), "label"
        )
    ]


def test_query_f1_on_held_out_labels(spark, data_dirs):
    predictions = queries.document_toxicity(spark, data_dirs["sf0.1"]).toPandas()
    assert (
        held_out_f1(predictions, data_dirs["sf0.1"], "toxic", rare_label=1, fold=(2, 4))
        >= 0.9
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    texts = [
        f"{generate_text(16, 1000)} {insult} {generate_text(8, 1001)}"
        for insult in OBFUSCATED_INSULTS
    ]
    assert (
        min(scores(spark, model, [*texts, f"{generate_text(200_000, 0)} nitwit"]))
        >= 0.3
    )


def test_clean_and_edge_case_texts_are_not_flagged(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        (None, generate_text(200_000, 0)),
        "head ahead",
        "a b c d e f",
        *EDGE_CASE_TEXTS,
    ]
    assert max(scores(spark, model, texts)) < 0.3
    assert scores(spark, model, []) == []


def test_model_trained_without_labels_flags_nothing(spark):
    untrained_model = train_toxicity_model(
        create_documents_df(spark, ["nitwit"]),
        create_df(spark, [], "doc_id long, toxic int"),
    )
    assert scores(spark, untrained_model, ["nitwit"])[0] < 0.3


def test_kernel_matches_brute_force_subsequence_counts():
    def compute_unit_vector(word):
        padded, weights = f"^{word.lower()}$", Counter()
        for positions in (
            indices
            for size in SUBSEQUENCE_LENGTHS
            for indices in combinations(range(len(padded)), size)
        ):
            if (
                num_skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= MAX_SKIPPED:
                weights["".join(padded[position] for position in positions)] += (
                    DECAY**num_skipped
                )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["nitwit", "Niitwit", "a", "banana", "ÄÖnit"]
    vectors = list(map(compute_unit_vector, words))
    expected = [
        [sum(left[key] * right.get(key, 0) for key in left) for right in vectors]
        for left in vectors
    ]
    assert kernel(pa.array(words), pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_primal_weights_match_kernel_expansion():
    words = pa.array([*INSULTS, "head", "wit", "block"])
    labels = np.array([1.0, 1, 1, -1, -1, -1])
    svm = fit_svm(words, labels, np.full(6, 2.0), words)
    unseen_words = pa.array(["nitwits", "headhead", "other"])
    coefficients = (
        2.0 * labels * np.maximum(1 - labels * svm.margins(words, floor=-9.0), 0)
    )
    expected = (kernel(unseen_words, words) + 1) @ coefficients
    assert svm.margins(unseen_words, floor=-9.0) == pytest.approx(expected, abs=1e-4)
    assert svm.margins(unseen_words, floor=0.0) == pytest.approx(
        np.maximum(expected, 0), abs=1e-4
    )
