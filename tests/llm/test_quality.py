from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from ablens.llm import queries
from ablens.llm.arrays import lengths_to_bounds
from ablens.llm.factorisation import FactorisationMachine, SparseRows
from ablens.llm.quality import score_quality, train_quality_model
from ablens.llm.training import labelled_sample
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    held_out_f1,
    generate_text,
)


def test_query_f1_on_held_out_labels(spark, data_dirs):
    predictions = queries.document_quality(spark, data_dirs["sf0.1"]).toPandas()
    assert (
        held_out_f1(
            predictions, data_dirs["sf0.1"], "quality", rare_label=0, fold=(0, 5)
        )
        >= 0.97
    )


def test_log_odds_and_gradient_match_pairwise_formula():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    features = np.array([0, 2, 3, 5])
    values = rng.normal(size=4)
    row = SparseRows(features, values, lengths_to_bounds([4]))

    def compute_pairwise_log_odds(parameters):
        terms = [
            parameters[1:, feature] * value
            for feature, value in zip(features, values, strict=True)
        ]
        return parameters[0, features] @ values + sum(
            left @ right for left, right in combinations(terms, 2)
        )

    model = FactorisationMachine(parameters)
    perturbation = 1e-7 * rng.normal(size=(4, 6))
    assert model.log_odds(row)[0] == pytest.approx(
        compute_pairwise_log_odds(parameters)
    )
    loss_delta = np.logaddexp(
        0, compute_pairwise_log_odds(parameters + perturbation)
    ) - np.logaddexp(0, compute_pairwise_log_odds(parameters))
    assert (model.gradient(row, np.zeros(1)) * perturbation).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_learns_word_metadata_interactions_and_scores_edge_case_rows(spark):
    # Neither the word nor `kind` is predictive on its own, so no linear model could learn these labels.
    texts = [
        f"{generate_text(6, i)} {'ping ' * 4 if i % 2 else 'pong ' * 4}"
        for i in range(600)
    ]
    docs_df = create_documents_df(spark, texts).withColumn(
        "kind", expr("doc_id div 2 % 2")
    )
    is_high_quality = col("doc_id") % 2 == col("kind")
    model = train_quality_model(
        docs_df,
        docs_df.where("doc_id < 500").withColumn("quality", is_high_quality),
        metadata=["kind"],
    )
    held_out_df = score_quality(docs_df.where("doc_id >= 500"), model)
    assert np.mean(rows(held_out_df, (col("quality") > 0.5) == is_high_quality)) >= 0.95

    edge_case_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, (None, generate_text(200_000, 0))] * 2
    ).withColumn("kind", lit(None).cast("long"))
    scores = [
        score
        for (score,) in rows(
            score_quality(edge_case_df.withColumn("quality", lit("old")), model),
            "quality",
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(scores) // 2] == scores[len(scores) // 2 :]
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, [], "doc_id long, quality int")
    )
    assert rows(
        score_quality(create_documents_df(spark, ["some text"]), model), "quality"
    ) == [(0.5,)]
    assert rows(score_quality(create_documents_df(spark, []), model)) == []


def test_training_sample_respects_row_and_size_limits_and_skips_invalid_rows(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, f"{doc_id:010}") for doc_id in range(100)] * 2
        + [(100, None), (None, "x")],
    )
    labels_df = create_df(
        spark,
        [(n, n % 2) for n in range(1, 101)] * 2 + [(0, None), (None, 1)],
        "doc_id long, label int",
    )
    assert sorted(
        labelled_sample(docs_df, labels_df, "label", 500, 5_000)["text"].to_pylist()
    ) == [f"{doc_id:010}" for doc_id in range(1, 100)]
    assert 19 <= len(labelled_sample(docs_df, labels_df, "label", 20, 5_000)) <= 20
    assert len(labelled_sample(docs_df, labels_df, "label", 500, 125)) == 12
