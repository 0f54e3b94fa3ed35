from random import Random

import numpy as np
import pytest

from daybook.llm.quality import (
    fit_quantile_threshold,
    fit_quality_model,
    fit_ranker,
    build_preference_pairs,
)
from daybook.llm.training import fit_logistic, sigmoid
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, tokenize
from tests.support.results import collect_sorted_rows


def make_corrupted_text(seed, corruption_rate):
    """Return deliberately corrupted test text, replacing each word with junk with probability `corruption_rate`."""
    rng = Random(seed)
    return " ".join(
        "#$%" if rng.random() < corruption_rate else word
        for word in random_words(seed, 200)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -2.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[
        rng.random(len(differences)) > sigmoid(differences @ true_weights)
    ] *= -1
    assert fit_logistic(
        differences, np.ones(len(differences)), penalty=0.1
    ) == pytest.approx(true_weights, abs=0.08)


def test_ranker_generalizes_from_noisy_preferences_and_applies_quantile_threshold(
    spark,
):
    rng = Random(1)
    docs_df = documents(
        spark, (make_corrupted_text(doc_id, doc_id / 400) for doc_id in range(400))
    )
    pairs = [
        sorted(rng.sample(range(0, 400, 2), 2), reverse=rng.random() < 0.1)
        for _ in range(2000)
    ]
    ranker = fit_ranker(
        docs_df,
        spark.createDataFrame([*pairs, (None, 1), (0, 999)], "winner long, loser long"),
    )
    scored_rows = collect_sorted_rows(
        fit_quantile_threshold(ranker, docs_df, quantile=0.25).score(docs_df),
        "doc_id",
        "score",
        "predicted",
    )
    held_out_rows = np.array(scored_rows[1::2])
    assert (
        np.corrcoef(held_out_rows[:, 0], held_out_rows[:, 1].argsort().argsort())[0, 1]
        < -0.95
    )
    assert sum(predicted for *_, predicted in scored_rows) == 300


def test_preference_pairs_are_capped_and_rank_positives_over_negatives(spark):
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(1000)]
        + [(None, 1), (5, None), (1, 1)],
    )
    pairs = collect_sorted_rows(build_preference_pairs(labels_df, max_pairs=400))
    assert 300 < len(pairs) <= 400
    assert all(winner % 10 > 0 == loser % 10 for winner, loser in pairs)


def test_fits_quantile_when_label_distribution_differs_from_corpus(spark):
    docs_df = documents(
        spark,
        (
            make_corrupted_text(doc_id, 0.5 * (doc_id % 10 == 0))
            for doc_id in range(300)
        ),
    )
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [(doc_id, doc_id % 10) for doc_id in range(200) if doc_id % 10 < 2]
        ),
    )
    assert model.quantile == pytest.approx(0.1)
    assert collect_sorted_rows(model.score(docs_df), "doc_id", "predicted") == [
        (doc_id, doc_id % 10 > 0) for doc_id in range(300)
    ]


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (4, 1)], [(3, 0), (4, 0)], [(0, 0), (3, 1), (99, 0)]]
)
def test_keeps_all_non_blank_texts_without_usable_training_pairs(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_df = fit_quality_model(docs_df, make_labels_df(spark, labels)).score(docs_df)
    expected = [
        (doc_id, 0.5, 1) if tokenize(text) else (doc_id, 0.0, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(scored_df, "doc_id", "score", "predicted") == expected
