"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

from random import Random

import numpy as np
import pytest

from daybook.llm.arrays import RaggedArray
from daybook.llm.folding import folded_words
from daybook.llm.toxicity import Lexicon, ToxicityModel, fit_toxicity_model
from daybook.llm.training import fit_sparse_logistic
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, random_sentence
from tests.support.results import collect_sorted_rows


def find_lexicon_matches(text, lexicon=None):
    return [
        pattern.strip()
        for pattern in (lexicon or Lexicon.of()).matches(folded_words(text))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "ídíöt",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​i­ot",
        "(idio7s)",
        "idiot$$$",
    ],
)
def test_matches_obfuscated_spellings(text):
    assert find_lexicon_matches(f"you {text} there") == ["idiot"]


@pytest.mark.parametrize(
    "text", ["oxymoron", "trashed", "7245", "a Trash-Can", "not an 1diot", "", None]
)
def test_ignores_benign_words_numbers_and_allowlisted_phrases(text):
    assert find_lexicon_matches(text) == []


def test_allowlisted_phrase_suppresses_only_matches_within_it():
    assert find_lexicon_matches("trash trash can trash, not stupid stupid") == [
        "trash",
        "trash",
        "stupid",
    ]


def test_lexicon_matches_agree_with_brute_force():
    rng = Random(1)
    term_weights = {"ab": 1, "ab ba": 3, "b*": 2, "ba*": 4, "a a a": 5}
    lexicon = Lexicon.of(term_weights, ["bb ab"])
    for _ in range(300):
        words = rng.choices(["a", "a", "ab", "ba", "bb", "bab"], k=12)
        allowlisted_positions = {
            pos + offset
            for pos in range(12)
            if words[pos : pos + 2] == ["bb", "ab"]
            for offset in (0, 1)
        }
        suffixes = (
            " ".join(words[pos:]) + " "
            for pos in range(12)
            if pos not in allowlisted_positions
        )
        matches_per_position = (
            [
                t
                for t in term_weights
                if suffix.startswith(t[:-1] if "*" in t else f"{t} ")
            ]
            for suffix in suffixes
        )
        assert find_lexicon_matches(" ".join(words), lexicon) == [
            max(matches, key=term_weights.get).rstrip("*")
            for matches in matches_per_position
            if matches
        ]


def test_stem_weight_increase_propagates_to_terms_with_that_prefix():
    updated_lexicon = Lexicon.of({"grum*": 4, "grumvat": 5, "zorp": 3}).raised_by(
        {" grumv": 1, " grumvo ": 2, " snarf ": 6}
    )
    assert updated_lexicon.weights == {
        " grum": 4,
        " grumv": 5,
        " grumvat ": 6,
        " grumvo ": 7,
        " zorp ": 3,
        " snarf ": 6,
    }


def test_only_informative_features_get_nonzero_weights():
    targets = (np.arange(1000) < 100).astype(int)
    strong = range(50)
    weak = range(50, 150)
    correlated = [*range(30), *range(200, 230)]
    benign = range(300, 900)
    features = [strong, strong, weak, correlated, benign]
    row_indices = RaggedArray.of_lengths(
        np.concatenate(features), list(map(len, features))
    )
    weights = fit_sparse_logistic(
        row_indices,
        RaggedArray(np.ones(len(row_indices.values)), row_indices.bounds),
        np.zeros(1000),
        targets,
        2,
    )
    assert weights[0] > weights[2] > 0 and not weights[[1, 3, 4]].any()


def test_lexicon_is_unchanged_when_no_word_predicts_labels(spark):
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, label int")
    assert (
        fit_toxicity_model(documents(spark, ["same words"] * 2), labels_df).lexicon
        == Lexicon.of()
    )


def test_same_insults_score_lower_in_longer_text(spark):
    texts = [
        f"stupid m0ron {random_sentence(1, length)}" for length in (5, 2000, 50_000)
    ]
    scored_rows = collect_sorted_rows(
        ToxicityModel(Lexicon.of()).score(documents(spark, texts + EDGE_CASE_TEXTS))
    )
    assert [row[2:4] for row in scored_rows[:3]] == [(2, ["moron*", "stupid*"])] * 3
    scores = [row[-2] for row in scored_rows]
    assert (
        1 > scores[0] > 0.5 > scores[1] > scores[2] > scores[3] > 0
        and len(set(scores[3:])) == 1
    )


def test_learns_new_stems_from_labels_and_generalizes_to_unseen_suffixes(spark):
    def make_text(doc_id):
        return " ".join(
            random_words(doc_id, 60)
            + [f"grumv{suffix}" for suffix in random_words(-doc_id, 2)]
            * (doc_id % 5 == 0)
        )

    docs_df = documents(spark, map(make_text, range(300)))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [(201, None)],
        "doc_id long, label int",
    )
    model = fit_toxicity_model(docs_df, labels_df)
    assert model.lexicon.weights.keys() - Lexicon.of().weights.keys() == {" grumv"}
    assert collect_sorted_rows(model.score(docs_df), "doc_id", "predicted") == [
        (doc_id, doc_id % 5 == 0) for doc_id in range(300)
    ]
    assert fit_toxicity_model(docs_df, labels_df.where("label = 0")) == ToxicityModel(
        Lexicon.of()
    )
