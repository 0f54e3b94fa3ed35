"""Score document quality with a Bradley-Terry ranking model.

The probability that one document is preferred to another is the logistic function of the difference of their
strengths, and strength is linear in the text features. The weights are therefore fitted by logistic regression on the
feature differences of preference pairs. Strengths have no natural zero, so the threshold between good and bad is a
quantile of the strengths of the whole corpus.

See `daybook.llm` for the handling of null ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray
from daybook.llm.frames import annotate, join_to_documents, stored_steps
from daybook.llm.training import fit_logistic, sample_per_class
from daybook.llm.words import TokenizedTexts, match_bytes, shingles, encode_utf8_lines

# The fraction of a text's bytes in each class is a feature. No feature depends on a language-specific word list.
_BYTE_CLASS_PATTERNS = {
    "capitals": "[A-Z]",
    "digits": "[0-9]",
    "stops": "[.,;:]",
    "exclamations": "[!?]",
    "symbols": r"[#$%&*+/<=>@\[\\\]^_`{|}~\x00-\x08\x0E-\x1F]",
    "line_feeds": "\n",
}
FEATURES = (
    *_BYTE_CLASS_PATTERNS,
    "log_words",
    "word_bytes",
    "short_words",
    "long_words",
    "letterless_words",
    "doubled_words",
    "distinct_words",
    "distinct_trigrams",
)
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
# Number of equal-width histogram bins spanning the range of strengths that the weights allow.
_NUM_BINS = 20_000


@dataclass(frozen=True)
class Ranker:
    """Piecewise-linear model with a ramp between each feature's adjacent `knots`, so either extreme can be penalized."""

    knots: tuple[np.ndarray, ...]
    weights: np.ndarray

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with a `strength` column, which is null for texts without words."""

        def compute_strengths(batch: pa.RecordBatch) -> list[pa.Array]:
            features = extract_text_features(batch["text"])
            # Sum row by row so that a text's strength does not depend on which batch it is in.
            return [
                pa.array(
                    (_compute_ramp_features(features, self.knots) * self.weights).sum(
                        axis=1
                    ),
                    mask=~_has_words(features),
                )
            ]

        return annotate(docs, compute_strengths, "strength double")


@dataclass(frozen=True)
class QualityModel:
    """A ranker and its strength threshold. `quantile` is the fraction of the corpus' non-blank texts below it."""

    ranker: Ranker
    quantile: float
    threshold: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with `strength`, `score` and `predicted` columns. `predicted` is 1 when score >= 0.5.

        The score is the probability of being preferred to a document at the threshold. Null or blank texts score 0.
        """
        score = F.coalesce(
            1 / (1 + F.exp(self.threshold - F.col("strength"))), F.lit(0.0)
        )
        return self.ranker.strengths(docs).withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_pairs: int = 20_000
) -> QualityModel:
    """Fit a ranker on the (doc_id, label) rows of `labels` (1 = good) and pick the threshold that best separates them.

    Only the ranker is fitted on a sample, of at most `max_pairs` pairs. Null labels and labels of missing documents
    are ignored. Unless both classes are present, nothing is learned and every text with words is kept.
    """
    ranker = fit_ranker(docs, build_preference_pairs(labels, max_pairs), max_pairs)
    return fit_quantile_threshold(ranker, docs, labels=labels)


def build_preference_pairs(
    labels: DataFrame, max_pairs: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Return at most `max_pairs` (winner, loser) pairs.

    Each sampled document is paired with `pairs_per_doc` documents of the opposite label.
    """
    # The sample size is bounded, so these window partitions are too.
    label_window = Window.partitionBy("label")
    indexed = sample_per_class(labels, max(1, max_pairs // (2 * pairs_per_doc))).select(
        "*",
        (
            F.row_number().over(label_window.orderBy(F.xxhash64("doc_id"), "doc_id"))
            - 1
        ).alias("place"),
        F.count("*").over(label_window).alias("size"),
    )
    opponent_counts = indexed.selectExpr(
        "1 - label AS label", "size AS rivals"
    ).distinct()
    opponent_indices = F.transform(
        F.sequence(F.lit(1), F.lit(pairs_per_doc)),
        lambda n: F.col("place") * pairs_per_doc + n,
    )
    opponents = indexed.selectExpr("doc_id AS rival", "1 - label AS label", "place")
    return (
        indexed.join(opponent_counts, "label")
        .withColumn("place", F.explode(opponent_indices))
        .withColumn("place", F.col("place") % F.col("rivals"))
        .join(opponents, ["label", "place"])
        .selectExpr(
            "IF(label = 1, doc_id, rival) AS winner",
            "IF(label = 1, rival, doc_id) AS loser",
        )
        .distinct()
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 0.3,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` (winner, loser) document id pairs, sampled from `preferences` by hash.

    Pairs with a document that is missing or has no words are ignored. Duplicate pairs count once per occurrence.
    """

    def featurize(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            RaggedArray.of_lengths(
                extract_text_features(batch["text"]).ravel(),
                np.full(len(batch), len(FEATURES)),
            ).to_arrow()
        ]

    with stored_steps(docs.sparkSession) as materialize:
        pairs = preferences.select("winner", "loser").dropna()
        pairs = materialize(
            pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(
                max_pairs
            )
        )
        paired_ids = materialize(
            pairs.select(
                F.explode(F.array("winner", "loser")).alias("doc_id")
            ).distinct()
        )
        texts = join_to_documents(
            docs.select("doc_id", "text"), paired_ids, "left_semi"
        )
        featurized = annotate(texts, featurize, "features array<double>")
        table = (
            featurized.groupBy("doc_id")
            .agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        pairs = sorted(pairs.collect())

    features = RaggedArray.from_arrow(table["features"]).values.reshape(
        -1, len(FEATURES)
    )
    doc_ids, features = (
        table["doc_id"].to_numpy()[_has_words(features)],
        features[_has_words(features)],
    )
    row_by_id = {doc_id: row for row, doc_id in enumerate(doc_ids.tolist())}
    rows = np.array(
        [
            (row_by_id[winner], row_by_id[loser])
            for winner, loser in pairs
            if {winner, loser} <= row_by_id.keys()
        ]
    )
    if not len(rows):
        return Ranker((np.zeros(1),) * len(FEATURES), np.zeros(0))
    knots = tuple(
        np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in features.T
    )
    ramps = _compute_ramp_features(features, knots)
    return Ranker(
        knots,
        fit_logistic(
            ramps[rows[:, 0]] - ramps[rows[:, 1]], np.ones(len(rows)), penalty
        ),
    )


def fit_quantile_threshold(
    ranker: Ranker,
    docs: DataFrame,
    quantile: float | None = None,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Set the threshold at a quantile of the strengths of all `docs`. Ties at the threshold are kept.

    Pass either the `quantile` to reject, or `labels` to select the quantile with the fewest misclassifications.
    """
    if (quantile is None) == (labels is None):
        raise ValueError("Give either a quantile or labels.")
    bin_width = max(np.abs(ranker.weights).sum(), 1) / _NUM_BINS
    strengths = ranker.strengths(docs.select("doc_id", "text"))
    binned = strengths.select(
        "doc_id", F.floor(F.col("strength") / bin_width).alias("bin")
    )
    binned = (
        binned.withColumn("label", F.lit(-1))
        if labels is None
        else binned.join(_deduplicate_labels(labels), "doc_id", "left")
    )
    count_aggs = (
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
    )
    histogram = np.array(
        sorted(
            binned.where("bin IS NOT NULL").groupBy("bin").agg(*count_aggs).collect()
        )
    )
    if len(histogram) < 2:
        return QualityModel(
            ranker, 0.0, float(histogram[0, 0] * bin_width) if len(histogram) else 0.0
        )

    # Threshold `n` rejects the first `n` bins and lies midway between the last rejected bin and the next one.
    bins = histogram[:, 0]
    thresholds = (
        np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1])
        * bin_width
    )
    rejected, good_rejected, bad_rejected = np.pad(
        histogram[:, 1:].cumsum(axis=0), ((1, 0), (0, 0))
    ).T
    quantiles = rejected / rejected[-1]
    if quantile is None:
        # Break ties by the widest gap between documents, which gives the most robust threshold.
        errors = good_rejected - bad_rejected
        gaps = np.pad(np.diff(bins), 1)
        quantile = quantiles[np.lexsort((-gaps, errors))[0]]
    threshold_index = np.searchsorted(quantiles, quantile, side="right") - 1
    return QualityModel(
        ranker, float(quantiles[threshold_index]), float(thresholds[threshold_index])
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of `FEATURES`."""
    utf8 = encode_utf8_lines(texts)
    words = TokenizedTexts.of(texts)
    hashes = words.hashes
    word_lengths = words.ends - words.starts
    trigrams = shingles(hashes, 3)
    is_letter = match_bytes(utf8.values, r"[A-Za-z\x80-\xFF]")
    word_totals = (
        hashes.totals(word_lengths),
        hashes.totals(word_lengths <= 3),
        hashes.totals(word_lengths >= 15),
        hashes.totals(
            ~(is_letter[words.starts] | is_letter[(words.starts + words.ends) // 2])
        ),
        hashes.totals(
            (hashes.values == np.roll(hashes.values, 1)) & (hashes.places > 0)
        ),
        hashes.as_sets().lengths,
    )
    columns = (
        *(
            utf8.totals(match_bytes(utf8.values, pattern)) / utf8.lengths
            for pattern in _BYTE_CLASS_PATTERNS.values()
        ),
        np.log1p(hashes.lengths),
        *(total / np.maximum(hashes.lengths, 1) for total in word_totals),
        trigrams.as_sets().lengths / np.maximum(trigrams.lengths, 1),
    )
    return np.stack(columns, axis=1)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, FEATURES.index("log_words")] > 0


def _compute_ramp_features(
    features: np.ndarray, knots: tuple[np.ndarray, ...]
) -> np.ndarray:
    ramps = [
        (column[:, None] - column_knots[:-1]) / np.diff(column_knots)
        for column, column_knots in zip(features.T, knots, strict=True)
    ]
    return np.clip(np.concatenate(ramps, axis=1), 0, 1)
