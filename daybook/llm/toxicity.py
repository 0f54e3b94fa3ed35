"""Score toxicity with a weighted lexicon, matched in one pass over each normalized text by an Aho-Corasick automaton.

See `daybook.llm` for the handling of null ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray
from daybook.llm.folding import folded_words
from daybook.llm.frames import annotate, join_to_documents, flat_map, stored_steps
from daybook.llm.training import (
    fit_sparse_logistic,
    sample_per_class,
    fit_platt_scaling,
)

# Seed lexicon of English insults, with weights on the log-odds scale. A trailing * matches any suffix.
SEED_TERMS = {
    "asshole*": 6,
    "bastard*": 5,
    "clown": 3,
    "cretin*": 5,
    "disgusting": 3,
    "dumb": 3,
    "go to hell": 5,
    "idiot*": 5,
    "imbecile*": 5,
    "kill yourself": 8,
    "loser*": 4,
    "moron*": 5,
    "pathetic": 3,
    "scum*": 5,
    "shut up": 3,
    "stupid*": 4,
    "trash": 3,
    "worthless": 4,
}
# Allowlist of benign phrases that contain seed terms.
EXCEPTION_TERMS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal*",
    "idiot proof",
    "not an idiot",
    "not stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "winners and losers",
)

# Smoothing term added to every word count, so that one match in a very short text does not inflate the density.
_PRIOR_WORDS = 20
_STEM_LENGTHS = range(4, 9)
# A candidate term must at least double the odds of toxicity.
_MIN_ODDS_RATIO = 2
# Reference text length, in words, at which weights equal log odds.
_TYPICAL_WORDS = 300
_WEIGHT_PENALTY = 2


@dataclass(frozen=True)
class Lexicon:
    """Weighted patterns and exceptions. A pattern is space-padded normalized words; prefixes omit the trailing space."""

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls,
        terms: Mapping[str, float] = SEED_TERMS,
        exceptions: Iterable[str] = EXCEPTION_TERMS,
    ) -> Lexicon:
        weights = {_pattern(term): float(weight) for term, weight in terms.items()}
        return cls(weights, frozenset(map(_pattern, exceptions)))

    def raised_by(self, increments: Mapping[str, float]) -> Lexicon:
        """Return a copy with each increment added to its pattern, new or existing, and to all patterns with that prefix."""

        def compute_weight(pattern: str) -> float:
            prefixes = [pattern[:length] for length in range(1, len(pattern) + 1)]
            base_weight = max(
                (self.weights[prefix] for prefix in prefixes if prefix in self.weights),
                default=0.0,
            )
            return base_weight + math.fsum(
                increments.get(prefix, 0) for prefix in prefixes
            )

        return replace(
            self,
            weights={
                pattern: compute_weight(pattern)
                for pattern in (*self.weights, *increments)
            },
        )

    def matches(self, words: list[str]) -> list[str]:
        """Return the highest-weighted pattern starting at each word, in text order, skipping those inside an exception."""
        if not self.weights:
            return []
        pattern_by_start, excluded_offsets = {}, set()
        for end_index, pattern in self._automaton.iter(f" {' '.join(words)} "):
            start = end_index + 1 - len(pattern)
            if pattern in self.exceptions:
                excluded_offsets.update(range(start, end_index))
            elif (
                start not in pattern_by_start
                or self.weights[pattern] >= self.weights[pattern_by_start[start]]
            ):
                pattern_by_start[start] = pattern
        return [
            pattern_by_start[start]
            for start in sorted(pattern_by_start.keys() - excluded_offsets)
        ]

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with `n_matches`, the distinct normalized `terms`, and `density` (match weight per 100 words)."""

        def compute_metrics(batch: pa.RecordBatch) -> list[list]:
            counts, terms, densities = [], [], []
            for words in map(folded_words, batch["text"].to_pylist()):
                matches = self.matches(words)
                counts.append(len(matches))
                terms.append(
                    sorted(
                        {
                            term.strip() if term.endswith(" ") else f"{term[1:]}*"
                            for term in matches
                        }
                    )
                )
                densities.append(
                    100
                    * math.fsum(map(self.weights.get, matches))
                    / (len(words) + _PRIOR_WORDS)
                )
            return [counts, terms, densities]

        return annotate(
            docs, compute_metrics, "n_matches long, terms array<string>, density double"
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern in (*self.weights, *self.exceptions):
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the linear calibration that maps log(1 + density) to the log odds that a text is toxic."""

    lexicon: Lexicon
    slope: float = 6.0
    intercept: float = -6.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with the lexicon metrics, `score` and `predicted` columns. `predicted` is 1 when score >= 0.5.

        Null or empty texts get the same score as any other text with no matches.
        """
        score = 1 / (1 + F.exp(-self.slope * F.log1p("density") - self.intercept))
        return self.lexicon.measure(docs).withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon | None = None,
    per_class: int = 10_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend `seed_lexicon` with the words and stems that predict toxicity, and calibrate the scores.

    The weights are fitted jointly. A term that merely co-occurs with insults gets no weight, and one that also appears
    in benign texts gets a weight low enough that several matches are needed to flag a document.

    `labels` has (doc_id, label) rows, where 1 is toxic. At most `per_class` documents per label are read, and at most
    `max_terms` terms are learned. Null labels and labels of missing or empty documents are ignored, and duplicate
    texts count once. Unless both classes are present, the model is the seed lexicon with the default calibration.
    """
    seed_lexicon = seed_lexicon or Lexicon.of()
    with stored_steps(docs.sparkSession) as materialize:
        labeled_docs = join_to_documents(
            docs.select("doc_id", "text"),
            materialize(sample_per_class(labels, per_class)),
            "inner",
        )
        sample = materialize(
            labeled_docs.select(F.col("text").cast("string"), "label")
            .where("text != ''")
            .distinct()
        )
        sample_counts = dict(sample.groupBy("label").count().collect())
        if len(sample_counts) < 2:
            return ToxicityModel(seed_lexicon)
        candidates = _select_discriminative_patterns(
            sample, toxic=sample_counts[1], clean=sample_counts[0], max_terms=max_terms
        )
        lexicon = seed_lexicon.raised_by(
            _fit_term_weights(sample, seed_lexicon, candidates)
        )
        calibration_data = np.array(
            sorted(
                lexicon.measure(sample).select(F.log1p("density"), "label").collect()
            )
        )
    slope, intercept = fit_platt_scaling(*calibration_data.T)
    # Correct the intercept, since the sample's class balance may differ from the full table's.
    total_counts = dict(
        labels.groupBy(F.col("label").cast("int"))
        .count()
        .where("label IN (0, 1)")
        .collect()
    )
    sampling_rates = {
        label: min(total, per_class) / total for label, total in total_counts.items()
    }
    return ToxicityModel(
        lexicon, slope, intercept + math.log(sampling_rates[0] / sampling_rates[1])
    )


def _pattern(term: str) -> str:
    if not (words := folded_words(term)):
        raise ValueError(f"The term {term!r} has no words.")
    return " " + " ".join(words) + ("" if term.endswith("*") else " ")


def _generate_word_patterns(words: Collection[str]) -> list[str]:
    """Return the candidate patterns for these words: each whole word and its stems."""
    stems = (
        f" {word[:length]}"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    )
    return [*stems, *(f" {word} " for word in words)]


def _select_discriminative_patterns(
    sample: DataFrame, toxic: int, clean: int, max_terms: int
) -> list[str]:
    """Return the words and stems that are significantly more frequent in toxic documents, most significant first.

    Ties go to the longer pattern, so that a stem is no more general than the labels support.
    """

    def count_document_frequencies(batch: pa.RecordBatch) -> list[list]:
        counts_by_label = Counter(), Counter()
        for text, label in zip(
            batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
        ):
            counts_by_label[label].update(
                set(_generate_word_patterns(set(folded_words(text))))
            )
        patterns = list(counts_by_label[0].keys() | counts_by_label[1].keys())
        return [
            patterns,
            *(
                [counts.get(pattern, 0) for pattern in patterns]
                for counts in counts_by_label
            ),
        ]

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, positives + negatives)), F.lit(0.0))
            for n in (positives, negatives)
        )

    in_toxic = F.sum("in_toxic")
    in_clean = F.sum("in_clean")
    # Smooth with a pseudocount of one document, split by the sample's class proportions, to keep the odds finite.
    prior = toxic / (toxic + clean)
    log_odds_ratio = F.log((in_toxic + prior) / (in_clean + 1 - prior)) - math.log(
        toxic / clean
    )
    log_likelihood_ratio = (
        log_likelihood(in_toxic, in_clean)
        + log_likelihood(toxic - in_toxic, clean - in_clean)
        - log_likelihood(F.lit(toxic), F.lit(clean))
    )
    top_patterns = (
        flat_map(
            sample,
            count_document_frequencies,
            "pattern string, in_clean long, in_toxic long",
        )
        .groupBy("pattern")
        .agg(log_odds_ratio.alias("weight"), log_likelihood_ratio.alias("evidence"))
        .where(
            (F.col("weight") >= math.log(_MIN_ODDS_RATIO))
            & (F.col("evidence") >= math.log(toxic + clean) / 2)
        )
        .orderBy(F.desc("evidence"), F.desc(F.length("pattern")), "pattern")
        .limit(max_terms)
    )
    return [row.pattern for row in top_patterns.collect()]


def _fit_term_weights(
    sample: DataFrame, seed_lexicon: Lexicon, candidates: list[str]
) -> dict[str, float]:
    """Fit each candidate's weight increment over the seed lexicon. Only counts, not texts, are collected to the driver."""
    pattern_ids = {pattern: index for index, pattern in enumerate(candidates)}

    def count_candidates(batch: pa.RecordBatch) -> list[list]:
        tokenized_texts = list(map(folded_words, batch["text"].to_pylist()))
        counters = [
            Counter(
                pattern_ids[pattern]
                for pattern in _generate_word_patterns(words)
                if pattern in pattern_ids
            )
            for words in tokenized_texts
        ]
        return [
            list(map(len, tokenized_texts)),
            list(map(list, counters)),
            [list(counter.values()) for counter in counters],
        ]

    term_counts = annotate(
        seed_lexicon.measure(sample),
        count_candidates,
        "n_words long, found array<int>, counts array<int>",
    )
    table = term_counts.select(
        "label",
        "density",
        "n_words",
        "found",
        "counts",
        F.xxhash64("text", "label").alias("draw"),
    )
    table = table.toArrow().sort_by("draw")

    matched_ids = RaggedArray.from_arrow(table["found"])
    counts = RaggedArray.from_arrow(table["counts"])
    term_frequencies = (
        counts.values
        * (_TYPICAL_WORDS / (table["n_words"].to_numpy() + _PRIOR_WORDS))[
            matched_ids.owners
        ]
    )
    candidate_order = np.argsort(matched_ids.values, kind="stable")
    doc_frequencies = np.bincount(matched_ids.values, minlength=len(pattern_ids))
    rows, values = (
        RaggedArray.of_lengths(column[candidate_order], doc_frequencies)
        for column in (matched_ids.owners, term_frequencies)
    )
    offsets = table["density"].to_numpy() * _TYPICAL_WORDS / 100
    weights = fit_sparse_logistic(
        rows, values, offsets, table["label"].to_numpy(), _WEIGHT_PENALTY
    )
    return {
        pattern: weight
        for pattern, weight in zip(candidates, weights.tolist(), strict=True)
        if weight > 0
    }
