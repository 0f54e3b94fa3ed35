"""Synthetic text generators and pure-Python reference implementations of the operators."""

import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É \U0001f600 \0 x",
    "\n\n\n",
    "a " * 300,
    "z" * 100_000,
]


def random_words(seed: Hashable, count: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("aeioubdkmnrsté", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_sentence(seed: Hashable, count: int) -> str:
    return " ".join(random_words(seed, count))


def apply_random_edits(words: list[str], rng: Random, num_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = random_words(rng.random(), rng.choice((0, 1, 1, 2)))
    return edited


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], _DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table)


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = tokenize(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_components(
    sets: Mapping[Hashable, set], threshold_pct: int = 75
) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for (left_key, left), (right_key, right) in combinations(sets.items(), 2):
        if (
            left
            and labels[left_key] != labels[right_key]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            min_label, max_label = sorted((labels[left_key], labels[right_key]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels
