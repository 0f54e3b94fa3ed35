import pytest
from pyspark.sql import functions as F

from daybook.llm.fingerprints import BottomKSketcher, sketch_to_hex
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, shingles_of
from tests.support.results import get_query_plan, collect_sorted_rows


def estimate_similarities(spark, sketcher, pairs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n int, ours string, theirs string",
    )
    left_sketch = F.col("one")
    right_sketch = F.col("other")
    estimates_df = sketcher.sketch(pairs_df, one="ours", other="theirs").select(
        "n",
        sketcher.resemblance(left_sketch, right_sketch).alias("resemblance"),
        sketcher.containment(left_sketch, right_sketch).alias("containment"),
        sketcher.distinct_shingles(left_sketch).alias("size"),
    )
    return [row[1:] for row in collect_sorted_rows(estimates_df)]


def exact_similarity(left_text, right_text):
    left = shingles_of(left_text)
    right = shingles_of(right_text)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    words = random_words(1, 120)
    pairs = [
        (" ".join(words[:60]), " ".join(words[start:])) for start in range(0, 100, 9)
    ]
    assert estimate_similarities(spark, BottomKSketcher(), pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]
    assert estimate_similarities(
        spark, BottomKSketcher(), [(None, " "), ("", "a"), ("a", None)]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_estimates_are_within_four_standard_errors_for_long_texts(spark):
    words, k = random_words(1, 30_000), 1024
    pairs = [
        (" ".join(words[:10_000] * 2), " ".join(words[start : start + 20_000]))
        for start in range(0, 12_000, 2500)
    ]
    for (resemblance, containment, size), pair in zip(
        estimate_similarities(spark, BottomKSketcher(k), pairs), pairs, strict=True
    ):
        true_resemblance, true_containment, true_size = exact_similarity(*pair)
        assert resemblance == pytest.approx(true_resemblance, abs=2 / k**0.5)
        assert containment == pytest.approx(true_containment, abs=2 / (k / 2) ** 0.5)
        assert size == pytest.approx(true_size, rel=4 / k**0.5)


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    words = random_words(1, 3000)
    sketcher = BottomKSketcher()
    rows = [
        ("whole", " ".join(words)),
        *(
            (None, " ".join(words[start : start + 104]))
            for start in range(0, 3000, 100)
        ),
    ]
    sketched_df = sketcher.sketch(
        spark.createDataFrame([*rows, ("blank", "")], "hash string, text string")
    )
    merged_df = sketcher.merge_groups(sketched_df, ["hash"])
    sketch_by_group = dict(collect_sorted_rows(merged_df))
    assert (
        sketch_by_group[None] == sketch_by_group["whole"]
        and len(sketch_by_group[None]) == sketcher.k
        and sketch_by_group["blank"] == []
    )
    assert "Partial" in get_query_plan(merged_df)

    split_df = spark.createDataFrame(
        [(" ".join(words[:54]), " ".join(words[50:]))], "head string, tail string"
    )
    merged_pair_df = sketcher.sketch(split_df, one="head", other="tail").select(
        sketcher.merge(F.col("one"), F.col("other"))
    )
    assert merged_pair_df.first()[0] == sketch_by_group["whole"]


def test_equal_texts_have_equal_fingerprints(spark):
    texts = [*EDGE_CASE_TEXTS, "Some  words\nhere", *EDGE_CASE_TEXTS, "some words HERE"]
    sketched_df = BottomKSketcher().sketch(documents(spark, texts))
    fingerprints = [
        value
        for _, value in collect_sorted_rows(
            sketched_df.select("doc_id", sketch_to_hex(F.col("sketch")).alias("hex"))
        )
    ]
    assert fingerprints[: len(texts) // 2] == fingerprints[len(texts) // 2 :]
    assert list(map(len, fingerprints)) == [
        16 * len(shingles_of(text)) for text in texts
    ]
