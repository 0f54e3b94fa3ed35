from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.arrays import rolling_hashes
from daybook.llm.paragraphs import MinHashBanding, remove_repeated_paragraphs
from daybook.llm.passages import AnchorSelector
from daybook.llm.words import TokenizedTexts, compute_shingle_sets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    brute_force_components,
    random_words,
    random_sentence,
    shingles_of,
    apply_random_edits,
)
from tests.support.results import collect_sorted_rows


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = MinHashBanding.tuned(0.75, recall=0.995, max_hashes=48)
    assert banding.bands * banding.rows <= 48
    assert banding.collision_chance(0.75) >= 0.995 > 0.1 > banding.collision_chance(0.2)
    word_lists = [random_words(seed, 44) for seed in range(3000)]
    full_keys, prefix_keys = (
        banding.keys(
            compute_shingle_sets(
                pa.array(" ".join(words[:length]) for words in word_lists)
            )
        )
        for length in (44, 34)
    )
    assert (full_keys == prefix_keys).any(axis=1).mean() >= 0.99
    with pytest.raises(ValueError):
        MinHashBanding.tuned(0.1, recall=0.999, max_hashes=8)


@pytest.mark.usefixtures("any_size")
def test_removed_paragraphs_match_brute_force(spark):
    rng = Random(1)
    lines_per_doc = [
        [
            " ".join(
                apply_random_edits(
                    random_words(rng.randrange(4), 90), rng, rng.randint(0, 4)
                )
            )
            for _ in range(3)
        ]
        + ["short"]
        for _ in range(40)
    ]
    shingle_sets = {
        (doc_id, i): shingles_of(line)
        for doc_id, doc_lines in enumerate(lines_per_doc)
        for i, line in enumerate(doc_lines[:3])
    }
    removed_keys = {
        key
        for key, first_key in brute_force_components(shingle_sets).items()
        if first_key[0] < key[0]
    }
    assert 20 < len(removed_keys) < len(shingle_sets) - 20

    # No passage reaches 1000 words, so only paragraph-level deduplication applies.
    deduplicated_df = remove_repeated_paragraphs(
        documents(spark, map("\n".join, lines_per_doc)),
        passage_words=1000,
        recall=0.99999,
    )
    expected_lines = [
        [line for i, line in enumerate(doc_lines) if (doc_id, i) not in removed_keys]
        for doc_id, doc_lines in enumerate(lines_per_doc)
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(map("\n".join, expected_lines))
    )


@pytest.mark.usefixtures("any_size")
def test_removes_exact_span_of_duplicate_passage_at_any_offset(spark):
    texts, expected = [], []
    for doc_id in range(60):
        passage = random_words(("passage", doc_id % 12), 50 + doc_id % 12 * 9)
        prefix, suffix = (
            f"{doc_id}:{random_sentence((side, doc_id), 3 * doc_id + 60)}:{doc_id}"
            for side in "ab"
        )
        passage_text = (
            " ".join(passage[:20]) + "\n "[doc_id % 5 > 0] + " ".join(passage[20:])
        )
        texts.append(f"{prefix} {passage_text} {suffix}")
        spans = [{"start": len(prefix) + 1, "end": len(prefix) + 1 + len(passage_text)}]
        expected.append(
            (doc_id, texts[-1], 0, [])
            if doc_id < 12
            else (doc_id, f"{prefix} {suffix}", len(passage), spans)
        )
    assert (
        collect_sorted_rows(remove_repeated_paragraphs(documents(spark, texts)))
        == expected
    )


@pytest.mark.usefixtures("any_size")
def test_removes_full_passage_when_earliest_copy_is_partial(spark):
    texts, expected = [], []
    for i in range(30):
        passage = random_words(("passage", i), 50 + i % 3 * 12)
        for copy_index, words in enumerate(
            (passage[i % 9 : -1 - i % 7], passage, passage)
        ):
            prefix, suffix = (
                f"{copy_index}:{random_sentence((side, i, copy_index), 60)}:{copy_index}"
                for side in "ab"
            )
            texts.append(" ".join([prefix, *words, suffix]))
        expected.append((3 * i + 2, f"{prefix} {suffix}", len(passage)))
    deduplicated_df = remove_repeated_paragraphs(documents(spark, texts))
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_removed_words")[2::3]
        == expected
    )


def test_keeps_short_and_within_document_duplicates(spark):
    short_text = random_sentence("short", 31)
    long_text = random_sentence("long", 200)
    texts = [
        f"{long_text}\n{long_text}",
        *(
            f"{i}a {short_text} {i}b {random_sentence(i, 60)} {i}c\n{short_text}"
            for i in range(3)
        ),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_sorted_rows(remove_repeated_paragraphs(documents(spark, texts))) == [
        (doc_id, text, 0, []) for doc_id, text in enumerate(texts)
    ]


def test_handles_duplicate_rows_null_ids_and_non_unique_ids(spark):
    text = random_sentence(1, 30_000)
    other_text = random_sentence(2, 40)
    docs_df = make_documents_df(
        spark,
        [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)],
    )
    deduplicated_df = remove_repeated_paragraphs(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
        (2, other_text),
    ]


def test_anchors_are_minimum_hash_ngram_of_each_window():
    texts = [random_sentence(length, length) for length in range(40)]
    tokenized = TokenizedTexts.of(pa.array(texts))
    selector = AnchorSelector(4, 9)
    ngram_hashes = rolling_hashes(tokenized.hashes.values, 4)
    bounds = tokenized.hashes.bounds
    window_starts = (
        start for row in range(40) for start in range(bounds[row], bounds[row + 1] - 8)
    )
    expected = {
        start + np.argmin(ngram_hashes[start : start + 6]) for start in window_starts
    }
    assert set(selector.anchors(tokenized).positions) == expected
