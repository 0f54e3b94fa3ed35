from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm import line_chunks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    random_sentence,
)
from tests.support.results import collect_sorted_rows


def lines(seed, count):
    return [random_sentence((seed, i), 4) for i in range(count)]


def chunks_by_document(docs_df, **options):
    spans_by_doc = defaultdict(list)
    for doc_id, start, end in collect_sorted_rows(
        line_chunks.line_chunks(docs_df, **options), "doc_id", "start", "end"
    ):
        spans_by_doc[doc_id].append((start, end))
    return spans_by_doc


def expected_line_deduplication(lines_per_doc):
    """Compute the expected (doc_id, text, n_removed_lines) rows by brute force.

    A run of two or more lines is removed if an identical run ended before it starts.
    """
    first_end_by_run, expected = {}, []
    for doc_id, doc_lines in enumerate(lines_per_doc):
        removed_indices = set()
        for start, last in combinations(range(len(doc_lines)), 2):
            if first_end_by_run.setdefault(
                tuple(doc_lines[start : last + 1]), (doc_id, last)
            ) < (doc_id, start):
                removed_indices.update(range(start, last + 1))
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(doc_lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return expected


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (3, 3)])
def test_chunks_cover_text_and_are_stable_when_lines_are_prepended(
    spark, window, radius
):
    block = lines("block", 600)
    docs_df = documents(
        spark, ("\n".join(lines(shift, shift) + block) for shift in range(6))
    )
    chunks = chunks_by_document(docs_df, window=window, radius=radius)
    assert len(block) / len(chunks[0]) == pytest.approx(2 * radius + 1, rel=0.15)
    for shift, spans in chunks.items():
        assert spans == list(pairwise([0, *(end for _, end in spans)])) and spans[-1][
            1
        ] == shift + len(block)
        assert min(end - start for start, end in spans) >= 2
        assert {(start + shift, end + shift) for start, end in chunks[0][1:]} <= set(
            spans
        )


@pytest.mark.usefixtures("any_size")
def test_keeps_only_first_occurrence_of_duplicate_chunks(spark):
    rng = Random(1)
    blocks = [lines(i, 3 * i) for i in range(8)]
    lines_per_doc = [
        [line for _ in range(3) for line in lines(rng.random(), 2) + rng.choice(blocks)]
        for _ in range(40)
    ]
    docs_df = documents(spark, map("\n".join, lines_per_doc))
    expected = expected_line_deduplication(lines_per_doc)
    assert sum(row[-1] for row in expected) > 500
    assert (
        collect_sorted_rows(
            line_chunks.remove_repeated_chunks(docs_df),
            "doc_id",
            "text",
            "n_removed_lines",
        )
        == expected
    )


def test_removes_short_duplicate_block_regardless_of_context(spark):
    blocks = [lines(("block", count), count) for count in range(2, 6)]
    lines_per_doc = [
        lines(("a", i), i % 3) + blocks[i % 4] + lines(("b", i), i % 5)
        for i in range(60)
    ]
    expected = expected_line_deduplication(lines_per_doc)
    assert sum(row[-1] for row in expected) == 14 * sum(map(len, blocks))
    deduplicated_df = line_chunks.remove_repeated_chunks(
        documents(spark, map("\n".join, lines_per_doc))
    )
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_removed_lines")
        == expected
    )


def test_removes_block_with_inner_blank_lines_as_one_span(spark):
    texts = [f"{i}a\none\n\n \ntwo\n\nthree\n{i}b" for i in range(9)]
    assert collect_sorted_rows(
        line_chunks.remove_repeated_chunks(documents(spark, texts))
    ) == [
        (0, texts[0], 0, []),
        *((i, f"{i}a\n{i}b", 6, [{"start": 1, "end": 7}]) for i in range(1, 9)),
    ]


def test_long_run_of_identical_lines_keeps_only_first_two(spark):
    runs = [
        ["a", *["same"] * 181, "b"],
        ["c", *["same"] * 50, "d"],
        ["e", *["same"] * 3],
        ["thrice"] * 3,
    ]
    assert collect_sorted_rows(
        line_chunks.remove_repeated_chunks(documents(spark, map("\n".join, runs)))
    ) == [
        (0, "a\nsame\nsame\nb", 179, [{"start": 3, "end": 182}]),
        (1, "c\nd", 50, [{"start": 1, "end": 51}]),
        (2, "e", 3, [{"start": 1, "end": 4}]),
        (3, "thrice\nthrice\nthrice", 0, []),
    ]


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    original_line_chunks = line_chunks.line_chunks
    monkeypatch.setattr(
        line_chunks,
        "line_chunks",
        lambda *args: original_line_chunks(*args).withColumn("key", F.lit(0)),
    )
    texts = ["a\né", "a\nÉ", "a\r\né", "a \né", "a\né"]
    assert collect_sorted_rows(
        line_chunks.remove_repeated_chunks(documents(spark, texts)), "doc_id", "text"
    ) == [
        *enumerate(texts[:-1]),
        (4, ""),
    ]


def test_keeps_single_duplicate_lines_and_blank_chunks(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{i}\ncommon\n{-i}" for i in range(1, 9)),
    ]
    assert collect_sorted_rows(
        line_chunks.remove_repeated_chunks(documents(spark, texts))
    ) == [(doc_id, text, 0, []) for doc_id, text in enumerate(texts)]


def test_handles_duplicate_rows_null_ids_and_non_unique_ids(spark):
    text = "\n".join(map(str, range(50_000)))
    other_text = "x\ny"
    docs_df = make_documents_df(
        spark,
        [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)],
    )
    deduplicated_df = line_chunks.remove_repeated_chunks(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
        (2, other_text),
    ]
