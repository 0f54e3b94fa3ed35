from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.automaton import SuffixAutomaton
from daybook.llm.decontamination import decontaminate
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    random_words,
    random_sentence,
)
from tests.support.results import get_query_plan, collect_sorted_rows


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).toDF("item_id", "text")


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_automaton_finds_longest_match_at_each_position(sequences, query):
    automaton = SuffixAutomaton(sequences)
    assert len(automaton.length) <= 1 + 2 * sum(map(len, sequences))
    assert [match_length for _, match_length in automaton.longest_matches(query)] == [
        max(
            length
            for length in range(end + 1)
            if any(
                query[end - length : end] in sequence for sequence in ["", *sequences]
            )
        )
        for end in range(1, len(query) + 1)
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_hits_match_brute_force_window_search(spark, shard_bytes):
    rng = Random(1)
    items = [rng.choices("abc", k=rng.randint(3, 14)) for _ in range(25)]
    word_lists = [rng.choices("aabbccd", k=rng.randint(0, 50)) for _ in range(150)]
    expected = []
    for doc_id, words in enumerate(word_lists):
        hits = {
            (str(item_id), doc_start + offset)
            for item_id, item in enumerate(items)
            for width in [min(6, len(item))]
            for item_start in range(len(item) - width + 1)
            for doc_start in range(len(words))
            if words[doc_start : doc_start + width]
            == item[item_start : item_start + width]
            for offset in range(width)
        }
        hit_positions = {pos for _, pos in hits}
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in hit_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted({item_id for item_id, _ in hits}),
                cleaned_text,
            )
        )
    items = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_df = decontaminate(
        documents(spark, map(" ".join, word_lists)),
        items,
        window=6,
        shard_bytes=shard_bytes,
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids", "text")
        == expected
    )
    assert "hashpartitioning" not in get_query_plan(result_df)


def test_match_length_and_coverage_thresholds(spark):
    item_words = random_words("item", 30)
    texts = [
        " ".join(item_words[:12]),
        " ".join(item_words[5:18] + random_words(1, 247)),
        " ".join(item_words[5:18] + random_words(1, 248)),
        "é (" + ",\n".join(item_words).encode().upper().decode() + ") é",
    ]
    result_df = decontaminate(
        documents(spark, texts), make_benchmark_df(spark, [(7, " ".join(item_words))])
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_hit", "longest_match", "contaminated", "text"
    ) == [
        (0, 0, 0, False, texts[0]),
        (1, 13, 13, True, random_sentence(1, 247)),
        (2, 13, 13, False, random_sentence(1, 248)),
        (3, 30, 30, True, "é () é"),
    ]


def test_handles_edge_case_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "one"),
        (10, "One."),
        (9, "one"),
        (9, "one"),
        (9, "ONE"),
    ]
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    result_df = decontaminate(docs_df, make_benchmark_df(spark, items))
    expected = [
        (doc_id, *(("", ["", "10", "9"]) if text == "one" else (text, [])))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "item_ids") == expected
    assert collect_sorted_rows(
        decontaminate(docs_df, make_benchmark_df(spark, [])), "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))
