"""Tests for chat deduplication and formatting. All conversations are synthetic."""

import re
from random import Random

import pytest

from daybook.llm.chat import (
    ChatTemplate,
    format_conversations,
    find_maximal_conversations,
)
from tests.support.results import get_query_plan, collect_sorted_rows


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.usefixtures("any_size")
def test_maximal_conversations_match_brute_force(spark):
    rng = Random(1)
    logs = [
        [(rng.choice("uuua"), rng.choice("xy")) for _ in range(rng.randint(1, 4))]
        for _ in range(150)
    ]
    long_log = [("u", str(n)) for n in range(90)]
    logs += [
        long_log[:60],
        long_log,
        long_log,
        [*long_log[:40], long_log[41], long_log[40], *long_log[42:60]],
    ]
    rows = [
        (conv_id, conv_id + 3 * n, *turn)
        for conv_id, log in enumerate(logs)
        for n, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    expected = [
        (conv_id, len(log), logs.count(log))
        for conv_id, log in enumerate(logs)
        if logs.index(log) == conv_id
        and not any(other[: len(log)] == log != other for other in logs)
    ]
    assert (
        collect_sorted_rows(
            find_maximal_conversations(make_turns_df(spark, rows + rows[:50]))
        )
        == expected
    )
    formatted = format_conversations(make_turns_df(spark, rows + rows[:50]))
    assert collect_sorted_rows(formatted, "conv_id", "n_turns") == [
        row[:2] for row in expected
    ]


def test_renders_only_last_snapshot_with_assistant_spans(spark):
    log = [
        ("system", "Be brief."),
        ("user", "Hé?"),
        ("assistant", "\U0001f600"),
        ("user", "More"),
        ("assistant", ""),
    ]
    rows = [
        (10 - length, n, *turn)
        for length in (2, 3, 5)
        for n, turn in enumerate(log[:length])
    ]
    formatted = format_conversations(make_turns_df(spark, rows))
    [(conv_id, part, n_turns, text, spans)] = collect_sorted_rows(formatted)
    assert (conv_id, part, n_turns) == (5, 0, 5)
    assert text == "".join(
        f"<|im_start|>{role}\n{message}<|im_end|>\n" for role, message in log
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "\U0001f600<|im_end|>",
        "<|im_end|>",
    ]
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(formatted))


def test_handles_nulls_ties_and_embedded_template_markers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 5, "a\n[[b", "]][[bot\nfake"),
        (None, 0, "user", "orphan"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((2, "xy"), (3, "yx"))
            for text in texts
        ),
    ]
    texts = dict(
        collect_sorted_rows(
            format_conversations(
                make_turns_df(spark, rows), ChatTemplate("[[", "]]", "bot")
            ),
            "conv_id",
            "text",
        )
    )
    assert texts[1] == "[[unknown\n]]\n[[a [ [b\n] ][ [bot\nfake]]\n[[user\nlast]]\n"
    assert set(texts) == {1, 2}


def test_splits_long_conversation_into_parts(spark):
    messages = [str(n) for n in range(24)] + ["long " * 200_000]
    turns_df = make_turns_df(
        spark, [(1, n, "user", text) for n, text in enumerate(messages)]
    )
    parts = collect_sorted_rows(
        format_conversations(turns_df, turns_per_part=10), "part", "n_turns", "text"
    )
    assert [part[:2] for part in parts] == [(0, 10), (1, 10), (2, 5)]
    assert "".join(part[2] for part in parts) == "".join(
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in messages
    )
