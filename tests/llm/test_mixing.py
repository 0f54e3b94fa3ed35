import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from daybook.llm.mixing import compute_document_sizes, plan_mix, assign_cyclic_weights
from tests.llm.texts import random_sentence, tokenize
from tests.support.results import get_query_plan, collect_sorted_rows


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def weights(spark, weight_by_source):
    return spark.createDataFrame(weight_by_source.items(), "source string, weight int")


@pytest.fixture
def rows():
    rng = Random(1)
    return [
        (
            doc_id,
            rng.choice(["a", "a", "a", "b", "c", None]),
            random_sentence(doc_id, rng.randint(0, 90)),
        )
        for doc_id in range(200)
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "￮", "\U0001f600", None]
    sizes_df = compute_document_sizes(
        make_corpus_df(spark, [(1, source, "x") for source in reversed(sources)])
    )
    assert dict(
        collect_sorted_rows(assign_cyclic_weights(sizes_df, [5, 2, 1, 7]))
    ) == dict(zip(sources, [5, 2, 1, 7, 5, 2], strict=True))


def test_redistributes_excess_from_capped_sources(spark):
    word_counts = {
        "tiny": 10,
        "small": 140,
        "large": 800,
        "larger": 40,
        "empty": 0,
        "unweighted": 10,
    }
    sizes_df = compute_document_sizes(
        make_corpus_df(
            spark, [(1, source, "w " * count) for source, count in word_counts.items()]
        )
    )
    weights_df = weights(
        spark, {"tiny": 5, "small": 5, "large": 4, "larger": 1, "empty": 9, "absent": 9}
    )
    expected_targets = {
        "tiny": 30,
        "small": 420,
        "large": 440,
        "larger": 110,
        "empty": 0,
        "unweighted": 0,
    }
    usage_df = plan_mix(sizes_df, weights_df).usage()
    assert (
        dict(collect_sorted_rows(usage_df, "source", "target"))
        == dict(collect_sorted_rows(usage_df, "source", "taken"))
        == expected_targets
    )

    capped_usage = dict(
        collect_sorted_rows(
            plan_mix(sizes_df, weights_df, share=10).usage(), "source", "taken"
        )
    )
    assert capped_usage == {
        source: 3 * count * (source != "unweighted")
        for source, count in word_counts.items()
    }


@pytest.mark.usefixtures("any_size")
def test_blocks_are_full_and_every_prefix_matches_target_proportions(spark, rows):
    docs_df = make_corpus_df(spark, rows)
    weight_by_source = {"a": 1, "b": 3, "c": 2, None: 2}
    mix = plan_mix(
        compute_document_sizes(docs_df),
        weights(spark, weight_by_source),
        block_words=16,
    )
    mixed_df = mix.texts(docs_df)
    assert not re.search(
        "EvalPython|InArrow|InPandas|NestedLoop|Cartesian", get_query_plan(mixed_df)
    )

    words_per_slot = Counter()
    source_by_slot = {}
    reassembled_texts = defaultdict(str)
    for (
        slot,
        position,
        source,
        doc_id,
        epoch,
        first_word,
        n_words,
        text,
    ) in collect_sorted_rows(
        mixed_df,
        "slot",
        "position",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
        "text",
    ):
        assert (position, source_by_slot.setdefault(slot, source)) == (
            words_per_slot[slot],
            source,
        )
        assert (first_word, n_words) == (
            len(tokenize(reassembled_texts[doc_id, epoch])),
            len(tokenize(text)),
        )
        words_per_slot[slot] += n_words
        reassembled_texts[doc_id, epoch] += text
    assert max(words_per_slot.values()) == 16 and sum(
        word_count < 16 for word_count in words_per_slot.values()
    ) <= len(weight_by_source)
    assert all(
        rows[doc_id][2].startswith(text)
        for (doc_id, _), text in reassembled_texts.items()
    )
    assert sum(
        rows[doc_id][2] != text for (doc_id, _), text in reassembled_texts.items()
    ) <= len(weight_by_source)

    blocks_per_source = Counter()
    for n_blocks, source in enumerate(source_by_slot.values(), start=1):
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - n_blocks * weight / 8)
            <= 1 + math.log2(n_blocks) / 2
            for name, weight in weight_by_source.items()
        )
    for source, target in collect_sorted_rows(mix.targets, "source", "target"):
        assert sum(
            words_per_slot[slot]
            for slot, slot_source in source_by_slot.items()
            if slot_source == source
        ) == pytest.approx(target, abs=0.5)


def test_mix_is_deterministic_across_partitionings_and_varies_by_seed(spark, rows):
    def collect_pieces(docs_df, seed):
        sizes_df = compute_document_sizes(docs_df)
        return collect_sorted_rows(
            plan_mix(
                sizes_df,
                assign_cyclic_weights(sizes_df, [2, 1]),
                block_words=64,
                seed=seed,
            ).pieces
        )

    baseline = collect_pieces(make_corpus_df(spark, rows), 0)
    assert (
        baseline
        == collect_pieces(make_corpus_df(spark, rows[::-1] + rows).repartition(5), 0)
        != collect_pieces(make_corpus_df(spark, rows), 1)
    )


def test_splits_long_text_with_null_id_into_blocks(spark):
    text = " \n" + random_sentence(1, 50_000) + "\t"
    docs_df = make_corpus_df(
        spark, [(None, None, text), (None, None, text), (1, None, None)]
    )
    pieces = collect_sorted_rows(
        plan_mix(compute_document_sizes(docs_df), weights(spark, {None: 1})).texts(
            docs_df
        ),
        "slot",
        "text",
    )
    assert len(pieces) == 25 and "".join(piece for _, piece in pieces) == text
