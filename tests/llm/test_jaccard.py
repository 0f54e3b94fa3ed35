from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from daybook.llm.count_tree import CountRTree, build_count_vectors
from daybook.llm.jaccard import (
    drop_near_duplicates,
    compute_jaccard_join,
    find_similar_pairs,
)
from daybook.llm.linking import Similarity
from daybook.llm.words import compute_shingle_sets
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
from tests.support.results import assert_same_rows, collect_sorted_rows


def generate_varied_texts(seed):
    """Generate shuffled texts that cover a range of similarity patterns.

    Includes clusters near the Jaccard threshold, a chain of overlapping texts, shared boilerplate,
    exact duplicates and texts from a tiny vocabulary.
    """
    rng = Random(seed)
    chain_words = random_words("chain", 300)
    word_lists = [
        *(
            apply_random_edits(random_words(size, size), rng, rng.randint(0, 5))
            for size in (30, 80, 200)
            for _ in range(45)
        ),
        *(chain_words[start : start + 100] for start in range(0, 200, 12)),
        *(
            random_words(i, rng.randint(0, 30)) + random_words("boilerplate", 40)
            for i in range(1000, 1040)
        ),
        *(rng.choices("ab", k=rng.randint(1, 60)) for _ in range(60)),
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\n"]
    rng.shuffle(texts)
    return texts


def expected_components(texts, threshold_percent=75, width=5):
    shingle_sets = {
        doc_id: shingles_of(text, width) for doc_id, text in enumerate(texts)
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in brute_force_components(
            shingle_sets, threshold_percent
        ).items()
    ]


@pytest.mark.usefixtures("any_size")
def test_components_match_brute_force_and_links_meet_threshold(spark):
    texts = generate_varied_texts(1)
    join_result = compute_jaccard_join(documents(spark, texts))
    assert_same_rows(join_result.components(), expected_components(texts))
    for source, target, jaccard in collect_sorted_rows(join_result.links):
        left = shingles_of(texts[source])
        right = shingles_of(texts[target])
        assert jaccard == len(left & right) / len(left | right) >= 0.75


@pytest.mark.usefixtures("any_size")
def test_similar_pairs_and_link_counts_match_brute_force(spark):
    texts = generate_varied_texts(4)
    shingle_sets = list(map(shingles_of, texts))
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 4 * len(left & right) >= 3 * len(left | right)
    ]
    representatives = set(map(shingle_sets.index, shingle_sets))
    expected_counts = Counter(doc_id for link in expected for doc_id in link[:2])
    pairs = find_similar_pairs(documents(spark, texts))
    assert collect_sorted_rows(pairs.links) == [
        link for link in expected if representatives.issuperset(link[:2])
    ]
    assert collect_sorted_rows(pairs.link_counts()) == [
        (doc_id, expected_counts[doc_id]) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(("percent", "width"), [(40, 2), (100, 3)])
def test_custom_threshold_and_shingle_width(spark, percent, width):
    texts = generate_varied_texts(2)
    join_result = compute_jaccard_join(documents(spark, texts), percent / 100, width)
    assert_same_rows(
        join_result.components(), expected_components(texts, percent, width)
    )


def test_links_pair_at_threshold_but_not_one_shingle_below(spark):
    texts, expected = [], []
    for quarter_size in (1, 7, 25, 5000):
        for is_linked in (True, False):
            words = random_words((quarter_size, is_linked), 4 * quarter_size + 4)
            expected += [len(texts), len(texts) + (not is_linked)]
            texts += [
                " ".join(words),
                " ".join(words[: 3 * quarter_size + 3 + is_linked]),
            ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            compute_jaccard_join(documents(spark, texts)).components()
        )
    ] == expected


def test_large_near_duplicate_cluster_produces_few_links(spark):
    rng = Random(1)
    join_result = compute_jaccard_join(
        documents(
            spark,
            (
                " ".join(apply_random_edits(random_words(1, 150), rng, 1))
                for _ in range(1500)
            ),
        )
    )
    assert set(collect_sorted_rows(join_result.components(), "component_id")) == {(0,)}
    assert join_result.links.count() < 5 * 1500


def test_treats_duplicate_rows_as_one_document_and_keeps_null_ids(spark):
    text = random_sentence(1, 20)
    docs_df = make_documents_df(
        spark,
        [
            (2, text),
            (2, text),
            (-1, text),
            (-1, text),
            (None, text),
            (3, None),
            (4, None),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (None, text),
        (-1, text),
        (-1, text),
        (3, None),
        (4, None),
    ]


def test_rtree_has_no_false_negatives_and_prunes_most_pairs():
    texts = [text for text in generate_varied_texts(3) if shingles_of(text)]
    shingle_sets = list(map(shingles_of, texts))
    similarity = Similarity.of(0.75)
    count_vectors = build_count_vectors(compute_shingle_sets(pa.array(texts)))
    tree, n_candidates = CountRTree(count_vectors), 0
    for row, shingles in enumerate(shingle_sets):
        candidates = set(
            tree.search(count_vectors[row], similarity, before=row).tolist()
        )
        assert (
            {
                i
                for i in range(row)
                if 4 * len(shingles & shingle_sets[i])
                >= 3 * len(shingles | shingle_sets[i])
            }
            <= candidates
            <= set(range(row))
        )
        n_candidates += len(candidates)
    assert n_candidates < len(shingle_sets) ** 2 / 2 / 10


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError):
        Similarity.of(threshold)
