from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.operators.calendars import Calendar
from daybook.operators.graphs import connected_components, find_terminal_nodes
from daybook.operators.joins import (
    MAX_BROADCAST_BYTES_CONF,
    broadcast_if_small,
    deduplicate_by_key,
    lookup_with_fallback,
    substring_join,
)
from daybook.operators.ordered import BLOCK_COLUMN, BLOCK_ROWS_CONF, OrderedGroups
from tests.support.builders import FRIDAY, TUESDAY
from tests.support.results import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.mark.parametrize("block_rows", [1, 3, 40, 10_000])
def test_ordered_groups_results_are_independent_of_block_size(
    spark, set_conf, block_rows
):
    set_conf(BLOCK_ROWS_CONF, block_rows)
    rng = Random(block_rows)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "", None]), rng.randrange(5), n)
        for n in range(400)
    ]
    df = spark.createDataFrame(rows + rows[:1] * 200, "key string, tied int, n bigint")
    result = (
        OrderedGroups.of(df, ["key"], ["tied", "n"])
        .distinct()
        .running_sum(total=F.col("n"))
        .last_seen(rare=F.expr("IF(n < 20, n, NULL)"))
        .following(next=F.col("n"))
        .preceding("recent", F.col("n"), 3)
        .rows.select("n", "total", "rare", "next", F.concat_ws(" ", "recent"))
    )
    expected = []
    for key in {row[0] for row in rows}:
        values = [n for _, n in sorted(row[1:] for row in rows if row[0] == key)]
        window_rows = zip(values, accumulate(values), [*values[1:], None], strict=True)
        for index, (n, total, next_value) in enumerate(window_rows):
            last_rare_value = next(
                (value for value in reversed(values[: index + 1]) if value < 20), None
            )
            expected.append(
                (
                    n,
                    total,
                    last_rare_value,
                    next_value,
                    " ".join(map(str, values[:index][::-1][:3])),
                )
            )
    assert_same_rows(result, expected)


def test_only_skewed_group_is_split_into_even_blocks_despite_tied_timestamps(
    spark, set_conf
):
    set_conf(BLOCK_ROWS_CONF, 1000)
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id DIV 10) AS key", "0 AS instant", "id"
    )
    block_sizes_df = (
        OrderedGroups.of(df, ["key"], ["instant", "id"])
        .blocked_rows.groupBy("key", BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 2500
    assert collect_sorted_rows(block_sizes_df.dropna().select("key").distinct()) == [
        (-1,)
    ]


def test_calendar_slots(spark):
    dates_df = spark.range(-1, 6).select(
        F.date_add(F.lit(FRIDAY), F.col("id").cast("int")).alias("day")
    )
    calendar = Calendar([TUESDAY, FRIDAY, FRIDAY])
    rows = dates_df.select(
        calendar.slot("day"), calendar.contains("day"), Calendar([]).slot("day")
    ).collect()
    assert [row[0] for row in rows] == [0, 0, 1, 1, 1, 1, None]
    assert [bool(row[1]) for row in rows] == [
        False,
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert {row[2] for row in rows} == {None}


def test_broadcast_depends_on_measured_bytes(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_BROADCAST_BYTES_CONF, 5000)
    for width, is_broadcast in ((1, True), (1000, False)):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        assert (
            "BroadcastHashJoin"
            in get_query_plan(spark.range(99).join(broadcast_if_small(lookup_df), "id"))
        ) == is_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_uses_skew_join_when_aggregate_is_too_large_to_broadcast(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id DIV 4) AS key", "id"
    )
    deduplicated_df = deduplicate_by_key(df, ["key"], ["id"])
    assert len(deduplicated_df.collect()) == 22_500
    assert "skew=true" in get_query_plan(deduplicated_df)


def test_lookup_falls_back_for_unknown_names_and_null_values(spark):
    entries = [
        ("a", "A"),
        ("a", "A"),
        ("b", "B1"),
        ("b", "B2"),
        ("half", "H"),
        ("half", None),
        (None, "N"),
    ]
    lookup_df = spark.createDataFrame(entries, "name string, value string")
    expected = {
        ("a", "b"): {"A"},
        ("x", "b"): {"B1", "B2"},
        ("half", "x"): {"H", None},
        (None, None): {None},
    }
    df = spark.createDataFrame(list(expected), "first string, second string")
    result_rows = lookup_with_fallback(
        df, lookup_df, "first", "second", "values"
    ).collect()
    assert {(row.first, row.second): set(row.values) for row in result_rows} == expected


def test_substring_join_matches_brute_force(spark):
    rng = Random(1)
    texts, substrings = (
        [
            None,
            *(
                "".join(rng.choices("ab.\n\U0001f600", k=rng.randrange(length_limit)))
                for _ in range(60)
            ),
        ]
        for length_limit in (14, 6)
    )
    dfs = (
        spark.createDataFrame(zip(values), f"{name} string")
        for name, values in (("t", texts), ("n", substrings))
    )
    expected = [
        (text, substring)
        for text in texts[1:]
        for substring in substrings[1:]
        if substring in text
    ]
    assert_same_rows(substring_join(*dfs, "t", "n"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_chain_star_and_cycle_across_partitions(spark):
    chain = [(n, n + 1) for n in range(1999)]
    star = [(2000, n) for n in range(2001, 4000)]
    cycle = [(4000, 4001), (4001, 4002), (4002, 4000), (4002, 4002), (4001, 4000)]
    edges_df = spark.createDataFrame(
        chain + star + cycle, "a bigint, b bigint"
    ).repartition(16)
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert collect_sorted_rows(components_df.drop("component")) == [
        (0, 1999, 2000),
        (2000, 3999, 2000),
        (4000, 4002, 3),
    ]


def test_terminal_nodes_are_found_at_any_depth_and_null_for_cycles(spark):
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    edges_df = spark.createDataFrame(
        [(n, n + 1) for n in range(300)] + cyclic_edges, "node bigint, next bigint"
    )
    expected = [(n, 300, 300 - n) for n in range(300)] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert_same_rows(find_terminal_nodes(edges_df), expected)
