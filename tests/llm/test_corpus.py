"""Tests for the LLM queries and the corpus pipeline on sample and edge-case tables."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import queries
from daybook.llm.fingerprints import BottomKSketcher
from daybook.llm.frames import read_table, checkpoint_to_storage
from daybook.llm.secret_scan import scan_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, random_sentence
from tests.support.results import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_sql_path,
)

TABLES = ("documents", "labels", "benchmark", "conversations")
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """score predicted label strength density terms version key row size sketch secrets n_words n_hit
    contaminated removed_spans removed_lines chunks lines shared_keys is_wanted component_id digest part position
    a.b""".split()


def fingerprints(spark, data_dir):
    return (
        BottomKSketcher()
        .sketch(read_table(spark, data_dir, "documents"))
        .select("doc_id", F.hash("sketch").alias("hash"))
    )


def secrets(spark, data_dir):
    return scan_secrets(read_table(spark, data_dir, "documents"), None).select(
        "doc_id", F.size("secrets").alias("n")
    )


QUERIES = (
    queries.quality_scores,
    queries.formatted_conversations,
    queries.deduplicated_paragraphs,
    fingerprints,
    queries.near_copy_components,
    queries.toxicity_scores,
    secrets,
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.mix_usage,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory):
    """Write three variants of the smallest sample tables and return their directories.

    "odd" adds nulls in every column, duplicate rows and edge-case texts, "wider" is "odd" with extra columns,
    and "empty" has no rows.
    """
    variant_dirs = {
        variant: tmp_path_factory.mktemp(variant)
        for variant in ("odd", "wider", "empty")
    }
    for table_name in TABLES:
        table = pq.read_table(sample_data / "sf0.001" / f"{table_name}.parquet")
        rows = table.to_pylist()
        rows += [
            rows[i] | {column: None} for i, column in enumerate(table.column_names)
        ] + rows[10:20]
        if table_name == "documents":
            texts = [*EDGE_CASE_TEXTS, random_sentence(1, 60_000)]
            rows += [
                rows[0] | {"doc_id": -i, "text": text}
                for i, text in enumerate(texts, start=1)
            ]
        edge_case_table = wide_table = pa.Table.from_pylist(rows, table.schema)
        for column in COLLIDING_COLUMN_NAMES:
            wide_table = wide_table.append_column(
                column, pa.array([column] * len(rows))
            )
        for variant, variant_table in (
            ("odd", edge_case_table),
            ("wider", wide_table),
            ("empty", table[:0]),
        ):
            pq.write_table(
                variant_table, variant_dirs[variant] / f"{table_name}.parquet"
            )
    return {variant: str(path) for variant, path in variant_dirs.items()}


@pytest.mark.parametrize(
    "query",
    [
        queries.formatted_conversations,
        queries.near_copy_components,
        queries.benchmark_contamination,
    ],
)
def test_results_match_reference_sql(spark, sample_data, query):
    data_dir = sample_data / "sf0.01"
    assert_same_rows(
        query(spark, str(data_dir)), run_sql(get_sql_path(query).read_text(), data_dir)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.985),
    ],
)
def test_accuracy_on_held_out_labels(spark, sample_data, query, label, least_accuracy):
    data_dir = str(sample_data / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= least_accuracy
    )


@pytest.mark.parametrize(
    ("kind", "folds", "held_out"), [("quality", 3, 1), ("toxic", 5, 0)]
)
def test_training_labels_exclude_held_out_fold(
    spark, sample_data, kind, folds, held_out
):
    labels_df = queries.training_labels(spark, str(sample_data / "sf0.01"), kind)
    training_folds = {
        zlib.crc32(str(doc_id).encode()) % folds
        for doc_id, _ in collect_sorted_rows(labels_df)
    }
    assert training_folds == set(range(folds)) - {held_out}


@pytest.mark.parametrize("query", QUERIES)
def test_handles_edge_case_rows_extra_columns_and_empty_tables(spark, folders, query):
    edge_case_result, wide_result, empty_result = (
        query(spark, folders[variant]).toArrow()
        for variant in ("odd", "wider", "empty")
    )
    assert (
        len(edge_case_result) > 0 == len(empty_result)
        and empty_result.schema.types == edge_case_result.schema.types
    )
    assert_same_rows(wide_result, edge_case_result)


def test_each_stage_removes_only_its_injected_document(spark, folders):
    data_dir = folders["wider"]
    docs_df = read_table(spark, data_dir, "documents")
    labelled_df = docs_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    high_quality_texts = [
        text for (text,) in labelled_df.where("quality = 1").select("text").collect()
    ]
    words = " ".join(sorted(filter(None, set(high_quality_texts)))).split()[::-1]
    text_a, text_b, text_c, text_d, text_e = (
        " ".join(words[start : start + 700]) for start in range(0, 3500, 700)
    )
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    injected_texts = {
        1000: text_a,
        1001: " ".join(f"{word}$$$" for word in words[-300:]),
        1002: f"{text_b}\n{text_c}",
        1003: f"{text_b}\n{text_c}",
        1004: f"{text_a} indeed.",
        1005: f"{text_d[:600]} {benchmark_text}",
        1006: f"{text_e} {' '.join(benchmark_text.split()[:14]).rstrip('.,')}",
    }
    rows = [(doc_id, text, "new", len(text)) for doc_id, text in injected_texts.items()]
    injected_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_chars long"
    )
    docs_df = docs_df.unionByName(injected_df, allowMissingColumns=True)

    remaining_ids = set(injected_texts)
    for (_, stage), removed_id in zip(
        corpus_pipeline.STAGES[:-1], (1001, 1003, 1004, 1005), strict=True
    ):
        result_df = checkpoint_to_storage(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        remaining_ids = remaining_ids - {removed_id}
        assert set(
            collect_sorted_rows(docs_df.where("doc_id >= 1000"), "doc_id")
        ) == set(zip(remaining_ids))
    expected = [(1000, text_a), (1002, injected_texts[1002]), (1006, text_e)]
    assert collect_sorted_rows(
        docs_df.where("doc_id >= 1000"), "doc_id", "text", "n_chars"
    ) == [(*row, len(row[1])) for row in expected]
    assert set(
        collect_sorted_rows(docs_df.where("doc_id < 1000"), *COLLIDING_COLUMN_NAMES)
    ) == {tuple(COLLIDING_COLUMN_NAMES)}
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert (
        set()
        < set(collect_sorted_rows(mixed_df.where("source = 'new'"), "doc_id"))
        <= set(zip(remaining_ids))
    )
