"""Build a training mix from raw documents: `python corpus_pipeline.py DATA_DIR OUTPUT`.

Every stage except the last preserves its input columns and updates `n_chars` when it removes text. Extra
columns pass through unchanged, regardless of their names. Nulls, duplicate rows and empty tables are
handled as described in `daybook.llm`.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.folders import scratch_removed_afterwards
from daybook.llm.decontamination import decontaminate
from daybook.llm.frames import read_table, checkpoint_to_storage, stored_steps
from daybook.llm.jaccard import drop_near_duplicates
from daybook.llm.line_chunks import remove_repeated_chunks
from daybook.llm.quality import fit_quality_model
from daybook.llm.queries import training_labels, training_mix
from daybook.llm.words import WHITESPACE_TOKEN_PATTERN
from daybook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null and blank texts."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir, "quality"))
    return _apply_text_operator(docs, lambda df: model.score(df).where("predicted = 1"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents left with no words as a result."""
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(
        WHITESPACE_TOKEN_PATTERN
    )
    return _apply_text_operator(
        docs,
        lambda df: remove_repeated_chunks(df).where(should_keep),
        is_cut="n_removed_lines > 0",
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and blank texts are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove passages matching benchmark items from the rest."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_text_operator(
        docs,
        lambda df: decontaminate(df, benchmark_df).where("NOT contaminated"),
        is_cut="n_hit > 0",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: document segments with their text, to be read in `slot`, `position` order."""
    return training_mix(docs).texts(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with stored_steps(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return checkpoint_to_storage(last_stage(spark, docs, sf_dir))


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], is_cut: str = "false"
) -> DataFrame:
    """Apply an operator to `doc_id` and `text`, packing the input row in a struct to avoid column name collisions."""
    result_df = operator(docs.select("doc_id", "text", F.struct("*").alias("row")))
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.expr(is_cut), F.length("text")).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    with scratch_removed_afterwards(spark):
        run(spark, args.data_dir).orderBy("slot", "position").write.parquet(args.output)


if __name__ == "__main__":
    main()
