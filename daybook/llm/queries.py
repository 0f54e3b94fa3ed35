"""Queries that run the operators with their production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.chat import format_conversations
from daybook.llm.decontamination import decontaminate
from daybook.llm.frames import read_table
from daybook.llm.jaccard import compute_jaccard_join
from daybook.llm.line_chunks import remove_repeated_chunks
from daybook.llm.mixing import (
    MixPlan,
    compute_document_sizes,
    plan_mix,
    assign_cyclic_weights,
)
from daybook.llm.paragraphs import remove_repeated_paragraphs
from daybook.llm.quality import fit_quality_model
from daybook.llm.toxicity import fit_toxicity_model
from daybook.llm.training import in_fold

# Label type -> (number of folds, fold held out from training).
_HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}
_SOURCE_WEIGHTS = (5, 2, 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_model(docs, training_labels(spark, data_dir, "quality")).score(
        docs
    )
    return scored.select("doc_id", _is_held_out("quality"), "score", "predicted")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training text of every conversation that is not a snapshot of a longer one."""
    formatted = format_conversations(read_table(spark, data_dir, "conversations"))
    return formatted.withColumn("trained_spans", _format_spans("trained_spans"))


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that occur in an earlier document."""
    deduplicated = remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_removed_words", _format_spans("removed_spans"), "text"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component of near-duplicates."""
    return compute_jaccard_join(read_table(spark, data_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, training on labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic")).score(
        docs
    )
    return scored.select(
        "doc_id", _is_held_out("toxic"), "score", "predicted", "n_matches"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_removed_lines", _format_spans("removed_lines"), "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with benchmark items, and which items match."""
    contamination = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document, along with its source's size and target."""
    usage = training_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def training_labels(spark: SparkSession, data_dir: str, label_type: str) -> DataFrame:
    """Return the (doc_id, label) training rows for `label_type`, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out(label_type))
        .select("doc_id", F.col(label_type).alias("label"))
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 5, 2 and 1, and at most three epochs per source."""
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, _SOURCE_WEIGHTS))


def _is_held_out(label_type: str) -> Column:
    return in_fold(*_HELD_OUT_FOLDS[label_type]).alias("held_out")


def _format_spans(column_name: str) -> Column:
    return F.array_join(
        F.transform(
            column_name, lambda span: F.concat_ws(":", span["start"], span["end"])
        ),
        ",",
    ).alias(column_name)
