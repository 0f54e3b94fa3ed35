"""Source mixing to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. Slot `i` of the mix is assigned to the source whose cumulative weight interval contains the
`i`th van der Corput point, and a source's `n`th slot holds its `n`th block. As a result, every source meets its
target exactly, and any contiguous range of the mix, however short, approximates the target proportions.

A document's size is its word count. Null or blank texts have size zero and are never sampled. Null is a valid
source and a valid id. Rows are deduplicated on id, source and text; other columns are ignored.
An empty table produces an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import broadcast_if_under_limit, checkpoint_to_storage
from daybook.llm.words import WHITESPACE_TOKEN_PATTERN
from daybook.operators.joins import join_null_safe
from daybook.operators.ordered import OrderedGroups
from daybook.operators.reshape import union_all
from daybook.operators.reuse import evaluate_once

_DOCUMENT_KEY = ["doc_id", "source", "version"]
# Bin size that turns the range join between points and source intervals into an equi-join.
_CELL_POINTS = 256


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `pieces` maps word ranges of documents to their positions in each slot.

    Its columns are slot, position (of the piece within the slot), source, doc_id, version, epoch, first_word and
    n_words; indices are zero-based. Slots are ordered but not consecutive, and only a source's last slot may be partial.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, taken) per document; `taken` sums words across epochs."""
        sampled_words = self.pieces.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = join_null_safe(self.sizes, sampled_words, _DOCUMENT_KEY, "left")
        return _join_on_source(doc_usage, self.targets).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their `text`, sliced from the same `docs` that `sizes` was computed from.

        Slicing is lossless: a document's pieces concatenate back to its text.
        """
        piece_cols = [name for name in self.pieces.columns if name not in _DOCUMENT_KEY]
        pieces_by_doc = self.pieces.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_list(F.struct(*piece_cols)).alias("pieces")
        )
        # A single aggregation joins the three inputs and deduplicates rows, so the texts are shuffled only once.
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name)
            for name in ("text", "size", "pieces")
        )
        texts = (
            union_all(_select_versioned_docs(docs), self.sizes, pieces_by_doc)
            .groupBy(*_DOCUMENT_KEY)
            .agg(*agg_exprs)
        )
        has_partial_piece = F.exists(
            "pieces", lambda piece: piece["n_words"] < F.col("size")
        )
        words = F.when(
            has_partial_piece,
            F.regexp_extract_all(
                "text", F.lit(rf"\s*+{WHITESPACE_TOKEN_PATTERN}\s*+"), 0
            ),
        )

        def with_text(piece: Column) -> Column:
            piece_words = F.slice(
                "words",
                (piece["first_word"] + 1).cast("int"),
                piece["n_words"].cast("int"),
            )
            return piece.withField(
                "text", F.coalesce(F.array_join(piece_words, ""), "text")
            )

        tokenized = evaluate_once(texts.where("pieces IS NOT NULL"), words=words)
        return tokenized.select(
            "doc_id", "source", F.inline(F.transform("pieces", with_text))
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return checkpointed (doc_id, source, version, size) rows, the only document metadata needed to plan a mix."""
    size = F.coalesce(
        F.regexp_count("text", F.lit(WHITESPACE_TOKEN_PATTERN)), F.lit(0)
    ).cast("long")
    return checkpoint_to_storage(
        _select_versioned_docs(docs)
        .select(*_DOCUMENT_KEY, size.alias("size"))
        .distinct()
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling through `pattern` over the sources in code point order, nulls last."""
    sources = checkpoint_to_storage(
        sizes.select(
            F.lit(0).alias("all"), F.isnull("source").alias("is_null"), "source"
        ).distinct()
    )
    ranked = (
        OrderedGroups.of(sources, ["all"], ["is_null", "source"]).numbered("rank").rows
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        ((F.col("rank") - 1) % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `sizes`, allocated by the (source, weight) rows in `weights`.

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed to the other sources
    by weight, and any that cannot be allocated is dropped. Sources without a positive weight are excluded. If a
    source has several weights, the maximum is used.
    """
    targets = checkpoint_to_storage(
        _compute_capped_targets(sizes, weights, share, max_epochs)
    )
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    ).where("quota > 0")
    slots = _schedule_blocks(
        quotas.select("source", F.ceil(F.col("quota") / block_words).alias("blocks"))
    )
    pieces = join_null_safe(
        _split_into_block_pieces(sizes, quotas, block_words, seed),
        slots,
        ["source", "block"],
        "inner",
    )
    return MixPlan(
        sizes,
        targets,
        pieces.select(
            "slot", "position", *_DOCUMENT_KEY, "epoch", "first_word", "n_words"
        ),
    )


def _select_versioned_docs(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.xxhash64(text).alias("version"),
        text,
    )


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_under_limit(per_source_df), ["source"], "inner"
    )


def _compute_capped_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return (source, source_size, target) by water-filling: raise words per unit weight until no new source is capped."""
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = join_null_safe(source_sizes, max_weights, ["source"], "left")
    sources = checkpoint_to_storage(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap.cast("double")).alias("target"),
            )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a slot to each block, returning (source, block, slot) for the given (source, blocks) rows.

    The first 2^m van der Corput points are exactly the multiples of 2^-m in [0, 1), so a source whose interval is
    `blocks` such steps wide gets exactly that many slots. Points beyond the last interval leave their slots unused.
    """
    ordered = OrderedGroups.of(
        checkpoint_to_storage(sources.withColumn("all", F.lit(0))), ["all"], ["source"]
    )
    intervals = ordered.running_sum(end=F.col("blocks")).rows.selectExpr(
        "source", "end - blocks AS start", "end"
    )
    bins = F.sequence(
        F.expr(f"start DIV {_CELL_POINTS}"), F.expr(f"(end - 1) DIV {_CELL_POINTS}")
    )
    n_bits = ((sources.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length()
    # A slot's point, scaled by 2^m, is the m-bit reversal of its slot number.
    reversed_bits = (
        F.shiftleft(F.shiftright("slot", bit) % 2, n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    slots = (
        sources.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", sum(reversed_bits, F.lit(0)))
        .withColumn("cell", F.expr(f"point DIV {_CELL_POINTS}"))
        .join(intervals.withColumn("cell", F.explode(bins)), "cell")
        .where("start <= point AND point < end")
    )
    ranked = (
        OrderedGroups.of(
            checkpoint_to_storage(slots.select("source", "slot")), ["source"], ["slot"]
        )
        .numbered("rank")
        .rows
    )
    return ranked.selectExpr("source", "rank - 1 AS block", "slot")


def _split_into_block_pieces(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document pieces that make up each (source, block). Documents are reshuffled for each epoch."""
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) DIV source_size").cast("int"))
    doc_epochs = (
        _join_on_source(sizes.where("size > 0"), quotas)
        .withColumn("epoch", F.explode(epochs))
        .drop("source_size")
    )
    doc_epochs = checkpoint_to_storage(
        doc_epochs.withColumn(
            "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "version")
        )
    )
    shuffled = OrderedGroups.of(
        doc_epochs, ["source"], ["epoch", "draw", "doc_id", "version"]
    )
    with_offsets = shuffled.running_sum(end=F.col("size")).rows
    within_quota = with_offsets.withColumns(
        {"start": F.expr("end - size"), "end": F.least("end", "quota")}
    ).where("start < end")
    blocks = F.sequence(
        F.expr(f"start DIV {block_words}"), F.expr(f"(end - 1) DIV {block_words}")
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    piece_end = F.least("end", block_start + block_words)
    return within_quota.withColumn("block", F.explode(blocks)).select(
        *_DOCUMENT_KEY,
        "epoch",
        "block",
        (piece_start - block_start).alias("position"),
        (piece_start - F.col("start")).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )
