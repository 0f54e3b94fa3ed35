"""Convert logged conversations to training text using only built-in DataFrame functions.

A chat service logs the full history with each request, so a conversation appears once for every added turn.
Training on all of these snapshots would overweight the early turns, so only maximal conversations (those that are
not a prefix of a longer one) are kept.

`turns_df` has columns (conv_id, turn, role, text); other columns are ignored. Rows with a null `conv_id` are dropped
and duplicate rows count once. A null role becomes `unknown` and a null text becomes an empty string. Turns are
ordered by `turn`, nulls last, with ties broken by content hash. Only the order matters, not the turn numbers.
Empty input produces an empty result.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import broadcast_if_under_limit, checkpoint_to_storage
from daybook.llm.spans import SPANS_TYPE
from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.ordered import OrderedGroups
from daybook.operators.reuse import evaluate_once

_TURN_ORDER_COLUMNS = ["is_unnumbered", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.opening),
            self._defused(F.translate(role, "\n", " ")),
            F.lit("\n"),
        )

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape template markers in `text` by inserting a space, so they cannot open or close a turn."""
        patterns = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        has_marker = text.contains(self.opening) | text.contains(self.closing)
        return F.when(
            has_marker, F.regexp_replace(text, "|".join(patterns), " ")
        ).otherwise(text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = 2000,
) -> DataFrame:
    """Return (conv_id, part, n_turns, text, trained_spans) for each maximal conversation.

    Identical conversations are deduplicated, keeping the lowest id. `trained_spans` holds the code point ranges of
    the trained role's texts and closing markers, for use as a loss mask. Each conversation is one row with `part` 0,
    unless it exceeds `turns_per_part`, in which case it is split across rows so that no task has to hold all of it.
    """
    template = template or ChatTemplate()
    turns_df = _normalise_turns(turns_df)
    prefixes_df = checkpoint_to_storage(_compute_prefix_hashes(turns_df))
    superseded_df = checkpoint_to_storage(
        prefixes_df.select("conv_id")
        .distinct()
        .join(_select_maximal_conversations(prefixes_df), "conv_id", "left_anti")
    )
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    overflow_df = prefixes_df.where(F.col("position") > turns_per_part).select(
        "conv_id", *_TURN_ORDER_COLUMNS, part
    )

    message = F.struct(
        *_TURN_ORDER_COLUMNS,
        template.header(F.col("role")).alias("header"),
        template.body(F.col("text")).alias("body"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    parts_df = (
        turns_df.join(broadcast_if_under_limit(superseded_df), "conv_id", "left_anti")
        .join(
            broadcast_if_under_limit(overflow_df),
            ["conv_id", *_TURN_ORDER_COLUMNS],
            "left",
        )
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.collect_set(message).alias("messages"))
    )
    formatted_turns = F.transform(
        "messages", lambda turn: F.concat(turn["header"], turn["body"], F.lit("\n"))
    )
    return evaluate_once(parts_df, messages=F.sort_array("messages")).select(
        "conv_id",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(formatted_turns, "").alias("text"),
        _compute_trained_spans(F.col("messages")).alias("trained_spans"),
    )


def find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for the conversations that `format_conversations` keeps."""
    return _select_maximal_conversations(
        checkpoint_to_storage(_compute_prefix_hashes(_normalise_turns(turns_df)))
    )


def _normalise_turns(turns_df: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns_df.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Return each distinct turn with its `position` and `prefix`, a rolling hash of the conversation up to that turn.

    The hash consists of two running sums over hashes of position and content. Sums can be carried across blocks,
    which supports conversations that are too long for a single task.
    """
    digests_df = checkpoint_to_storage(
        turns_df.select("conv_id", *_TURN_ORDER_COLUMNS).distinct()
    )
    numbered_turns = OrderedGroups.of(
        digests_df, ["conv_id"], _TURN_ORDER_COLUMNS
    ).numbered("position")
    hashes = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(28, 0)")
        for name in ("low", "high")
    }
    sums_df = numbered_turns.running_sum(**hashes).rows
    return sums_df.select(
        "conv_id",
        *_TURN_ORDER_COLUMNS,
        "position",
        F.struct("position", *hashes).alias("prefix"),
    )


def _select_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    full_hashes_df = prefixes_df.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    proper_prefixes_df = (
        prefixes_df.join(full_hashes_df, ["conv_id", "prefix"], "left_anti")
        .select("prefix")
        .distinct()
    )
    deduped_df = full_hashes_df.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal_df = deduped_df.join(
        reshuffle_for_skew_join(proper_prefixes_df), "prefix", "left_anti"
    )
    return maximal_df.selectExpr("conv_id", "prefix.position AS n_turns", "n_copies")


def _compute_trained_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("at"), F.array().cast(SPANS_TYPE).alias("spans")
    )
    return F.aggregate(
        messages, initial_acc, accumulate_spans, lambda acc: acc["spans"]
    )
