"""Detect credentials in text, using regex rules for well-known formats and a character-level CNN for the rest.

A candidate is any long token that does not look like a plain word or number, any value that follows a credential
keyword, or the password in a URL. The network classifies each candidate together with its surrounding context, which
is what distinguishes a key from a version, a file name or a request id.

See `daybook.llm` for the handling of null ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.character_network import CharacterCNN
from daybook.llm.frames import annotate, flat_map
from daybook.llm.spans import Span, merge_spans
from daybook.llm.training import fit_platt_scaling, sigmoid


class SecretRule(NamedTuple):
    """A regex rule: `group` of each leftmost, non-overlapping match is a secret if it has >= `min_length` characters."""

    pattern: str
    group: int
    min_length: int


RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": SecretRule("[0-9a-f]{24,}", 0, 24),
}
LEARNT_KIND = "learnt"
SECRET_KINDS = (*RULES, LEARNT_KIND)

_TOKEN_RULE = SecretRule("[A-Za-z0-9+/_-]{12,}=?=?", 0, 12)
_NON_WORD_PATTERN = r"[A-Za-z][+/_-]?[0-9]|[0-9][+/_-]?[A-Za-z]|[a-z][A-Z]"

# The short keywords are also suffixes of ordinary words, so they must start a word or an identifier segment.
_CREDENTIAL_KEYWORD_PATTERN = (
    r"(?:(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|authorization|(?:api|access|secret|private)key)"
    r"|(?:\b|_)(?i:pass|pw|pin|key|auth)|Pass|Pin|Key|Auth)"
)
_CREDENTIAL_PREFIX_PATTERN = (
    rf"""(?:{_CREDENTIAL_KEYWORD_PATTERN}(?:["']?[ \t]*(?::=|=>|[:=])[ \t]*|[ \t]+(?i:is):?[ \t]+)(?i:(?:bearer|basic)[ \t]+)?"""
    rf"|-{_CREDENTIAL_KEYWORD_PATTERN}[ \t]+|\b(?i:bearer)[ \t]+)"
)
# A value ends at its closing quote or, if unquoted, at whitespace, excluding a trailing sentence or statement terminator.
_CREDENTIAL_VALUE_PATTERN = (
    _CREDENTIAL_PREFIX_PATTERN
    + r"""(?:"((?:\\.|[^"\\\n])*)"|'((?:\\.|[^'\\\n])*)'|(\S+?)["']?[.,;]?(?:\s|$))"""
)
# A password may contain @ and single slashes; a double slash starts another URL.
_URL_PASSWORD_PATTERN = r"://[^\s:/]*:((?:/?[^\s/])*/?)@"

# Input window layout: the number of characters taken before, inside and after a candidate.
_BEFORE, _INSIDE, _AFTER = 24, 48, 8
# Token ids are ASCII codes, offset by 128 for characters inside the candidate.
_VOCAB_SIZE = 256
_HIGH_BIT_TABLE = bytes(code | 128 for code in range(256))
_CALIBRATION_FOLDS = 4

# (preceding text, candidate value, following text)
CandidateContext = tuple[str, str, str]


@dataclass(frozen=True)
class SecretModel:
    """A character CNN, its Platt scaling parameters, and the probability threshold for reporting a candidate."""

    network: CharacterCNN
    slope: float
    intercept: float
    threshold: float

    def chances(self, contexts: Sequence[CandidateContext]) -> np.ndarray:
        return sigmoid(
            self.slope * _predict_logits(self.network, contexts) + self.intercept
        )


def extract_secret_candidates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, kind, start, end, before, value, after) per candidate. Add a `label` to use as training data."""

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        candidates = _iter_candidates(batch["text"], texts)
        records = [
            (row, kind, *span, *_extract_context(texts[row], span))
            for row, kind, span, _ in candidates
        ]
        rows, *columns = zip(*records, strict=True) if records else [()] * 7
        return [batch["doc_id"].take(pa.array(rows, pa.int64())), *columns]

    schema = "doc_id long, kind string, start int, end int, before string, value string, after string"
    return flat_map(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        extract_batch,
        schema,
    )


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    per_class: int = 10_000,
    steps: int = 800,
    seed: int = 0,
) -> SecretModel:
    """Train on the (before, value, after, label) rows of `findings`, where 1 marks a true secret.

    At most `per_class` distinct findings per label are sampled by hash. A quarter of the values are held out to
    calibrate the probabilities and set the threshold: 0.5, or lower if needed to reach `recall`. Findings without a
    value or label are ignored, and null context is treated as empty. Raises ValueError if a class has too few examples.
    """
    context_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "value", "after")
    ]
    valid_findings = (
        findings.select(*context_columns, F.col("label").cast("int"))
        .where("value != ''")
        .distinct()
    )
    sort_keys = (F.xxhash64("before", "value", "after"), "value")
    rows = [
        row
        for label in (0, 1)
        for row in valid_findings.where(f"label = {label}")
        .orderBy(*sort_keys)
        .take(per_class)
    ]
    is_held_out = np.array(
        [zlib.crc32(row.value.encode()) % _CALIBRATION_FOLDS == 0 for row in rows],
        dtype=bool,
    )
    labels = np.array([row.label for row in rows])
    if any(len(set(labels[fold])) < 2 for fold in (is_held_out, ~is_held_out)):
        raise ValueError("Training and calibration each need findings of both labels.")

    windows, counts = _encode_windows(
        [rows[index][:3] for index in np.flatnonzero(~is_held_out)]
    )
    network = CharacterCNN.trained(
        windows, np.repeat(labels[~is_held_out], counts), _VOCAB_SIZE, steps, seed
    )
    logits = _predict_logits(
        network, [rows[index][:3] for index in np.flatnonzero(is_held_out)]
    )
    slope, intercept = fit_platt_scaling(logits, labels[is_held_out])
    positive_probabilities = sigmoid(
        slope * logits[labels[is_held_out] == 1] + intercept
    )
    return SecretModel(
        network,
        slope,
        intercept,
        min(0.5, compute_recall_threshold(positive_probabilities, recall)),
    )


def compute_recall_threshold(
    positive_probabilities: np.ndarray, recall: float
) -> float:
    """Return the highest threshold whose false negative count is two standard deviations below what `recall` allows."""
    allowed_misses = len(positive_probabilities) * (1 - recall)
    return float(
        np.sort(positive_probabilities)[
            max(0, math.floor(allowed_misses - 2 * math.sqrt(allowed_misses * recall)))
        ]
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel | None, redact_with: str | None = None
) -> DataFrame:
    """Return `docs` with `secrets`: (kind, start, end, chance, match_start), sorted by start, then `SECRET_KINDS` order.

    Offsets are in code points. `start` and `end` delimit the secret itself, and `match_start` is the start of the
    rule's full match: the variable name for an assignment, and `start` otherwise.

    The network scores every candidate. Rule matches are reported regardless of probability; other candidates are
    reported as `learnt` if they reach the model's threshold. Without a model, only the rules apply and `chance` is
    null. If `redact_with` is given, it replaces each secret in `text`. Null or empty texts have no secrets.
    """

    def scan_batch(batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].to_pylist()
        candidates = list(_iter_candidates(batch["text"], texts))
        contexts = [
            _extract_context(texts[row], span) for row, _, span, _ in candidates
        ]
        probabilities = (
            model.chances(contexts).tolist() if model else [None] * len(contexts)
        )
        secrets = [[] for _ in texts]
        for (row, kind, span, match_start), probability in zip(
            candidates, probabilities, strict=True
        ):
            if kind != LEARNT_KIND or model and probability >= model.threshold:
                secrets[row].append((kind, *span, probability, match_start))
        if redact_with is None:
            return [secrets]
        return [
            secrets,
            [
                _redact_secrets(text, row_secrets, redact_with)
                for text, row_secrets in zip(texts, secrets, strict=True)
            ],
        ]

    schema = "secrets array<struct<kind: string, start: int, end: int, chance: double, match_start: int>>"
    return annotate(
        docs, scan_batch, schema if redact_with is None else f"{schema}, text string"
    )


def _iter_candidates(
    column: pa.Array, texts: list[str | None]
) -> Iterator[tuple[int, str, Span, int]]:
    """Yield (row, kind, span, match start) for each candidate.

    Candidates are rule matches, non-word tokens that overlap no rule match, and credential values not contained in one.
    """

    def find_matching_rows(pattern: str) -> set[int]:
        """Prefilter rows with Arrow: its regex search is much faster than Python's, and most texts have no match."""
        return set(
            np.flatnonzero(
                pc.match_substring_regex(column, pattern).fill_null(False)
            ).tolist()
        )

    rows_by_rule = {
        kind: find_matching_rows(rule.pattern) for kind, rule in RULES.items()
    }
    rows_by_value_pattern = {
        pattern: find_matching_rows(pattern)
        for pattern in (_CREDENTIAL_VALUE_PATTERN, _URL_PASSWORD_PATTERN)
    }
    is_non_word = re.compile(_NON_WORD_PATTERN).search
    for row in sorted(
        find_matching_rows(_NON_WORD_PATTERN).union(
            *rows_by_rule.values(), *rows_by_value_pattern.values()
        )
    ):
        text = texts[row]
        candidates = [
            (kind, *match)
            for kind, rule in RULES.items()
            if row in rows_by_rule[kind]
            for match in _iter_rule_matches(rule, text)
        ]
        boundaries = [
            boundary
            for span in merge_spans(span for _, span, _ in candidates)
            for boundary in span
        ]
        for (start, end), _ in _iter_rule_matches(_TOKEN_RULE, text):
            boundary_index = bisect_right(boundaries, start)
            if (
                boundary_index % 2 == 0
                and boundary_index == bisect_right(boundaries, end - 1)
                and is_non_word(text, start, end)
            ):
                candidates.append((LEARNT_KIND, (start, end), start))
        value_spans = {
            span
            for pattern, rows in rows_by_value_pattern.items()
            if row in rows
            for span in _iter_value_spans(pattern, text)
        }
        for start, end in sorted(
            value_spans.difference(span for _, span, _ in candidates)
        ):
            boundary_index = bisect_right(boundaries, start)
            if boundary_index % 2 == 0 or boundaries[boundary_index] < end:
                candidates.append((LEARNT_KIND, (start, end), start))
        yield from (
            (row, *candidate)
            for candidate in sorted(candidates, key=lambda candidate: candidate[1][0])
        )


def _iter_rule_matches(rule: SecretRule, text: str) -> Iterator[tuple[Span, int]]:
    """Yield the span of each secret and the start offset of the full match containing it."""
    matches = re.finditer(rule.pattern, text, re.ASCII)
    return (
        (match.span(rule.group), match.start())
        for match in matches
        if len(match[rule.group]) >= rule.min_length
    )


def _iter_value_spans(pattern: str, text: str) -> Iterator[Span]:
    """Yield the span of the group captured by each match, skipping empty captures."""
    return (
        match.span(match.lastindex)
        for match in re.finditer(pattern, text, re.ASCII)
        if match[match.lastindex]
    )


def _extract_context(text: str, span: Span) -> CandidateContext:
    start, end = span
    return (
        text[max(0, start - _BEFORE) : start],
        text[start:end],
        text[end : end + _AFTER],
    )


def _encode_windows(
    contexts: Sequence[CandidateContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id windows and the window count per candidate. Long candidates span multiple windows."""
    windows, counts = [], []
    for context in contexts:
        before, value, after = (part.encode("ascii", "replace") for part in context)
        before, value = before[-_BEFORE:].rjust(_BEFORE, b"\n"), value.translate(
            _HIGH_BIT_TABLE
        )
        after = after[:_AFTER].ljust(_AFTER, b"\n")
        starts = [
            *range(0, len(value) - _INSIDE, _INSIDE),
            max(0, len(value) - _INSIDE),
        ]
        windows += [
            before
            + (value[start : start + _INSIDE] + after).ljust(_INSIDE + _AFTER, b"\0")
            for start in starts
        ]
        counts.append(len(starts))
    token_ids = np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(
        -1, _BEFORE + _INSIDE + _AFTER
    )
    return token_ids, np.array(counts, dtype=np.int64)


def _predict_logits(
    network: CharacterCNN, contexts: Sequence[CandidateContext]
) -> np.ndarray:
    windows, counts = _encode_windows(contexts)
    return np.maximum.reduceat(network.logits(windows), np.cumsum(counts) - counts)


def _redact_secrets(
    text: str | None, secrets: list[tuple], replacement: str
) -> str | None:
    if not secrets:
        return text
    spans = merge_spans((start, end) for _, start, end, *_ in secrets)
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return replacement.join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
