"""Tests for secret scanning. All keys and passwords in this module are fake."""

import re
import string
from random import Random

import numpy as np
import pytest

from daybook.llm.character_network import CharacterCNN
from daybook.llm.secret_scan import (
    extract_secret_candidates,
    fit_secret_model,
    compute_recall_threshold,
    scan_secrets,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_sentence
from tests.support.results import collect_sorted_rows

FINDINGS_SCHEMA = "before string, value string, after string, label int"


def finding(n):
    """Generate a labelled (before, value, after, label) example from seed `n`.

    Positives are random bearer tokens. Negatives are either random tokens that differ from them only in context,
    or identifiers that differ only in the characters of the value.
    """
    rng = Random(n)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 70))
    )
    identifier = "".join(rng.choices(["User", "Table", "Reader", "Cache"], k=4))
    prefix, value = [("Bearer", token), ("build", token), ("Bearer", identifier)][n % 3]
    return (
        f"{random_sentence(n, 4)} {prefix} ",
        value,
        f" {random_sentence(-n, 3)}",
        int(n % 3 == 0),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [
        (None, "lonelyValue12", None, 0),
        ("a", None, "b", 1),
        ("a", "unjudged", "b", None),
    ]
    return fit_secret_model(
        spark.createDataFrame(
            [*map(finding, range(3000)), *rows_with_nulls], FINDINGS_SCHEMA
        ),
        steps=400,
    )


def rule_spans(text):
    key_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "password|passwd|secret|token|api_?key"
    )
    rules = (
        (
            "assign",
            rf"({key_pattern})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    matches = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(scanned_df):
    return [
        [(s["kind"], s["start"], s["end"]) for s in secrets]
        for _, secrets in collect_sorted_rows(scanned_df, "doc_id", "secrets")
    ]


def test_rule_matches_are_identical_with_and_without_model(spark, model):
    rng = Random(1)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "toKen",
        "=",
        "=",
        " : ",
        '"',
        "abc",
        "é\U0001f600",
        " ",
        "\n",
        "AKIA",
    ]
    fragments += ["0123456789ab", "01234567", "XY"]
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
        "0a" * 100_000,
    ]
    expected = list(map(rule_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_spans(scan_secrets(documents(spark, texts), None)) == expected
    spans_with_model = collect_spans(scan_secrets(documents(spark, texts), model))
    assert [
        [span for span in spans if span[0] != "learnt"] for spans in spans_with_model
    ] == expected


def test_classifies_unseen_findings_by_characters_and_context(spark, model):
    cases = list(map(finding, range(5000, 5600)))
    docs_df = documents(spark, ("".join(case[:3]) for case in cases))
    texts = [
        text
        for _, text in collect_sorted_rows(
            scan_secrets(docs_df, model, redact_with="<key>"), "doc_id", "text"
        )
    ]
    is_redacted = np.array(
        [
            text == f"{case[0]}<key>{case[2]}"
            for text, case in zip(texts, cases, strict=True)
        ]
    )
    labels = np.array([case[3] for case in cases])
    assert (
        is_redacted[labels == 1].mean() >= 0.98
        and is_redacted[labels == 0].mean() <= 0.02
    )
    assert np.mean((model.chances([case[:3] for case in cases]) - labels) ** 2) < 0.01


def test_candidates_include_context_for_labelling(spark):
    docs_df = documents(
        spark,
        [
            "é extraordinarily 1234567890123456 ab12cd34ef56gh78, token=abcdefgh12345678",
            None,
        ],
    )
    assert collect_sorted_rows(
        extract_secret_candidates(docs_df), "start", "kind", "before", "value", "after"
    ) == [
        (35, "learnt", "narily 1234567890123456 ", "ab12cd34ef56gh78", ", token="),
        (59, "assign", "ab12cd34ef56gh78, token=", "abcdefgh12345678", ""),
    ]
    assert extract_secret_candidates(documents(spark, ["nothing"])).isEmpty()


def test_extracts_any_value_after_credential_prefix(spark):
    # These passwords are fake test data.
    cases = [
        ("pwd=", "Tr0ub4dor&3", ""),
        ("postgres://admin:", "s3cr3t!pw", "@db"),
        ("redis://:", "p@ss:w/d", "@cache/0"),
        ("é The Password is ", "hunter", ". Keep it"),
        ('{"db_pass": "', 'correct \\"horse\\" é', '", "port": 1}'),
        ("Authorization: Bearer ", "x~y", "\n"),
        ("run --auth ", "1234", " now"),
        ("PWD := ", "a;b", ";"),
        ("token=", "!", ""),
    ]
    candidates_df = extract_secret_candidates(
        documents(spark, [*map("".join, cases), "a monkey: tame, see http://host:80/a"])
    )
    assert collect_sorted_rows(candidates_df, "doc_id", "kind", "start", "value") == [
        (doc_id, "learnt", len(prefix), value)
        for doc_id, (prefix, value, _) in enumerate(cases)
    ]


def test_extracts_full_value_when_rule_match_is_partial(spark):
    # This password is fake test data.
    candidates_df = extract_secret_candidates(
        documents(spark, ["password=Tr0ub4dor&3"])
    )
    assert collect_sorted_rows(candidates_df, "kind", "value") == [
        ("assign", "Tr0ub4dor"),
        ("learnt", "Tr0ub4dor&3"),
    ]


def test_assignment_match_starts_at_key_and_redacts_only_value(spark):
    # This token is fake test data.
    row = scan_secrets(
        documents(spark, ['é token = "' + "0a" * 12 + '"']), None, redact_with="<key>"
    ).first()
    spans = [
        (secret.kind, secret.match_start, secret.start, secret.end)
        for secret in row.secrets
    ]
    assert spans == [("assign", 2, 11, 35), ("hex", 11, 11, 35)]
    assert row.text == 'é token = "<key>"'


def test_threshold_meets_target_recall_on_unseen_secrets():
    rng = np.random.default_rng(1)
    recalls = np.array(
        [
            1 - compute_recall_threshold(rng.random(1000), recall=0.95)
            for _ in range(200)
        ]
    )
    assert (recalls >= 0.95).mean() > 0.95 and recalls.mean() < 0.97


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError):
        fit_secret_model(
            spark.createDataFrame(map(finding, range(0, 90, 3)), FINDINGS_SCHEMA)
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = CharacterCNN(
        *(param.astype(np.float64) for param in CharacterCNN.untrained(9, rng))
    )
    windows = rng.integers(9, size=(6, 12))
    labels = rng.integers(2, size=6)

    def compute_loss():
        logits = network.logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-8 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3, abs=1e-14
        )
