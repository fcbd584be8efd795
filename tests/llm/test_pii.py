"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from takerate.llm.pii.detection import fit_pii_models, redact_pii, with_pii
from takerate.llm.pii.labelers import PII_PATTERNS
from takerate.llm.pii.supervision import (
    N_VOTE_BITS,
    estimate_accuracies,
    fit_span_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.plans import get_query_plan

TEXT_FRAGMENTS = [
    *"@.+- (),é\n",
    *"a b.c 1 25 300 007 .4 1.2.3 4111 +49 x@y.z 555-0100 12345678".split(),
]


def is_card(span):
    digits = [int(digit) for digit in reversed(span) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= sum(map(str.isdigit, span)) <= 15,
    ),
}


def brute_force_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_rule_based_spans_match_reference_regexes(make_docs):
    rng = random.Random(14)
    fragments = [*TEXT_FRAGMENTS, "\N{GRINNING FACE}"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999",
        "0000255.1.1.1",
    ]
    docs = make_docs(texts)

    result_df = with_pii(docs.repartition(4), fit_pii_models(docs))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
    actual = {
        row.doc_id: [s[:3] for s in row.pii if s.is_certain]
        for row in result_df.collect()
    }
    assert actual == {n: brute_force_spans(text) for n, text in enumerate(texts)}
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_classifier_detects_additional_spans_without_false_positives(make_docs):
    expected_redactions = {
        "Dear Mary Major, call (212) 555-0100.": "Dear [PERSON], call [LOCAL_PHONE].",
        "Dr. Roe, born 1980-02-03, lives at 1 Elm Street": (
            "Dr. [PERSON], born [BIRTH_DATE], lives at [ADDRESS]"
        ),
        "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID], IBAN [IBAN]",
        "\N{GRINNING FACE} +1 (212) 555-0100\N{BYTE ORDER MARK} ann@example.com": (
            "\N{GRINNING FACE} [PHONE]\N{BYTE ORDER MARK} [EMAIL]"
        ),
        "4111 1111 1111 1111 from 192.0.2.7": "[CARD] from [IP]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Dear Valued Customer, George Street is shut on 2024-05-06. The The end.",
        "order 4111 1111 1111 1112 of version 1.2.3.400",
    ]
    docs = make_docs([*expected_redactions, *clean_texts])
    redacted_df = redact_pii(docs, fit_pii_models(docs))
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_redaction_scales_to_long_runs_and_many_spans(make_docs):
    texts = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "x@" + "a." * 200_000 + "b",
        "é a@b.c" * 30_000,
    ]
    models = {pattern.kind: fit_span_model({}) for pattern in PII_PATTERNS}
    redacted_rows = redact_pii(make_docs(texts), models).collect()
    assert [row.text for row in redacted_rows] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL]" * 30_000,
    ]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.6, 0.95, 0.75, 0.85])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_accuracies(vote_patterns, counts, np.full(4, 0.7))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_classifier_learns_features_unused_by_labelers():
    both_positive = 0b0101
    both_negative = 0b1010
    feature_bit = 1 << N_VOTE_BITS
    positive_model = fit_span_model(
        {both_positive | feature_bit: 500, 0b01 | feature_bit: 500, both_negative: 500}
    )
    negative_model = fit_span_model(
        {both_positive: 500, 0b10 | feature_bit: 500, both_negative | feature_bit: 500}
    )
    assert positive_model.weights[N_VOTE_BITS] > 0 > negative_model.weights[N_VOTE_BITS]
