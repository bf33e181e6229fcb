"""Tests for PII detection: base spans checked against reference regexes, and spans added by weak supervision.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.label_model import estimate_accuracies
from riskloom.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from riskloom.llm.pii_labelers import GIVEN_NAMES
from tests.helpers import query_records
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(n * (1 + position % 2), 10))
            for position, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
# Dummy key for testing only.
PRIVATE_KEY = (
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
)


def reference_spans(text):
    """Return the spans matched by the reference detectors, sorted by start offset.

    The email and IP regexes are quadratic on long runs, so they are skipped when the text cannot match.
    """
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if {"email": "@", "ip": "."}.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_values(spark, texts):
    rows = find_personal_data(table(spark, enumerate(texts))).collect()
    return {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in rows
    }


def test_estimates_labeler_accuracies_from_votes_alone():
    rng = random.Random(0)
    true_accuracies = [0.95, 0.85, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(20_000):
        label = rng.choice([-1, 1])
        votes = (
            0 if rng.random() < 0.3 else label if rng.random() < p else -label
            for p in true_accuracies
        )
        pattern_counts[tuple(votes)] += 1
    assert estimate_accuracies(pattern_counts, 4) == pytest.approx(
        true_accuracies, abs=0.03
    )
    assert estimate_accuracies({}, 4) == [0.9] * 4


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-_+ ()é😀\n",
        "a",
        "x.y",
        "b@c.d",
        "1",
        "25",
        "256",
        "0001",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "+1 " + "7" * 100_000,
        "a@b" + ".c" * 20_000,
        "é 10.0.0.1 and a@b.cd, " * 2000,
    ]
    rows = [*enumerate(texts), (None, "a@b.cd"), (0, texts[0])]
    result = find_personal_data(with_conflicting_columns(table(spark, rows))).collect()
    base_spans = Counter(
        (doc_id, *(span[:3] for span in spans if span.base)) for doc_id, spans in result
    )
    assert base_spans == Counter(
        (doc_id, *reference_spans(text)) for doc_id, text in rows
    )


def test_weak_supervision_adds_spans_without_false_positives(spark):
    positive_cases = {
        "call (415) 555-0132 today": ("phone", "(415) 555-0132"),
        "my ssn is 123-45-6789.": ("ssn", "123-45-6789"),
        "iban GB82 WEST 1234 5698 7654 32 please": (
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        "write to jane [at] mail [dot] test now": (
            "email",
            "jane [at] mail [dot] test",
        ),
        'token = "0f3a9c1b7d5e4a2c8b6d0f3a"': ("secret", "0f3a9c1b7d5e4a2c8b6d0f3a"),
        "she lives at 12 Quince Street, upstairs": ("address", "12 Quince Street"),
        "we met Maria Zorblat there": ("name", "Maria Zorblat"),
        "Dear Quux Zorblat, hello": ("name", "Quux Zorblat"),
        "card number 4111 1111 1111 1112 was mistyped": ("card", "4111 1111 1111 1112"),
        "ring +1 (415) 555-0132": ("phone", "+1 (415) 555-0132"),
        # These values are synthetic, like all names, numbers and credentials in this module.
        "ask Mr. Smith about it": ("name", "Smith"),
        "holder: DAVID MILLER, born later": ("name", "DAVID MILLER"),
        "seen from 2001:db8::8a2e:370:7334 today": ("ip", "2001:db8::8a2e:370:7334"),
        "call 030 12345678 now": ("phone", "030 12345678"),
        "password = hunter2hunter": ("secret", "hunter2hunter"),
        f"use {PRIVATE_KEY} here": ("secret", PRIVATE_KEY),
    }
    negative_cases = [
        "order 4111111111111112 shipped",
        "version 300.1.2.3",
        "at 12:30:45 ALL OF DAVID GOES ON SALE",
        "password = changeme",
        "commit 0f3a9c1b7d5e4a2c8b6d0f3a",
        "Dear Customer Service, the Green Lantern is out",
        "x" * 200_000 + "@ 1",
        generate_text(0, 300).title(),
    ]
    expected = {text: [span] for text, span in positive_cases.items()} | {
        text: [] for text in negative_cases
    }
    assert detect_pii_values(spark, list(expected)) == expected


def test_classifier_detects_unknown_names_from_context(spark):
    surnames = [word.title() for word in words(0, 200) if word.isascii()]
    signoffs = [
        f"regards, {given_name.title()} {surname} (sender)"
        for given_name, surname in zip(GIVEN_NAMES.split(), surnames)
    ]
    negative_cases = [
        f"{generate_text(n, 2)} {surnames[n - 1]} {surname} {generate_text(-n, 2)}"
        for n, surname in enumerate(surnames)
    ]
    in_context = "regards, Quux Zorblat (sender)"
    out_of_context = "towards Quux Zorblat again"
    detected = detect_pii_values(
        spark, [*signoffs, *negative_cases, in_context, out_of_context]
    )
    assert (
        detected[in_context] == [("name", "Quux Zorblat")]
        and detected[out_of_context] == []
    )
    assert sum(bool(detected[text]) for text in negative_cases) <= 2


def test_redaction_merges_overlaps_and_keeps_all_other_text(spark):
    expected = {
        "😀 a@b.cd\ufeff and 10.0.0.1": "😀 <EMAIL>\ufeff and <IP>",
        "mail root@10.0.0.1.test, é": "mail <EMAIL>, é",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(table(spark, enumerate(expected)))
    result = redact_personal_data(docs, fit_span_model(docs))
    rows = sorted(result.collect())
    assert [row.text for row in rows] == list(expected.values())
    assert_columns_untouched(result, docs, rows)


def test_empty_table_returns_no_spans(spark):
    assert find_personal_data(table(spark, [])).collect() == []


def test_query_reports_base_spans_and_does_not_flag_plain_prose(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in query_records(data_dir, "FROM documents")
    }
    rows = queries.pii_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base_spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_DETECTORS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
