"""Base spans equal a plain search, and votes add the right ones. All personal data is made up."""

import random
import re

import numpy as np
import pytest

from returnrisk.llm.personal_data import (
    BASE_KINDS,
    estimate_labeler_accuracies,
    find_personal_data,
    fit_span_models,
    redact_personal_data,
)
from returnrisk.llm.personal_labelers import LABELERS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    in_order,
)


def base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    def is_ip(value):
        return all(float(octet) <= 255 for octet in value.split("."))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", ".", is_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", "", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            "+",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, required_char, is_valid) in detectors.items()
        for match in re.finditer(pattern, text if required_char in text else "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = "a@b.c|_|@|.|-| |+|1|0|25|256|007|.1.2|+49 (30) |4111 1111 1111 1111|000000|é|🙂|\n|x"
    texts = [
        *("".join(rng.choices(fragments.split("|"), k=40)) for _ in range(400)),
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0000255.0.0.00",
        "7" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 50_000,
        "1.2.3.4, " * 5000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = [
        (doc_id, [span[:3] for span in spans if span["kind"] in BASE_KINDS])
        for doc_id, spans in find_personal_data(
            make_documents_df(spark, rows)
        ).collect()
    ]
    assert in_order(actual) == in_order(
        (doc_id, base_spans(text or "")) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == set(BASE_KINDS)


def test_redacts_pii_and_preserves_similar_non_pii_text(spark, capsys):
    expected_redactions = {
        "Please call (415) 555-0134 today.": "Please call <local_phone> today.",
        "Her SSN is 219-09-9999.": "Her SSN is <national_id>.",
        "🙂 write to kim [at] example [dot] org": "🙂 write to <spelled_email>",
        "We met Maria Quillfeather and Dr. Oru Vantel.": "We met <name> and Dr. <name>.",
        "Dear John Pember, he lives at 42 Larch Hill Road.": "Dear <name>, he lives at <address>.",
        "+1 (415) 555-0134 or a@example.com": "<phone> or <email>",
        "+378282246310005 is both": "<phone> is both",
    }
    non_pii_texts = [
        "Order 415-555-0134 ships from New Harbor with part number 219-09-9999.",
        "The Robert Hospital says to call 000-000-0000.",
        "Version 1.2.300.4 has the hash ab1234567812345678cd.",
        "",
        None,
    ]
    docs_df = make_documents_df(
        spark, enumerate([*expected_redactions, *non_pii_texts])
    )
    redacted_df = redact_personal_data(docs_df, fit_span_models(docs_df))
    actual = sorted(redacted_df.select("doc_id", "text").collect())
    assert [text for _, text in actual] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]
    assert_columns_pass_through(redacted_df, docs_df)
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    shape = (40_000, len(LABELERS))
    accuracies = np.linspace(0.95, 0.6, len(LABELERS))
    true_labels = rng.choice([-1, 1], (shape[0], 1))
    noisy_labels = np.where(rng.random(shape) < accuracies, true_labels, -true_labels)
    votes = noisy_labels * (rng.random(shape) < 0.6)
    estimated = estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
