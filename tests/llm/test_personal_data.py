"""Test rule-based PII spans against reference regexes, and model-based spans on synthetic cases.

All names, addresses, numbers and keys here are made up for the test.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from spokewise.llm import queries
from spokewise.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)

MASKING_CASES = {
    "🚲 write to ann.b@mail.example.org, please": "🚲 write to <EMAIL>, please",
    "﻿from 203.0.113.9﻿ or +34 600 11 22 33": "﻿from <IP>﻿ or <PHONE>",
    "paid with 4111 1111 1111 1111": "paid with <CARD>",
    "mistyped card 4929 5813 7206 4412": "mistyped card <CARD>",
    "root@10.0.0.1 logged in": "<EMAIL> logged in",
    "call me on (212) 555-0187 today": "call me on <PHONE> today",
    "her SSN is 536-90-4399.": "her SSN is <SSN>.",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN <IBAN>",
    'token = "9f8a7c6d5e4b3a29180f7e6d5c4b3a21"': 'token = "<SECRET>"',
    "he lives at 42 Maple Street now": "he lives at <ADDRESS> now",
    "Dear Maria Ortega, thanks": "Dear <NAME>, thanks",
    "as Zorblat Quux said": "as <NAME> said",
}
NON_PII_TEXTS = [
    "commit 9f8a7c6d5e4b3a29180f7e6d5c4b3a2118d0c4aa fixed it",
    "version 10.300.4.1 is out",
    "ISBN 978-3-16-148410-0",
    "order 8203 9915 2746 0183 has left",
    "the Retiro Park is in Central Madrid",
    "Ha Ha Ha Ha",
]


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        make_documents(
            spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 5)
        )
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(11)
    fragments = [
        *"0125 .-+@(_é🚲",
        "a.b",
        "@c.d",
        "255.",
        "1.20.3.",
        "256",
        "0009",
        "+1 ",
        "55501",
    ]
    fragments.append("4111111111111111")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    results = collect_by_id(
        find_personal_data(
            make_documents(spark, enumerate(texts + EDGE_CASE_TEXTS)), model
        )
    )
    kinds = set()
    for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS):
        spans = [span[:3] for span in results[doc_id].spans if span.certain]
        assert spans == expected_pii_spans(text), text
        kinds.update(span[0] for span in spans)
    assert kinds == RULES.keys()


def test_masking_replaces_only_pii(spark, model):
    unchanged = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, "1 " * 100_000, "a" * 200_000 + "@"]
    cases = [*MASKING_CASES.items(), *zip(unchanged, unchanged)]
    cases.append(("é a@b.cd" * 20_000, "é <EMAIL>" * 20_000))
    docs = with_clashing_columns(
        make_documents(spark, ((None, text) for text, _ in cases)), "spans"
    )
    masked = mask_personal_data(docs, model)
    assert masked.collect() == [(None, expected, "mine") for _, expected in cases]
    plan = masked._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_query_matches_reference_regexes_and_detects_secrets(
    spark, sample_dir, sample_texts
):
    results = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for doc_id, text in sample_texts:
        row, spans = results[doc_id], expected_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") >= text.lower().count('token = "')
        assert not row.spans or re.search("[0-9@]", text)


def test_reliabilities_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts)[0] == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_model_fit_on_empty_table_finds_only_rule_based_spans(spark):
    model = fit_span_model(make_documents(spark, []))
    docs = make_documents(spark, [(1, "Dear Maria Ortega, a@b.cd")])
    assert [span.kind for span in find_personal_data(docs, model).first().spans] == [
        "email"
    ]
