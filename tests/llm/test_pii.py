"""Test PII detection: exact results for the strict rules, and model accuracy on unseen text.

Every address and number in this file is synthetic test data.
"""

import hashlib
import re
from itertools import combinations, compress, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    read_table_rows,
)
from tiecast.llm import queries
from tiecast.llm.boosting import BoostedTrees, Calibration
from tiecast.llm.pii import _select_spans, fit_span_model, redact_personal_data
from tiecast.llm.pii_candidates import KINDS, Span, find_strict_spans
from tiecast.llm.pii_examples import generate_synthetic_examples

PII_CASES = {
    "😀 write to jo.doe@example.org, or 10.0.0.255": "😀 write to [EMAIL], or [IP]",
    "pay with 4111 1111 1111 1111 today": "pay with [CARD] today",
    "she typed 4111 1111 1111 1112 by mistake": "she typed [CARD] by mistake",
    "use 4111111111111112 5500000000000005 or cash": "use [CARD] [CARD] or cash",
    "dial +1 (202) 555-0143 now": "dial [PHONE] now",
    "our office is on (202) 555-0143, weekdays": "our office is on [PHONE], weekdays",
    "Tel: 2025550143": "Tel: [PHONE]",
    "appelez le 01 99 00 12 34 demain": "appelez le [PHONE] demain",
    "ask jo [at] example [dot] org about it": "ask [EMAIL] about it",
    "seen from 2001:db8:85a3::7334 twice": "seen from [IP] twice",
    "tel 00 33 1 99 00 12 34": "tel [PHONE]",
    f"to {'é' * 90} [at] {'a.' * 12}org now": "to [EMAIL] now",
    "Überweisung an DE89 3704 0044 0532 0130 00 bitte": "Überweisung an [ACCOUNT] bitte",
    "IBAN NL91ABNA0417164300.": "IBAN [ACCOUNT].",
    "her number, 987-65-4321, was leaked": "her number, [ACCOUNT], was leaked",
    "my password is Tr0ub4dor&3 by the way": "my password is [SECRET] by the way",
    'API_KEY="c2Vj7mV0LXRo9W5nLWZ4ci10ZXN0cw"': 'API_KEY="[SECRET]"',
}
NON_PII_TEXTS = [
    "order 2025550143 was shipped on 2024-03-15 at 12:30:45",
    "version 3.12.1 costs 1 250 000 crowns",
    "from 1990-2005 pi stayed 3.14159265",
    "ISBN 978-3-161-48410-0",
    "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 by me @ home",
    "the key point is that a secret stays secret",
]

CANDIDATE = st.tuples(
    st.integers(0, 20), st.integers(1, 8), st.sampled_from([0.6, 0.9])
)

# Matches the card numbers, phone numbers and access tokens in the sample documents.
SAMPLE_PII_PATTERN = re.compile(
    r"\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b[0-9A-Fa-f]{40}\b"
)


def brute_force(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(value):
        doubled = (
            str(int(d) * (1 + i % 2))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(map(int, "".join(doubled))) % 10 == 0

    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda v: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda v: max(map(int, v.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda v: 14 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(v),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda v: 10 <= len(extract_digits(v)) <= 15,
    }
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, assign_random_ids([TextGenerator(11).prose(8), *EDGE_CASE_TEXTS])
    )
    return fit_span_model(generate_synthetic_examples(docs))


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@._+- (é0", "1.", "255.", "256", "0000000", "b.c", "x@y"])
    )
)
def test_strict_rules_match_reference_regexes(parts):
    assert find_strict_spans("".join(parts)) == brute_force("".join(parts))


def test_redacts_unseen_and_edge_case_rows(spark, model):
    long_texts = ["7" * 300_000, "a" * 300_000 + "@", "a." * 100_000, "1:" * 100_000]
    cases = [
        *PII_CASES.items(),
        *(
            (text, text or "")
            for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, *long_texts]
        ),
    ]
    cases = [
        *((i, *case) for i, case in enumerate(cases)),
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    result = redact_personal_data(
        create_documents_df(spark, [case[:2] for case in cases]), model
    )
    assert rows(result, "doc_id", "redacted") == sort_rows(
        (i, text) for i, _, text in cases
    )


def test_held_out_precision_and_recall(spark, model):
    docs = create_documents_df(spark, [(1, TextGenerator(12).prose(3))])
    examples = generate_synthetic_examples(docs, n_examples=10_000).tail(2_000)
    predictions = model.find([example.text for example in examples])
    true_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    is_strict_by_span = {
        (i, span["kind"], span["start"], span["end"]): span["strict"]
        for i, spans in enumerate(predictions)
        for span in spans
    }
    model_spans = {
        span for span, is_strict in is_strict_by_span.items() if not is_strict
    }
    assert len(true_spans & is_strict_by_span.keys()) >= 0.98 * len(true_spans)
    assert (
        len(true_spans & model_spans) >= 0.98 * len(model_spans) > 0.5 * len(true_spans)
    )


@given(st.sets(CANDIDATE, max_size=7))
def test_selects_highest_ranked_non_overlapping_spans(candidates):
    text = "see 10.0.0.1 and nothing more"
    ranked = sorted(candidates, key=lambda c: (-c[2], -c[1], c[0]))
    offset_sets = [set(range(start, start + length)) for start, length, _ in ranked]
    subsets = (
        list(compress(offset_sets, mask))
        for mask in product([1, 0], repeat=len(offset_sets))
    )
    best_subset = next(
        spans for spans in subsets if not any(a & b for a, b in combinations(spans, 2))
    )
    model_spans = [span for span in best_subset if not span <= set(range(4, 12))]
    selected = _select_spans(
        text, [(p, Span(start, 3, start + length)) for start, length, p in candidates]
    )
    expected = [
        (4, 12, True),
        *((min(span), max(span) + 1, False) for span in model_spans),
    ]
    assert sorted((s["start"], s["end"], s["strict"]) for s in selected) == sorted(
        expected
    )


def test_empty_tables(spark, model):
    assert redact_personal_data(create_documents_df(spark, []), model).count() == 0
    assert (
        generate_synthetic_examples(
            create_documents_df(spark, []), n_examples=5
        ).count()
        == 5
    )
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(create_df(spark, "text string, spans array<string>", []))


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (9_000, 3))
    true_probs = np.where((x[:, 0] > 0.3) & (x[:, 1] < 0), 0.9, 0.2)
    y = rng.random(len(x)) < true_probs
    trees = BoostedTrees.fit(x[:5_000], y[:5_000], n_trees=15, depth=2)
    calibration = Calibration.fit(trees.margins(x[5_000:7_000]), y[5_000:7_000])
    predicted_probs = calibration.probabilities(trees.margins(x[7_000:]))
    assert np.abs(predicted_probs - true_probs[7_000:]).mean() < 0.05


@parametrize_analyses(queries.personal_data_spans, on=["medium"])
def test_sample_data(result, data_dir):
    texts = read_table_rows(data_dir, "documents", "text")
    for (text,), (_, *counts, digest, spans, _) in zip(
        texts, rows(result), strict=True
    ):
        strict_spans = brute_force(text)
        formatted_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in strict_spans
        ]
        assert counts == [
            sum(span[1] == kind for span in strict_spans) for kind in range(4)
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
        for model_span in set(spans.split(",")) - {"", *formatted_spans}:
            _, start, end = model_span.split(":")
            assert SAMPLE_PII_PATTERN.fullmatch(text[int(start) : int(end)])


@parametrize_analyses(queries.personal_data_spans, on=["medium"])
def test_recall_on_pii_not_generated_for_training(result, data_dir):
    is_redacted = []
    for (text,), (*_, spans, _) in zip(
        read_table_rows(data_dir, "documents", "text"), rows(result)
    ):
        strict_spans = {(start, end) for start, _, end in brute_force(text)}
        missed_by_rules = [
            m.span()
            for m in SAMPLE_PII_PATTERN.finditer(text)
            if m.span() not in strict_spans
        ]
        is_redacted += [
            f":{start}:{end}," in f"{spans}," for start, end in missed_by_rules
        ]
    assert len(is_redacted) > 20 and np.mean(is_redacted) >= 0.9
