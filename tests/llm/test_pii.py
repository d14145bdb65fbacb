"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import pii, queries
from starloom.llm.pii.field import ConditionalRandomField, Graph
from starloom.llm.pii.jobs import SPANS_SCHEMA
from starloom.llm.pii.patterns import find_patterns
from starloom.llm.pii.planting import generate_synthetic_examples
from starloom.llm.pii.tagger import Tagger, train
from tests.helpers import create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_documents,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_TEXT = "😀 é ann.lee@mail.example.com, 10.0.0.255 256.1.1.1, 4111 1111 1111 1111, +1 (555) 010-0199, +12 345"


def brute_force_pii_spans(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", matched_text))]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]


def extract_pii(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.spans(pa.array(["Other text.", text]))[1]
    ]


@pytest.fixture(scope="module")
def tagger():
    return train(
        generate_synthetic_examples(
            [generate_text(seed, 150) for seed in range(50)], 600
        )
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ ()10",
                "255.",
                "256",
                "0001.",
                "b@c.d",
                "4111111111111111",
                "+49301234",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=1000)
def test_find_patterns_matches_reference_regexes(fragments):
    assert find_patterns("".join(fragments)) == brute_force_pii_spans(
        "".join(fragments)
    )


def test_report_matches_brute_force_and_adds_only_secrets(
    spark, small_folder, tmp_path
):
    texts = [
        *read_column(small_folder, "documents", "text"),
        *EDGE_CASE_TEXTS,
        PII_TEXT,
        f"{generate_text(1, 100_000)} {PII_TEXT}",
    ]
    for text, row in zip(
        texts,
        collect_sorted(queries.personal_data(spark, write_documents(tmp_path, texts))),
        strict=True,
    ):
        base_spans = brute_force_pii_spans(text)
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', text or "")
        ]
        serialized_spans = [
            ":".join(map(str, span)) for span in base_spans + secret_spans
        ]
        assert row[1:5] == tuple(
            sum(kind == span[0] for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(serialized_spans[: len(base_spans)]).encode()
            ).hexdigest()
        )
        assert row.spans == ",".join(serialized_spans)


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    text = f"we saw Dr. Élise Moreau today. {generate_text(3, 5_000)} then Moreau left for Lisbon with Élise."
    assert extract_pii(tagger, text) == [
        ("name", "Élise Moreau"),
        ("name", "Moreau"),
        ("name", "Élise"),
    ]
    assert extract_pii(tagger, text.replace("Dr. ", "")) == []
    linear_chain_weights = (
        tagger.field.pairwise * np.array([1, 0, 0], np.float32)[:, None, None]
    )
    assert ("name", "Moreau") not in extract_pii(
        Tagger(ConditionalRandomField(tagger.field.unary, linear_chain_weights)), text
    )


def test_labels_propagate_only_to_similar_mentions(tagger):
    text = f"ask Frau Müller first. {generate_text(4, 500)} then Muller said that Müllers and MÜLLER’s plan suits Miller."
    assert extract_pii(tagger, text) == [
        ("name", variant) for variant in ("Müller", "Muller", "Müllers", "MÜLLER")
    ]
    assert extract_pii(tagger, text.replace("Frau ", "")) == []


@pytest.mark.parametrize(
    ("prefix", "length"), [("AKIA", 16), ("AIza", 35), ("ghp_", 36), ("xoxb-12-", 24)]
)
def test_detects_access_keys_without_context_cue_and_ignores_other_codes(
    tagger, prefix, length
):
    key_body = ("X7" * length)[:length]
    assert extract_pii(tagger, f"we ran it with {prefix}{key_body}. It worked") == [
        ("secret", prefix + key_body)
    ]
    assert (
        extract_pii(
            tagger, f"we ran it with PART{key_body} and sk-learn-for-absolute-beginners"
        )
        == []
    )


def test_labels_every_mention_of_frequently_repeated_name(tagger):
    assert (
        extract_pii(tagger, "ask Mrs Okafor" + " and Okafor" * 500)
        == [("name", "Okafor")] * 501
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "set password: tulip7 and later type tulip7 again",
            [("secret", "tulip7")] * 2,
        ),
        ("the username=jdoe belongs to jdoe", [("handle", "jdoe")] * 2),
        ("my passport AB12345678 expired", [("number", "AB12345678")]),
        (
            "write to ann.lee@example.com or call Lee",
            [("email", "ann.lee@example.com"), ("name", "Lee")],
        ),
        ("under the MIT License the user may order item 9807915762804491", []),
    ],
)
def test_detects_pii_types(tagger, text, expected):
    assert extract_pii(tagger, text) == expected


def test_held_out_accuracy_of_tagger_trained_on_annotations(spark):
    examples = generate_synthetic_examples(
        [generate_text(seed, 150) for seed in range(40)], 700, seed=1
    )
    tagger = pii.fit_tagger(
        create_df(
            spark, f"text string, spans {SPANS_SCHEMA}", [*examples[:500], (None, None)]
        )
    )
    spans_per_doc = tagger.spans(pa.array([text for text, _ in examples[500:]]))
    predicted = {
        (n, span)
        for n, spans in enumerate(spans_per_doc)
        for span in spans
        if span.kind not in REFERENCE_PATTERNS
    }
    expected = {
        (n, span) for n, (_, spans) in enumerate(examples[500:]) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    nodes = np.arange(5)
    crf = ConditionalRandomField(
        rng.normal(size=(3, 5)), 0.5 * rng.normal(size=(1, 3, 3))
    )
    unnormalized_marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        score = (
            crf.unary[labels, nodes].sum()
            + crf.pairwise[0, labels, np.roll(labels, 1)].sum()
        )
        unnormalized_marginals[labels, nodes] += np.exp(score)
    beliefs, _ = crf.beliefs(
        Graph(nodes[None], [nodes], [np.roll(nodes, 1)], [np.ones(5)])
    )
    assert np.allclose(
        beliefs, unnormalized_marginals / unnormalized_marginals.sum(axis=0), atol=0.01
    )


def test_redaction_changes_only_pii(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        f"{'a' * 300_000}@ {'1' * 300_000}.1.1.1",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_texts, "to a@10.0.0.1 from +1 555 010 0199."]), "spans"
    )
    rows = collect_sorted(pii.redact(docs_df, tagger))
    assert [row.text for row in rows] == [*clean_texts, "to [EMAIL] from [PHONE]."]
    assert {row.spans for row in rows} == {"mine"}
    assert pii.find_spans(docs_df, tagger).columns == docs_df.columns


def test_empty_input(spark, tmp_path):
    assert queries.personal_data(spark, write_documents(tmp_path, [])).collect() == []
