import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import licenses, queries
from starloom.llm.license_signatures import SIGNATURES, Signature
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_documents,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
    "GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "agpl-3.0,gpl",
    "either the GNU GPL v2 or LGPL-3.0-or-later": "gpl-2.0,lgpl-3.0",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "a Creative Commons Attribution-NonCommercial-NoDerivatives license": "cc-by-nc-nd",
    "see https://creativecommons.org/licenses/by/4.0/": "cc-by",
    "the 3-Clause BSD License": "bsd-3-clause",
    "subject to the Mozilla Public License, v. 2.0. If a copy": "mpl-2.0",
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": "mit",
    "© 2020. Tous droits réservés.": "all-rights-reserved",
    "submit license forms; er kommt mit Lizenz; some artistic license; cc by mail": "",
}


def brute_force(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_scan_matches_brute_force_and_reports_most_specific_license(
    spark, small_folder, tmp_path
):
    edge_cases = [
        "MIT_license mit license mit licenses émit license",
        "mit",
        "license",
        "mit license " * 20_000,
    ]
    long_text = f"{generate_text(1, 100_000)} General\nPublic-License"
    texts = [
        *NOTICES,
        *read_column(small_folder, "documents", "text"),
        *EDGE_CASE_TEXTS,
        *edge_cases,
        long_text,
    ]
    rows = collect_sorted(queries.license_scan(spark, write_documents(tmp_path, texts)))
    assert [row[1:6] for row in rows] == list(map(brute_force, texts))
    assert {notice: row.labels for notice, row in zip(NOTICES, rows)} == NOTICES
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_every_signature_pattern_contains_its_keyword():
    assert len(SIGNATURES) > 200
    assert [
        signature
        for signature in SIGNATURES
        if signature.keyword not in signature.pattern
    ] == []


@pytest.mark.parametrize("signature", SIGNATURES, ids=lambda signature: signature.label)
@given(data=st.data())
@settings(deadline=None, database=None, derandomize=True, max_examples=8)
def test_keyword_prefilter_has_no_false_negatives(signature, data):
    simplified_pattern = (
        signature.pattern.replace(r"\S", "[a-z]")
        .replace(r"\d", "[0-9]")
        .replace(r"\w", "[a-z]")
    )
    # Convert positive lookarounds to non-capturing groups so the generated phrase includes the required context.
    phrase = data.draw(
        st.from_regex(re.sub(r"\(\?<?=", "(?:", simplified_pattern), fullmatch=True)
    )
    line = f" note {phrase} "
    first_word = line.count(
        " ", 0, re.search(f" (?:{signature.pattern}) ", line).start()
    )
    (result,) = licenses._Scanner([signature])(
        pa.array([f"Note:\n{phrase.replace(' ', ', ')}."])
    ).to_pylist()
    assert [(hit["label"], hit["first_word"]) for hit in result["detections"][:1]] == [
        (signature.label, first_word)
    ]


@given(st.sets(st.tuples(st.integers(0, 6), st.integers(1, 4), st.integers(0, 5))))
@settings(deadline=None, database=None)
def test_suppress_contained_matches_brute_force(match_specs):
    signatures = [
        Signature("", "", "", signature_id // 2, 1.0, pinned=signature_id == 1)
        for signature_id in range(6)
    ]
    matches = [
        licenses.Match(start, start + length, signature_id)
        for start, length, signature_id in match_specs
    ]

    def suppresses(outer, inner):
        priorities = [
            (match.number // 2, match.end - match.first, -match.number)
            for match in (outer, inner)
        ]
        return (
            outer.first <= inner.first
            and inner.end <= outer.end
            and priorities[0] > priorities[1]
        )

    expected = {
        match
        for match in matches
        if match.number == 1 or not any(suppresses(other, match) for other in matches)
    }
    assert set(licenses.suppress_contained(matches, signatures)) == expected


def test_handles_custom_signatures_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["Under the Acme Terms v7."]), "found", "n_words"
    )
    (row,) = licenses.scan(
        docs_df, [Signature("acme", "acme", r"acme terms v\d", 1, 0.5)]
    ).collect()
    assert (row.found, row.n_words, row.detections) == (
        "mine",
        5,
        [("acme", 2, 5, 0.5, False)],
    )


def test_empty_input(spark):
    assert licenses.scan(documents(spark, [])).collect() == []
