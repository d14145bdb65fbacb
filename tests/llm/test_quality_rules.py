import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starloom.llm import quality_rules, queries
from starloom.llm.quality_rules import (
    apply_rules,
    fit_references,
    jensen_shannon_distance,
)
from tests.helpers import create_df, get_physical_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_documents,
)

CLEAN_TEXTS = [generate_text(seed, 60 + 20 * seed) for seed in range(30)]
# Synthetic low-quality texts: all caps, symbol noise, a navigation menu, numbers only, and no stop words.
LOW_QUALITY_TEXTS = [
    generate_text(1, 300).upper(),
    generate_text(2, 300).replace(" ", "### "),
    generate_text(3, 300).replace(" ", " | "),
    " ".join(str(7919 * n) for n in range(300)),
    " ".join(word for word in generate_text(4, 900).split() if len(word) > 5),
]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_brute_force_on_sample_edge_case_and_long_texts(
    any_spark, small_folder, tmp_path
):
    half_repeated = "x " * 25 + " ".join(f"w{n}" for n in range(25))
    texts = [
        *read_column(small_folder, "documents", "text"),
        *EDGE_CASE_TEXTS,
        half_repeated,
        generate_text(1, 40_000) * 3,
    ]
    report_df = queries.divergence_rules(any_spark, write_documents(tmp_path, texts))
    assert [dtype for _, dtype in report_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    rows = collect_sorted(report_df)
    assert [row[1:7] for row in rows] == list(map(brute_force, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
        (None, [1.0]),
    ]
    distributions_df = create_df(spark, "p array<double>, q array<double>", pairs)
    distances = [
        row[0]
        for row in distributions_df.select(
            jensen_shannon_distance(col("p"), col("q"))
        ).collect()
    ]
    assert distances == [
        1,
        0,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_rejects_only_low_quality_texts_even_when_their_duplicates_dominate(spark):
    rows = collect_sorted(
        apply_rules(
            documents(
                spark, [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *LOW_QUALITY_TEXTS[:1] * 100]
            )
        )
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(CLEAN_TEXTS) + [False] * (
        len(LOW_QUALITY_TEXTS) + 100
    )


def test_stop_word_matching_ignores_case_and_punctuation(spark):
    # Synthetic text with deliberately varied case and punctuation.
    words = re.findall(r"[^\W\d_]+", generate_text(5, 200).lower())
    formatters = [
        str,
        str.upper,
        *(
            template.format
            for template in ("{}?", "{}:", '"{}"', "({}),", "«{}»", "{}...")
        ),
    ]
    texts = [" ".join(map(formatter, words)) for formatter in formatters]
    rows = collect_sorted(
        apply_rules(
            documents(spark, texts), fit_references(documents(spark, CLEAN_TEXTS))
        )
    )
    assert [row.word_distance for row in rows] == [
        pytest.approx(rows[0].word_distance)
    ] * len(texts)


def test_word_distribution_sums_to_one_with_hyphenated_stop_words(spark):
    rules = quality_rules.Rules(min_reference_texts=1)
    distribution = fit_references(documents(spark, ["of-the " * 60]), rules)["en"].words
    assert (distribution[:2], sum(distribution)) == ([0.5, 0.5], 1)


def test_rejects_short_menu_and_number_heavy_text_but_allows_a_few_long_numbers(spark):
    # Synthetic navigation menu and card numbers.
    words = generate_text(6, 60).split()
    menu = " | ".join(" ".join(words[start : start + 2]) for start in range(0, 60, 2))
    texts_with_numbers = [
        " ".join(words + [str(4000_0000_0000_0000 + n) for n in range(count)])
        for count in (4, 12)
    ]
    rows = collect_sorted(
        apply_rules(
            documents(spark, [menu, *texts_with_numbers]),
            fit_references(documents(spark, CLEAN_TEXTS)),
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, False),
        (False, True),
        (False, False),
    ]


def test_handles_null_mislabeled_and_unsupported_languages_and_short_texts(spark):
    german_texts = [generate_text(seed, 200, "de") for seed in range(20)]
    references = fit_references(documents(spark, CLEAN_TEXTS + german_texts, lang=None))
    assert set(references) == {"en", "de"}
    rows = [
        (0, german_texts[0], None),
        (1, german_texts[0], "en"),
        (2, LOW_QUALITY_TEXTS[0], "fi"),
        (3, generate_text(0, 49), "en"),
    ]
    result_rows = collect_sorted(
        apply_rules(
            create_df(spark, "doc_id int, text string, lang string", rows), references
        )
    )
    assert [
        (row.reference_lang, row.word_distance is None, row.kept) for row in result_rows
    ] == [
        ("de", False, True),
        ("de", False, True),
        (None, True, True),
        ("en", True, False),
    ]


def test_apply_rules_avoids_python_udfs_and_shuffles_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, CLEAN_TEXTS), "kept", "lines")
    filtered_df = apply_rules(docs_df).filter("kept")
    assert not re.search("Python|Exchange", get_physical_plan(filtered_df))
    assert sorted(filtered_df.columns) == sorted(
        {*docs_df.columns, *quality_rules.RESULT_COLUMNS}
    )
    assert {
        (row.words, row.row, row["a.b"], row.kept) for row in filtered_df.collect()
    } == {("mine", "mine", "mine", True)}
    assert len(filtered_df.select("doc_id", "lang", "n_words").collect()) == len(
        CLEAN_TEXTS
    )


def test_single_pass_report_matches_two_pass_apply_rules(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *EDGE_CASE_TEXTS]),
        "kept",
        "word_shares",
    )
    docs_df = docs_df.unionByName(docs_df.filter("doc_id = 0"))
    expected = collect_sorted(
        apply_rules(docs_df).select("doc_id", *quality_rules.RESULT_COLUMNS)
    )
    assert list(map(tuple, collect_sorted(quality_rules.report(docs_df)))) == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_empty_input(spark):
    assert apply_rules(documents(spark, [])).collect() == []
    assert quality_rules.report(documents(spark, [])).collect() == []
