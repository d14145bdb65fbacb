import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import quality_classifier, queries
from starloom.llm.frames import read_table
from starloom.llm.quality_classifier import (
    fit_site_priors,
    parse_site,
    with_posterior,
    with_text_probability,
)
from tests.helpers import to_multiset, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

SCORED_SCHEMA = "n int, host string, section string, text_chance double"


def site_columns():
    return col("host"), col("section")


def test_held_out_accuracy_on_sample_tables(spark, medium_folder):
    held_out_df = queries.quality_posteriors(spark, medium_folder).filter("held_out")
    confusion_matrix = to_multiset(
        held_out_df.join(read_table(spark, medium_folder, "labels"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_uncertain_scores_shift_toward_site_prior_weighted_by_evidence(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("starloom.llm.frames.MAX_BROADCAST_BYTES", 0)
    sites = [("good", "a"), ("bad", "a"), ("mixed", "news"), ("mixed", None)]
    sites += [("sparse", "a"), ("new", "a"), (None, "a")]
    site_stats = zip(
        sites, (0.95, 0.05, 0.9, 0.1, 0.95, 0, 0.95), (300, 100, 50, 50, 1, 0, 50)
    )
    rows = [(n, *site, 0.5) for n, site in enumerate(sites)] + [(7, "bad", "a", 0.9999)]
    rows += [
        (99, *site, probability)
        for site, probability, count in site_stats
        for _ in range(count)
    ]
    scored_rows = collect_sorted(
        with_posterior(
            with_conflicting_columns(
                create_df(cluster_like, SCORED_SCHEMA, rows), "size", "score"
            ),
            *site_columns(),
        )
    )
    (
        good_host,
        bad_host,
        news_section,
        null_section,
        sparse_host,
        new_host,
        null_host,
        high_confidence,
    ) = (row.score for row in scored_rows[:8])
    assert bad_host < null_section < 0.5 < sparse_host < news_section < good_host
    assert new_host == pytest.approx(0.5) == null_host
    assert high_confidence > 0.5
    assert len(scored_rows) == len(rows) and {row.size for row in scored_rows} == {
        "mine"
    }


@pytest.mark.parametrize(
    ("strength", "least", "most"), [(10, 8, 12.5), (10**9, 300, 10**6)]
)
def test_estimates_prior_strength_from_between_host_variance(
    spark, strength, least, most
):
    rng = np.random.default_rng(0)
    positive_rates = rng.beta(0.7 * strength, 0.3 * strength, 800)
    rows = [
        (0, f"host{n}", None, float(rng.random() < rate))
        for n, rate in enumerate(positive_rates)
        for _ in range(30)
    ]
    priors = fit_site_priors(create_df(spark, SCORED_SCHEMA, rows), *site_columns())
    assert priors.corpus_share == pytest.approx(0.7, abs=0.02)
    assert least < priors.host_strength <= most


def test_parses_host_and_section_from_url(spark):
    urls_df = create_df(
        spark,
        "url string",
        ["https://WWW.Example.org:8/blog/1?x=/y", "example.org?q", "books", None],
    )
    assert to_multiset(
        urls_df.select(*parse_site(col("url"), lit("all")))
    ) == to_multiset(
        [
            ("example.org", "blog"),
            ("example.org", "all"),
            ("books", "all"),
            (None, "all"),
        ]
    )


def test_handles_invalid_labels_and_edge_case_texts(spark):
    # Every fourth text is deliberately corrupted.
    docs_df = documents(
        spark,
        [
            generate_text(n, 20 + n).replace(" ", "$$$ " if n % 4 == 0 else " ")
            for n in range(200)
        ],
    )
    labels = [
        *((n, int(n % 4 > 0)) for n in range(150)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = quality_classifier.fit(
        docs_df,
        create_df(spark, "doc_id bigint, quality int", labels),
        max_examples=100,
    )
    assert [
        row.text_chance > 0.5
        for row in collect_sorted(with_text_probability(docs_df, model))
    ] == [n % 4 > 0 for n in range(200)]
    edge_case_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(0, 200_000)])
    probabilities = [
        row.text_chance
        for row in collect_sorted(with_text_probability(edge_case_df, model))
    ]
    assert (
        probabilities[:3] == [0, 0, 0]
        and probabilities[3] == probabilities[4]
        and probabilities[-1] > 0.5
    )
    assert all(0 <= probability <= 1 for probability in probabilities)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_non_blank_texts_when_no_labels_exist(spark, tmp_path, texts):
    rows = collect_sorted(
        queries.quality_posteriors(spark, write_documents(tmp_path, texts))
    )
    assert [row.kept for row in rows] == [bool(text and text.strip()) for text in texts]
