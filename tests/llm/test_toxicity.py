import zlib

import numpy as np
import pytest

from starloom.llm import queries, toxicity
from starloom.llm.frames import read_table
from tests.helpers import to_multiset, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

# Synthetic insults used as test data.
TOXIC_WORDS = ("Grubworm!", "snotling", "blörg")
TEXTS = [
    f"{generate_text(n, 60)} {TOXIC_WORDS[n % 3] * (n % 5 == 0)}" for n in range(600)
]


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder)
    assert (
        scored_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(held_out_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_detects_unlabeled_toxic_texts_from_few_positive_examples(spark):
    positives_df = create_df(
        spark, "doc_id bigint", [*range(0, 200, 5), 0, None, 10**6]
    )
    model = toxicity.fit(
        documents(spark, TEXTS), positives_df, prior=0.2, max_unlabelled=400
    )
    texts = [*TEXTS, f"{'fine words ' * 200_000} SNOTLING", *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        toxicity.score(
            with_conflicting_columns(documents(spark, texts), "score"), model
        )
    )
    assert [row.predicted for row in rows] == [
        *(int(n % 5 == 0) for n in range(600)),
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert all(0 <= row.score <= 1 and row.words == "mine" for row in rows)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip):
        labels = [
            (n, 1, int(n % 5 == 0) ^ (flip and zlib.crc32(str(n).encode()) % 5 == 0))
            for n in range(300)
        ]
        return to_multiset(
            queries.toxicity_scores(
                spark, write_documents(tmp_path_factory.mktemp("fold"), TEXTS, labels)
            )
        )

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_estimated_risk_on_clean_texts_stays_non_negative():
    one_hot_indices = np.arange(100)
    is_toxic = np.arange(100) < 20
    weights, bias = toxicity.minimize_risk(
        one_hot_indices, one_hot_indices, is_toxic, 100, 0.3, sparsity=0
    )
    losses = np.logaddexp(0, weights + bias)
    assert losses[~is_toxic].mean() - 0.3 * losses[is_toxic].mean() > -0.01


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_score_falls_back_to_prior_without_positive_examples(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = toxicity.score(
        docs_df, toxicity.fit(docs_df, docs_df.limit(0), prior=0.1)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.1] * len(texts)
    )


def test_score_is_constant_without_informative_terms(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert (
        len(
            {
                row.score
                for row in toxicity.score(
                    docs_df, toxicity.fit(docs_df, docs_df.limit(2), 0.1)
                ).collect()
            }
        )
        == 1
    )
