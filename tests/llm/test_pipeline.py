"""Tests for the corpus pipeline. All documents, including low-quality text and email addresses, are synthetic."""

import pytest

import corpus_pipeline
from starloom.execution import materialize
from starloom.llm.frames import read_table
from tests.helpers import to_multiset, values
from tests.llm.helpers import generate_text, with_conflicting_columns, write_documents

CLEAN_TEXTS = [
    *(generate_text(n, 80 + n) for n in range(39)),
    generate_text(39, 30_000),
]
REJECTED_TEXTS_BY_STAGE = {
    "quality_classifier": [
        None,
        "",
        *(generate_text(n, 90).replace(" ", "### ") for n in range(50, 62)),
    ],
    "quality_rules": [
        generate_text(70, 20),
        " ".join(word for word in generate_text(71, 900).split() if len(word) > 5),
    ],
    "near_duplicates": [CLEAN_TEXTS[0], f"{CLEAN_TEXTS[1]} more"],
}
PII_TEXT = f"{generate_text(80, 200)} write to ann@example.com today"
TEXTS = [
    *CLEAN_TEXTS,
    PII_TEXT,
    *(text for texts in REJECTED_TEXTS_BY_STAGE.values() for text in texts),
]
LABELS = [(n, int("###" not in text), 0) for n, text in enumerate(TEXTS) if text]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("corpus"), TEXTS, LABELS)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = with_conflicting_columns(
        read_table(spark, folder, "documents"), "kept", "score", "n_words", "spans"
    )
    docs_df = docs_df.unionByName(docs_df.filter("doc_id = 2"))
    expected = [*TEXTS, CLEAN_TEXTS[2]]
    removed_by_stage = REJECTED_TEXTS_BY_STAGE | {
        "near_duplicates": [
            *REJECTED_TEXTS_BY_STAGE["near_duplicates"],
            CLEAN_TEXTS[2],
        ],
        "personal_data": [PII_TEXT],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        for text in removed_by_stage[name]:
            expected.remove(text)
        if name == "personal_data":
            expected.append(PII_TEXT.replace("ann@example.com", "[EMAIL]"))
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(docs_df.select("text", "n_chars", "kept")) == to_multiset(
            (text, len(text), "mine") for text in expected
        )
    assert values(docs_df, "doc_id") == list(range(len(CLEAN_TEXTS) + 1))
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(
        packing_stage(spark, docs_df, folder)
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [("quality_rules", 0), ("near_duplicates", 2), ("personal_data", 2)],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, name, rows):
    folder = write_documents(tmp_path, [None, ""])
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, read_table(spark, folder, "documents"), folder).collect())
        == rows
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
