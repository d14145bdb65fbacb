"""Test helpers for generating synthetic text and writing it to Parquet tables."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.llm.quality_rules import COMMON_WORDS
from tests.helpers import create_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()

# Synthetic edge cases: empty or blank text, irregular whitespace, duplicates and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "  two\twords  ",
    "a b c a b c a b",
    "same line\n\nsame line\n \n \nsame line\r\nother",
    "no\u00a0break\u2003em\x1cseparator\x85next\x00nul",
    "ΟΔΟΣ İstanbul straße e\u0301 😀😀 漢字かな",
    "# * $ % & | < > it's 12,345.6",
    "<|endoftext|>x <|startoftext|> </w>",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences, drawing about a third of the words from the language's common words."""
    rng, words = random.Random(seed), []
    common_words = COMMON_WORDS[lang]
    for i in range(n_words):
        if rng.random() < 0.33:
            (word,) = rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        words.append(
            word.title() if i % 11 == 0 else f"{word}." if i % 11 == 10 else word
        )
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str | None = "en"
) -> DataFrame:
    return create_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(i, text, lang) for i, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "mine" for ``names`` and for the names operators use internally, to test for collisions."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "aside_0", "id", "words", "a.b", *names)}
    )


def write_table(folder: Path, name: str, columns: dict[str, pa.Array]) -> str:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_documents(
    folder: Path, texts: Sequence[str | None], labels: Sequence[tuple] = ()
) -> str:
    """Write the ``documents`` table (IDs from 0) and the ``labels`` table from (id, quality, toxic) tuples."""
    ids, quality, toxic = zip(*labels) if labels else ((), (), ())
    label_columns = {
        "quality": pa.array(quality, pa.int32()),
        "toxic": pa.array(toxic, pa.int32()),
    }
    write_table(
        folder, "labels", {"doc_id": pa.array(ids, pa.int64()), **label_columns}
    )
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if i % 7 == 3 else "en" for i in range(len(texts))], pa.string()
        ),
        "source": pa.array(
            [None if i % 9 == 4 else f"site{i % 3}" for i in range(len(texts))],
            pa.string(),
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return write_table(folder, "documents", columns)


def read_column(folder: str, table: str, column: str) -> list:
    return pq.read_table(f"{folder}/{table}.parquet")[column].to_pylist()


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
