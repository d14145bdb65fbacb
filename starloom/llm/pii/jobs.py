"""DataFrame jobs that train the tagger and detect and redact PII. No text is shuffled."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, isnotnull, octet_length, when

from starloom.functions.columns import named
from starloom.llm.batches import make_batch_udf, to_python_values
from starloom.llm.frames import bounded_sample, text_or_empty
from starloom.llm.pii.patterns import Span
from starloom.llm.pii.planting import generate_synthetic_examples
from starloom.llm.pii.tagger import Tagger, train

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def fit_tagger(
    labelled_docs: DataFrame,
    max_examples: int = 2_000,
    text: str = "text",
    spans: str = "spans",
) -> Tagger:
    """Train a tagger on at most ``max_examples`` texts annotated with ``spans``. Null spans are treated as empty."""
    examples = labelled_docs.select(
        text_or_empty(text).alias("text"), array_compact(named(spans)).alias("spans")
    )
    return train(
        [
            (row.text, row.spans or [])
            for row in bounded_sample(examples, "text", max_examples).collect()
        ]
    )


def self_trained_tagger(
    docs: DataFrame,
    max_examples: int = 600,
    max_example_bytes: int = 20_000,
    text: str = "text",
) -> Tagger:
    """Train a tagger without annotations by injecting synthetic PII into at most ``max_examples`` texts of ``docs``.

    Capitalized words and codes already in the corpus serve as negative examples. Only texts of up to
    ``max_example_bytes`` are sampled, which bounds the sample size; the tagger itself accepts texts of any length.
    """
    texts = docs.select(text_or_empty(text).alias("text")).filter(
        octet_length("text").between(1, max_example_bytes)
    )
    sampled_texts = dict.fromkeys(
        row.text for row in bounded_sample(texts, "text", max_examples).collect()
    )
    return train(generate_synthetic_examples(list(sampled_texts), max_examples))


def find_spans(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end)`` structs with code point offsets, ordered by kind and start.

    Pattern matches come first, followed by the tagger's spans. Pattern matches of different kinds may overlap. A null
    or empty text has no spans. Each text is scanned in full and independently, so duplicate rows get the same spans.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(tagger.spans(texts), pa.list_(span_type))

    return docs.withColumn(
        "spans",
        make_batch_udf(docs.sparkSession, detect_spans, SPANS_SCHEMA)(
            text_or_empty(text)
        ),
    )


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace each span that ``find_spans`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Text without PII is unchanged, and nulls are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, to_python_values(texts), tagger.spans(texts)), pa.string()
        )

    redacted_text = make_batch_udf(docs.sparkSession, redact_batch, "string")(
        text_or_empty(text)
    )
    return docs.withColumn(text, when(isnotnull(named(text)), redacted_text))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    segments, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            segments += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(segments) + text[position:]
