"""Best-fit packing of tokenized documents into training sequences, planned from a length histogram.

The planner uses only the histogram: it assigns counts of equal-length pieces to ranges of equally filled sequences,
so the plan size depends on the capacity rather than the corpus size. Each piece is then mapped to a slot by its rank
among pieces of the same length.
Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.errors import DataError
from starloom.execution import materialize, create_lookup_df
from starloom.functions.columns import named
from starloom.llm import bpe
from starloom.llm.frames import restore_columns, stash_columns
from starloom.operators.ordering import with_dense_id

SEQUENCE_CAPACITY = 1024


class SlotRange(NamedTuple):
    """Slots for the pieces of a given length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_token_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and the packed
    ``ids``. Only the first piece can be shorter than ``capacity``. A null or empty text yields one piece containing
    ``eos_token_id``. Rows are chunked independently, even with null or duplicate ids. Other input columns are dropped.
    """
    encoded = bpe.encode(
        docs.select(named(doc_id).alias("doc_id"), named(text).alias("text")),
        tokenizer_file,
    )
    token_bytes = bpe.ID.itemsize
    encoded_with_eos = encoded.select(
        "doc_id",
        concat("ids", lit(eos_token_id.to_bytes(token_bytes, "little"))).alias("ids"),
    )
    num_tokens = bpe.count_ids(col("ids"))
    end_offsets = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))

    def build_piece(end, index):
        start = greatest(end - capacity, lit(0))
        ids = col("ids").substr(
            (start * token_bytes + 1).cast("int"),
            ((end - start) * token_bytes).cast("int"),
        )
        return struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    return encoded_with_eos.select(
        "doc_id", inline(transform(end_offsets, build_piece))
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan for ``histogram[length]`` pieces of each length.

    Utilization matches placing the pieces one at a time, longest first, each where it leaves the least free space.
    Each length adds at most two sequence ranges and visits each range once, so the plan has fewer than
    ``2 * capacity ** 2`` entries, and usually a small multiple of ``capacity``.
    """
    plan = []
    # Each range is (free space per sequence, first sequence, count). Start with enough sequences for the worst case.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_available, (count - num_placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    num_placed,
                    num_placed + num_used * per_sequence,
                    first_sequence,
                    capacity - free_space,
                    per_sequence,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                ranges, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_available:
                insort(
                    ranges,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are assigned slots in
    ``doc_id`` and ``piece`` order, and duplicate rows get separate slots. Ranking uses a range shuffle, which spreads
    a frequent length over many tasks. All columns are shuffled, so drop ``ids`` if only the layout is needed.
    Empty input yields empty output. Raises ``DataError`` if a length is null or outside ``[1, capacity]``.
    """
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    sort_keys = {
        "length": valid_length,
        "id": col("doc_id"),
        "piece": col("piece"),
        "tie": monotonically_increasing_id(),
    }
    stashed_pieces = materialize(stash_columns(pieces, **sort_keys))
    histogram = dict(stashed_pieces.groupBy("length").count().collect())
    if None in histogram:
        raise DataError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    lengths = sorted(histogram)
    rank_offsets = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    plan = [
        (*slot_range, rank_offsets[slot_range.length])
        for slot_range in plan_slots(histogram, capacity)
    ]
    schema = ", ".join(
        f"{name} bigint" for name in ("slot_length", *SlotRange._fields[1:], "shorter")
    )
    pieces_with_slots = with_dense_id(
        stashed_pieces, "place", list(sort_keys), start=0
    ).join(
        create_lookup_df(pieces.sparkSession, plan, schema),
        expr(
            "length = slot_length AND place - shorter >= first_rank AND place - shorter < end_rank"
        ),
    )
    output_columns = {
        "sequence_id": expr(
            "first_sequence + (place - shorter - first_rank) div per_sequence"
        ),
        "offset": expr(
            "first_offset + (place - shorter - first_rank) % per_sequence * length"
        ),
    }
    return restore_columns(
        pieces_with_slots.withColumns(output_columns), pieces, list(output_columns)
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
