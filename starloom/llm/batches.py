"""Helpers for vectorized text processing on executors, using Arrow and NumPy arrays."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starloom.execution import scratch_path
from starloom.storage import write_new_file

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session to run this package's Python code on executors.

    Arrow batches are capped at twice ``SLICE_BYTES`` unless the session already sets a limit, because executors and
    their Python workers retain off-heap buffers several times the size of the largest batch.
    """
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(2 * SLICE_BYTES)),
    )
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, unless it runs from an archive and so was already submitted with the job."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _prepared_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(
        write_new_file(
            spark, f"{scratch_path(spark, 'library')}.zip", zip_buffer.getvalue()
        )
    )
    _prepared_app_ids.add(sc.applicationId)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which maps a string or binary array without nulls to an array of results.

    ``func`` receives about ``SLICE_BYTES`` per call, which bounds its memory use. Individual values are never split.
    """
    prepare_workers(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _, offsets = get_binary_buffers(batch)
            start = 0
            while start < len(batch):
                num_rows = min(
                    np.searchsorted(offsets, offsets[start] + SLICE_BYTES) - start,
                    SLICE_ROWS,
                )
                yield func(batch.slice(start, num_rows))
                start += num_rows
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or the optimizer copies the UDF into filters on its result and reruns it in a second worker.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``values``, and the offsets that delimit each value."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def to_python_values(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment ``sizes`` to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    """The distinct words, so that string operations run only once for each."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    starts: np.ndarray
    """The byte offset of each word within the batch."""


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split ``texts`` on ASCII ``separators``, which must include the space. ``lower`` lowercases ASCII letters only."""
    translation = bytes(range(256)).lower() if lower else bytes(range(256))
    translation = translation.translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    data, offsets = get_binary_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    in_word = np.concatenate(([False], data != SPACE, [False]))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    words = (
        to_binary_array(data[in_word[1:-1]], sizes_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )
