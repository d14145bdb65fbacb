"""Compact binary encoding of string keys, for steps that only compare them for equality.

A 32-digit hex key, such as a hash or UUID, dominates the size of a narrow row and does not benefit from shuffle
compression. Packing decodes it to 16 raw bytes. Other strings keep their bytes, with a one-byte prefix if they are
16 bytes or longer. The encoding therefore preserves equality without collisions, but does not preserve sort order.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, octet_length, substr, unhex, when
from pyspark.sql.types import StringType

from starloom.functions.columns import named

PACKED_BYTES = 16


def text_keys(key_columns: Iterable[str], *dfs: DataFrame) -> list[str]:
    """Return the packable ``key_columns``: those that are plain strings in every DataFrame that contains them."""
    non_string_columns = {
        field.name
        for df in dfs
        for field in df.schema
        if field.dataType != StringType()
    }
    return [name for name in key_columns if name not in non_string_columns]


def pack_keys(df: DataFrame, key_columns: Collection[str]) -> DataFrame:
    """Encode the string ``key_columns`` present in ``df`` as binary, preserving nulls."""
    return df.withColumns(
        {name: _pack_key(named(name)) for name in df.columns if name in key_columns}
    )


def unpack_keys(df: DataFrame, key_columns: Collection[str]) -> DataFrame:
    """Decode columns encoded by ``pack_keys`` back to strings."""
    return df.withColumns(
        {name: _unpack_key(named(name)) for name in df.columns if name in key_columns}
    )


def _pack_key(text: Column) -> Column:
    raw_bytes = text.cast("binary")
    hex_decoded = unhex(text)
    return (
        when(octet_length(text) < PACKED_BYTES, raw_bytes)
        .when(
            (octet_length(text) == 2 * PACKED_BYTES)
            & (lower(F.hex(hex_decoded)) == text),
            hex_decoded,
        )
        .otherwise(concat(lit(b"\0"), raw_bytes))
    )


def _unpack_key(key: Column) -> Column:
    size = octet_length(key)
    return (
        when(size < PACKED_BYTES, key.cast("string"))
        .when(size == PACKED_BYTES, lower(F.hex(key)))
        .otherwise(substr(key, lit(2)).cast("string"))
    )
