"""Near-duplicate text detection using b-bit MinHash signatures and a multi-index Hamming join.

1. Texts with identical shingle sets are deduplicated, so later stages process one representative row for each set.
2. Each signature is split into chunks. If two signatures differ in fewer than two symbols per chunk on average, some
   chunk differs in at most one. Each chunk is therefore indexed once per symbol, with that symbol masked, so every
   pair within that Hamming distance shares a bucket (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
   Hashing").
3. Signatures that share a bucket and are within the distance are merged into candidate clusters.
4. Within a cluster, those same pairs are verified against their full shingle sets. Only candidate texts are read
   again, and each set is shuffled once per cluster rather than once per pair.

Boilerplate shared by many texts creates hot buckets of texts that are not near duplicates. Before such a bucket is
compared exhaustively, one shingle frequency count prunes texts with too many unique shingles to reach the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from starloom.execution import materialize
from starloom.functions.columns import named
from starloom.llm import linking
from starloom.llm.batches import (
    WHITE_SPACE,
    make_batch_udf,
    to_binary_array,
    sizes_to_offsets,
    to_python_values,
    get_binary_buffers,
    split_words,
)
from starloom.llm.frames import (
    join_materialized,
    restore_columns,
    stash_columns,
    text_or_empty,
)

SYMBOL = np.dtype("<u2")
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 1_000_000
HOT_BUCKET_SAMPLING = 64
SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and signature scheme for near-duplicate detection.

    A symbol is the low 16 bits of a MinHash value. With the defaults, two texts at exactly 75 percent similarity
    differ in 35 of 140 symbols on average. They exceed the maximum distance of 55 in about 1 in 15,000 pairs, or 1 in
    20 million at 80 percent similarity. Increasing ``chunks`` lowers this false negative rate.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 28
    chunk_symbols: int = 5

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return 2 * self.chunks - 1

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = split_words(texts, WHITE_SPACE)
        vocabulary = to_python_values(words.vocabulary.view(pa.binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        # Zero-pad each text so that shingles do not cross document boundaries.
        padding = self.shingle_words - 1
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        shingles = np.zeros(len(hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = (shingles ^ hashes[shift : shift + len(shingles)]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            shingles ^= shingles >> np.uint64(32)
        shingle_sets = [
            _sorted_distinct(
                shingles[start + row * padding :][
                    : max(end - start - padding, min(end - start, 1))
                ]
            )
            for row, (start, end) in enumerate(pairwise(words.offsets.tolist()))
        ]
        return to_binary_array(
            np.concatenate(shingle_sets), sizes_to_offsets(list(map(len, shingle_sets)))
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``n_shingles``, 128-bit shingle set ``fingerprint`` and MinHash ``signature``."""
        shingle_sets = self.shingle_sets(texts)
        data, offsets = get_binary_buffers(shingle_sets)
        shingles = data.view(np.uint64).astype(np.uint32)
        offsets = offsets // 8
        multipliers = np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.symbols)],
            np.uint32,
        )[:, None]
        minhashes = np.full((len(texts), self.symbols), 0xFFFFFFFF, np.uint32)
        for doc_minhashes, (doc_start, doc_end) in zip(
            minhashes, pairwise(offsets.tolist())
        ):
            for start in range(doc_start, doc_end, SHINGLES_PER_STEP):
                np.minimum(
                    doc_minhashes,
                    (multipliers * shingles[start:doc_end][:SHINGLES_PER_STEP]).min(
                        axis=1
                    ),
                    out=doc_minhashes,
                )
        columns = {
            "n_shingles": pa.array(np.diff(offsets)),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_hexdigest, to_python_values(shingle_sets)),
                pa.string(),
            ),
            "signature": to_binary_array(
                minhashes.astype(SYMBOL).ravel(),
                np.arange(len(texts) + 1) * self.symbols,
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    def link_signatures(self, tile: pa.RecordBatch) -> np.ndarray:
        signatures = self._signatures(tile)
        return linking.flood_fill_components(
            len(tile), lambda row, others: self._close(signatures, row, others)
        )

    def link_sets(self, tile: pa.RecordBatch) -> np.ndarray:
        """Label a tile's components, linking rows that meet both the Hamming distance and Jaccard thresholds."""
        signatures = self._signatures(tile)
        data, offsets = get_binary_buffers(tile["shingles"])
        (codes, distinct_shingles), offsets = (
            pd.factorize(data.view(np.uint64)),
            offsets // 8,
        )
        shingle_sets = np.split(codes, offsets[1:-1])
        sizes = np.diff(offsets)
        # Only shingles that occur more than once in the tile can be in an intersection, which prunes most pairs early.
        max_overlap = np.add.reduceat(
            np.bincount(codes)[codes] > 1, offsets[:-1], dtype=np.int64
        )
        last_row_by_shingle = np.full(len(distinct_shingles), -1, np.int32)

        def meets_jaccard_threshold(
            row: int, others: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.min_percent * (
                sizes[row] + sizes[others] - overlap
            )

        def get_neighbour_mask(row: int, others: np.ndarray) -> np.ndarray:
            mask = meets_jaccard_threshold(
                row, others, np.minimum(max_overlap[row], max_overlap[others])
            )
            mask[mask] = self._close(signatures, row, others[mask])
            if mask.any():
                candidates, last_row_by_shingle[shingle_sets[row]] = others[mask], row
                is_shared = (
                    last_row_by_shingle[
                        np.concatenate([shingle_sets[other] for other in candidates])
                    ]
                    == row
                )
                overlap = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                mask[mask] = meets_jaccard_threshold(row, candidates, overlap)
            return mask

        return linking.flood_fill_components(len(tile), get_neighbour_mask)

    def _signatures(self, tile: pa.RecordBatch) -> np.ndarray:
        return (
            get_binary_buffers(tile["signature"])[0]
            .view(SYMBOL)
            .reshape(len(tile), self.symbols)
        )

    def _close(
        self, signatures: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return (signatures[others] != signatures[row]).sum(
            axis=1, dtype=np.uint16
        ) <= self.max_distance


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two texts are linked if their shingle sets have a
    Jaccard similarity of at least ``scheme.min_percent`` percent. ``component_id`` is the smallest integer id in the
    connected component, and the document with that id is marked as ``kept``.

    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated. Rows that
    share an id are treated as one document and get the same component. A row with a null id matches nothing, has a
    null component and is kept. Other input columns are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(
        named(doc_id).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    sketch_udf = make_batch_udf(
        spark, scheme.sketch, "n_shingles bigint, fingerprint string, signature binary"
    )
    sketches = materialize(
        texts.select("id", sketch_udf("text").alias("sketch")).select("id", "sketch.*")
    )
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    grouped_sketches = valid_sketches.groupBy("fingerprint", "n_shingles", "signature")
    distinct_sketches = materialize(
        grouped_sketches.agg(F.min("id").alias("id"), count("*").alias("size"))
    )
    shingle_udf = make_batch_udf(spark, scheme.shingle_sets, "binary")

    def get_shingle_sets(ids: DataFrame) -> DataFrame:
        doc_shingles = join_materialized(texts, ids, "id", "left_semi").select(
            "id", shingle_udf("text").alias("shingles")
        )
        return doc_shingles.groupBy("id").agg(collect_set("shingles").alias("sets"))

    def find_singleton_ids(ids: DataFrame) -> DataFrame:
        return _find_singletons(get_shingle_sets(ids), scheme)

    candidates = materialize(
        _get_cluster_members(
            hamming_components(distinct_sketches, scheme, find_singleton_ids),
            distinct_sketches,
        )
    )
    shingle_sets = get_shingle_sets(candidates.select("id")).selectExpr(
        "id", "explode(sets) AS shingles"
    )
    near_match_edges = linking.link_groups(
        candidates,
        shingle_sets.join(distinct_sketches.select("id", "signature"), "id"),
        scheme.link_sets,
        find_singleton_ids,
    )

    duplicate_fingerprints = distinct_sketches.where("size > 1").selectExpr(
        "fingerprint", "id AS component"
    )
    exact_match_edges = join_materialized(
        valid_sketches.selectExpr("fingerprint", "id AS node"),
        duplicate_fingerprints,
        "fingerprint",
    ).drop("fingerprint")
    components = linking.find_components(
        near_match_edges.unionByName(materialize(exact_match_edges))
    ).withColumnRenamed("node", "id")
    return join_materialized(
        sketches.select("id", "n_shingles"), components, "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicating those with the same non-null id and text."""
    dedup_results = find_near_duplicates(docs, scheme, doc_id, text).where(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = (
        dedup_results.groupBy(col("doc_id").alias("id"), "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    duplicate_ids = materialize(duplicate_ids.drop("count"))
    stashed_docs = stash_columns(
        docs,
        id=named(doc_id).cast("long"),
        text=named(text),
        whole=to_json(struct("*")),
    )
    deduped_docs = join_materialized(stashed_docs, duplicate_ids, "id", "left_anti")
    repeated_kept_ids = duplicate_ids.where("kept")
    if not repeated_kept_ids.isEmpty():
        dedup_window = Window.partitionBy("id", "text").orderBy("whole")
        ranked_docs = join_materialized(
            stashed_docs, repeated_kept_ids, "id", "left_semi"
        ).withColumn("copy", row_number().over(dedup_window))
        deduped_docs = deduped_docs.unionByName(
            ranked_docs.where("copy = 1").drop("copy")
        )
    return restore_columns(deduped_docs, docs)


def hamming_components(
    signatures: DataFrame,
    scheme: MinHash = MinHash(),
    singleton_finder: linking.SingletonFinder | None = None,
) -> DataFrame:
    """Find connected components of ``id``s whose ``signature``s differ in at most ``scheme.max_distance`` symbols."""
    signatures = signatures.select("id", "signature")
    buckets = materialize(_get_bucket_members(signatures, scheme))
    return linking.link_groups(
        buckets, signatures, scheme.link_signatures, singleton_finder
    )


def _find_singletons(shingle_sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the ``id``s whose ``sets`` share too few shingles with all other documents combined to match any one."""
    sets_with_sizes = shingle_sets.withColumn(
        "sizes", expr("transform(sets, shingles -> length(shingles) div 8)")
    ).selectExpr(
        "id",
        "aggregate(sizes, 0L, (total, size) -> total + size) AS total",
        "array_min(sizes) AS least",
        "flatten(zip_with(sets, sizes, (shingles, size) -> "
        "transform(sequence(0, size - 1), n -> xxhash64(substring(shingles, 8 * n + 1, 8))))) AS shingles",
    )
    return (
        sets_with_sizes.where("least > 0")
        .selectExpr(
            "id",
            f"100 * total - {scheme.min_percent} * least AS slack",
            "explode(shingles) AS shingle",
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("uses"),
            F.min("id").alias("id"),
            F.min("slack").alias("slack"),
        )
        .where("uses = 1")
        .groupBy("id", "slack")
        .count()
        .where("100 * count > slack")
        .select("id")
    )


def _build_lsh_index(signatures: DataFrame, scheme: MinHash) -> DataFrame:
    """Emit one bucket key (``group``) per symbol by hashing its position and the other symbols in its chunk."""
    symbol_bytes = SYMBOL.itemsize
    chunk_symbols = scheme.chunk_symbols
    return signatures.withColumn(
        "wrong", explode(sequence(lit(0), lit(scheme.symbols - 1)))
    ).selectExpr(
        "id",
        f"""xxhash64(
            wrong,
            substring(signature, (wrong - wrong % {chunk_symbols}) * {symbol_bytes} + 1, wrong % {chunk_symbols} * {symbol_bytes}),
            substring(signature, (wrong + 1) * {symbol_bytes} + 1, ({chunk_symbols - 1} - wrong % {chunk_symbols}) * {symbol_bytes})
        ) AS group""",
    )


def _get_bucket_members(signatures: DataFrame, scheme: MinHash) -> DataFrame:
    """Return group memberships for buckets with multiple members, deduplicating buckets with identical members.

    Hot buckets that exceed one block are detected by sampling. The sample only affects how they are split.
    """
    sample = signatures.where(pmod(xxhash64("id"), HOT_BUCKET_SAMPLING) == 0)
    sample_counts = _build_lsh_index(sample, scheme).groupBy("group").count()
    block_counts = sample_counts.select(
        "group", ceil(col("count") * HOT_BUCKET_SAMPLING / BLOCK_ROWS).alias("blocks")
    )
    index_entries = join_materialized(
        _build_lsh_index(signatures, scheme),
        materialize(block_counts.where("blocks > 1")),
        "group",
        "left",
    )
    return (
        index_entries.fillna({"blocks": 1})
        .withColumn("block", linking.assign_block(col("blocks")))
        .withColumn("size", count("*").over(Window.partitionBy("group", "block")))
        .where("size > 1 OR blocks > 1")
        .groupBy("group", "block", "blocks")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .selectExpr("if(blocks > 1, group, xxhash64(ids)) AS group", "blocks", "ids")
        .distinct()
        .selectExpr("group", "blocks", "explode(ids) AS id")
    )


def _get_cluster_members(
    clusters: DataFrame, distinct_sketches: DataFrame
) -> DataFrame:
    """Return group memberships for each cluster, with a block count that bounds both rows and shingles per block."""
    members = clusters.selectExpr("component AS group", "node AS id").unionByName(
        clusters.selectExpr("component AS group", "component AS id").distinct()
    )
    num_blocks = ceil(
        greatest(count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    block_counts = (
        members.join(distinct_sketches.select("id", "n_shingles"), "id")
        .groupBy("group")
        .agg(num_blocks.alias("blocks"))
    )
    return join_materialized(
        members, materialize(block_counts.where("blocks > 1")), "group", "left"
    ).fillna({"blocks": 1})


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
