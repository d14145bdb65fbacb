"""Near-duplicate detection for embeddings, using spherical k-means cells and blockwise cosine similarity per cell.

Follows Abbas et al., "SemDeDup" (2023), with two additions. A vector near a cell boundary also probes the
neighbouring cells, so every pair that spans a boundary is found. Cells are also split into blocks, so no cell has to
fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    first,
    forall,
    isnotnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from starloom.execution import materialize
from starloom.functions.columns import named
from starloom.llm import linking
from starloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    prepare_workers,
)
from starloom.llm.frames import bounded_sample, join_materialized

BLOCK_ROWS = 8192
BLOCK_VALUES = 1_000_000
PRODUCTS_PER_STEP = 2_000_000
MIN_SAMPLE_PER_CELL = 64
ROUNDING_MARGIN = 1e-6
K_MEANS_PASSES = 10


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    cells_per_vector: int | None = None,
    sample_values: int = 4_000_000,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly. ``component_id`` is the smallest integer id in the connected
    component, and the vector with that id is ``kept``.

    Centroids are fitted on a sample of at most ``sample_values`` values (rows times dimensions). They affect only
    performance: a pair is pruned only if a cell boundary proves it is below the threshold. Vectors that do not cluster
    lie near most boundaries, so their cost is quadratic in the number of vectors. To trade recall for speed,
    set ``cells_per_vector``, which restricts each vector to that many of its nearest cells.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are vectors
    of different lengths. Identical vectors are compared once and linked to each other. Rows with the same id share a
    component. A row with a null id has no links or component and is kept. Other input columns are dropped.
    """
    df = embeddings.select(
        named(vec_id).cast("long").alias("id"), named(vector).alias("vector")
    )
    df = df.withColumn(
        "fingerprint",
        when(isnotnull("id") & _is_finite_nonzero("vector"), _fingerprint("vector")),
    )
    distinct_vectors = materialize(
        df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("size"),
            first("vector").alias("vector"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    centroids = _deduplicate_centroids(
        _fit_centroids(distinct_vectors, sample_values), min_cosine
    )
    tiles = _build_cell_tiles(distinct_vectors, centroids, cells_per_vector, min_cosine)
    compare = partial(_compare_tile, min_cosine=min_cosine)
    tile_results = materialize(
        linking.map_tiles(tiles, compare, f"id bigint, n_links bigint, {linking.LINKS}")
    )

    degrees = tile_results.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    link_counts = distinct_vectors.join(degrees, "id", "left").selectExpr(
        "fingerprint", "node", "size - 1 + coalesce(n_links, 0) AS n_links"
    )
    with_counts = join_materialized(
        df.drop("vector"),
        materialize(link_counts.filter("n_links > 0")),
        "fingerprint",
        "left",
    )
    with_counts = materialize(with_counts.drop("fingerprint"))
    duplicate_edges = with_counts.filter("id <> node").selectExpr(
        "id AS node", "node AS component"
    )
    components = linking.find_components(
        duplicate_edges.unionByName(tile_results.select("node", "component"))
    )
    return join_materialized(
        with_counts.drop("node"),
        components.withColumnRenamed("node", "id"),
        "id",
        "left",
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def _is_finite_nonzero(vector: str) -> Column:
    is_finite = forall(
        vector, lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _fingerprint(vector: str) -> Column:
    return concat_ws("-", *(F.hex(xxhash64(lit(seed), vector)) for seed in range(2)))


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack ``vectors`` into a matrix, scaling each row by a power of two to avoid overflow and underflow when squared.

    Vectors shorter than ``dim`` are zero-padded, which preserves angles. Longer ones wrap and are summed, which does not.
    """
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    row_indices = offsets_to_parent_indices(offsets)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    flat_indices = (
        row_indices * dim + (np.arange(len(values)) - offsets[row_indices]) % dim
    )
    return np.bincount(
        flat_indices, np.ldexp(values, -exponents[row_indices]), len(vectors) * dim
    ).reshape(-1, dim)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _chunk_rows(rows: np.ndarray, products_per_row: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks small enough for their dot products to fit in memory."""
    return np.array_split(
        rows, max(1, math.ceil(len(rows) * products_per_row / PRODUCTS_PER_STEP))
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of each row's nearest centroid by cosine similarity."""
    return np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in _chunk_rows(unit_vectors, len(centroids))
        ]
    )


def _assign_cells(
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    max_cells: int | None = None,
) -> pa.Array:
    """Return each row's primary cell, followed by every higher-index cell that could contain a near duplicate.

    Such a duplicate lies across the hyperplane bisecting the two centroids, so the row's angle to that plane is at most
    the threshold angle. Only the vector in the lower-index cell is replicated, so each pair is compared once.
    """
    max_sine = math.sqrt(1 - np.clip(min_cosine, 0, 1) ** 2)
    counts, cells = [], []
    for chunk in _chunk_rows(unit_vectors, len(centroids)):
        cosines = chunk @ centroids.T
        primary_cells = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            (2 - 2 * centroids[primary_cells] @ centroids.T).clip(0)
        )
        is_candidate = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= max_sine * centroid_distances + ROUNDING_MARGIN
        )
        is_candidate &= np.arange(len(centroids)) >= primary_cells[:, None]
        if max_cells and max_cells < len(centroids):
            is_candidate &= (
                cosines >= np.partition(cosines, -max_cells)[:, [-max_cells]]
            )
        counts.append(is_candidate.sum(axis=1))
        cells.append(np.nonzero(is_candidate)[1].astype(np.int32))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.concatenate(counts)), np.concatenate(cells)
    )


def _fit_centroids(distinct_vectors: DataFrame, sample_values: int) -> np.ndarray:
    """Fit spherical k-means on a sample of the vectors with the most common dimension."""
    num_vectors, dim = distinct_vectors.agg(
        count("*"), mode(size("vector"), deterministic=True)
    ).first()
    if not num_vectors:
        return np.ones((1, 1))
    sample = bounded_sample(
        distinct_vectors.filter(size("vector") == dim),
        "fingerprint",
        max(1, sample_values // dim),
    )
    points = _normalize_rows(
        _to_scaled_matrix(
            sample.select("vector").toArrow()["vector"].combine_chunks(), dim
        )
    )
    # A vector is replicated to each cell it probes, so cells much smaller than a block would only increase shuffle size.
    target_cell_count = min(
        2 * math.isqrt(num_vectors), math.ceil(2 * num_vectors / BLOCK_ROWS)
    )
    centroids = points[
        : max(1, min(target_cell_count, len(points) // MIN_SAMPLE_PER_CELL))
    ]
    for _ in range(K_MEANS_PASSES):
        cells = _find_nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(cells, values, len(centroids)) for values in points.T]
        )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids that nearly duplicate an earlier one, as they would split a near-duplicate group across cells."""
    keep_mask = np.zeros(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        keep_mask[i] = not (keep_mask & (centroids @ centroid >= min_cosine)).any()
    return centroids[keep_mask]


def _build_cell_tiles(
    distinct_vectors: DataFrame,
    centroids: np.ndarray,
    cells_per_vector: int | None,
    min_cosine: float,
) -> DataFrame:
    """Build tiles pairing a cell's primary vectors with each other and with its probes. Two probes are never paired."""
    prepare_workers(distinct_vectors.sparkSession)
    centroids_bc = distinct_vectors.sparkSession.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]

    @arrow_udf("array<int>")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield _assign_cells(
                _normalize_rows(_to_scaled_matrix(vectors, dim)),
                centroids_bc.value,
                min_cosine,
                cells_per_vector,
            )

    # Boundary pruning is invalid for vectors wrapped to fit dim, so those of the same length all share one cell.
    cells = when(size("vector") > dim, array(lit(0))).otherwise(
        assign_cells_udf("vector")
    )
    assigned = materialize(
        distinct_vectors.select("id", "node", "size", "vector", cells.alias("cells"))
    )
    members = assigned.select(
        "id", "node", "size", "vector", posexplode("cells").alias("visit", "cell")
    )
    members = members.withColumn("group", xxhash64("cell", size("vector")))

    is_primary = col("visit") == 0
    primary_blocks = col("home_blocks")
    probe_blocks = col("visitor_blocks")
    block_rows = least(lit(BLOCK_ROWS), BLOCK_VALUES / F.max(size("vector")))
    block_counts = members.groupBy("group").agg(
        ceil(count_if(is_primary) / block_rows).alias("home_blocks"),
        ceil(count_if(~is_primary) / block_rows).alias("visitor_blocks"),
    )
    block = when(is_primary, linking.assign_block(primary_blocks)).otherwise(
        primary_blocks + linking.assign_block(probe_blocks)
    )
    blocked = join_materialized(
        members, materialize(block_counts.filter(primary_blocks > 0)), "group"
    ).withColumn("block", block)
    partners = sequence(
        lit(0),
        when(is_primary, primary_blocks + probe_blocks).otherwise(primary_blocks) - 1,
    )
    return linking.replicate_to_tiles(blocked, partners).select(
        "tile", "block", "partner", "id", "node", "size", "vector"
    )


def _compare_tile(tile: pa.RecordBatch, min_cosine: float) -> linking.Columns:
    """Count the links between a tile's two blocks, or within its single block, and find their connected components."""
    ids, nodes, sizes, blocks, partners = (
        tile[name].to_numpy() for name in ("id", "node", "size", "block", "partner")
    )
    matrix = _to_scaled_matrix(tile["vector"], len(tile["vector"][0]))
    norms = np.linalg.norm(matrix, axis=1)
    left_rows = np.flatnonzero(blocks <= partners)
    right_rows = np.flatnonzero(blocks >= partners)
    right_matrix, n_links, roots = (
        matrix[right_rows].T,
        np.zeros(len(tile)),
        np.arange(len(tile)),
    )
    for chunk in _chunk_rows(left_rows, len(right_rows)):
        is_linked = (
            matrix[chunk] @ right_matrix / np.outer(norms[chunk], norms[right_rows])
            >= min_cosine
        )
        if blocks[0] == partners[0]:
            is_linked &= chunk[:, None] < right_rows
        rows, columns = np.divmod(np.flatnonzero(is_linked), len(right_rows))
        left, right = chunk[rows], right_rows[columns]
        n_links += np.bincount(left, sizes[right], len(tile)) + np.bincount(
            right, sizes[left], len(tile)
        )
        roots_differ = roots[left] != roots[right]
        roots = linking.find_component_roots(
            len(tile), roots[left[roots_differ]], roots[right[roots_differ]]
        )[roots]

    result = {
        "id": ids,
        "n_links": n_links.astype(np.int64),
        "node": nodes,
        "component": nodes[roots],
    }
    return {name: values[n_links > 0] for name, values in result.items()}
