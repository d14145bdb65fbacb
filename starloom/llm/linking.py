"""Compute connected components from candidate groups without materializing every pair in a group.

Each group is split into blocks of bounded size. A *tile* colocates at most two blocks in one task, which compares
them in numpy and returns a spanning forest, so a tile always outputs fewer edges than it has rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.execution import estimate_size_bytes, materialize
from starloom.llm.batches import prepare_workers
from starloom.llm.frames import join_materialized
from starloom.operators.components import connected_components

LINKS = "node bigint, component bigint"
LINKS_PER_CONTRACTION = 1_000_000
LINK_BYTES_PER_TASK = 8 * 1024 * 1024
ROWS_PER_OUTPUT_BATCH = 10_000

Columns = dict[str, np.ndarray]

Linker = Callable[[pa.RecordBatch], np.ndarray]
"""Maps each row of a tile to the row index of its component's root within that tile."""

SingletonFinder = Callable[[DataFrame], DataFrame]
"""Given a DataFrame of ``id``s, returns a subset guaranteed to need no edge to any of the other ids."""


def assign_block(blocks: Column) -> Column:
    """Hash each row's ``id`` and ``group`` to a block index in ``[0, blocks)``. Deterministic across task retries."""
    return pmod(xxhash64("id", "group"), blocks)


def replicate_to_tiles(df: DataFrame, partner_blocks: Column) -> DataFrame:
    """Replicate each row to one ``tile`` per pairing of its ``block`` with the ``partner_blocks`` in its ``group``."""
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return df.withColumn("partner", explode(partner_blocks)).withColumn("tile", tile)


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``tile``. Most tiles are tiny, so input and output Arrow batches span multiple tiles."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.record_batch,
            _coalesce_batches(
                map(func, _iter_complete_tiles(batches)), ROWS_PER_OUTPUT_BATCH
            ),
        )

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_tile_id, slices = None, []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(tile_ids)) + 1, len(tile_ids)]
        ):
            if slices and tile_ids[start] != current_tile_id:
                yield pa.concat_batches(slices)
                slices = []
            current_tile_id = tile_ids[start]
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def _coalesce_batches(batches: Iterable[Columns], min_rows: int) -> Iterator[Columns]:
    """Merge consecutive ``batches`` until they have at least ``min_rows`` rows. The last result may be smaller."""

    def concat_buffer() -> Columns:
        return {
            name: np.concatenate([batch[name] for batch in buffer])
            for name in buffer[0]
        }

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += max(1, *map(len, batch.values()))
        if buffered_rows >= min_rows:
            yield concat_buffer()
            buffer, buffered_rows = [], 0
    if buffer:
        yield concat_buffer()


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each of ``size`` nodes to the smallest index in its component, given the edges ``(left[i], right[i])``."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def flood_fill_components(
    size: int, get_neighbour_mask: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label the connected components of ``size`` rows, skipping comparisons between already connected rows.

    ``get_neighbour_mask(row, others)`` returns a boolean mask of the ``others`` that are adjacent to ``row``.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = get_neighbour_mask(frontier.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            frontier += unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
    return roots


def find_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``'s root, the smallest node id. ``edges`` must be materialized.

    Each task first contracts bounded batches of edges into star graphs, which saves most of the shuffle iterations
    in the distributed connected components algorithm.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numpy_batches = (
            {name: batch[name].to_numpy() for name in batch.column_names}
            for batch in batches
        )
        for edge_batch in _coalesce_batches(numpy_batches, LINKS_PER_CONTRACTION):
            nodes, node_indices = np.unique(
                np.concatenate(list(edge_batch.values())), return_inverse=True
            )
            yield pa.record_batch(
                _to_component_mapping(
                    nodes, find_component_roots(len(nodes), *np.split(node_indices, 2))
                )
            )

    prepare_workers(edges.sparkSession)
    num_partitions = max(1, math.ceil(estimate_size_bytes(edges) / LINK_BYTES_PER_TASK))
    star_edges = (
        edges.select("node", "component")
        .coalesce(num_partitions)
        .mapInArrow(contract_edges, LINKS)
    )
    return connected_components(star_edges, "node", "component")


def _to_component_mapping(ids: np.ndarray, roots: np.ndarray) -> Columns:
    is_non_root = ids != ids[roots]
    return {"node": ids[is_non_root], "component": ids[roots[is_non_root]]}


def link_groups(
    members: DataFrame,
    features: DataFrame,
    linker: Linker,
    singleton_finder: SingletonFinder | None = None,
) -> DataFrame:
    """Apply ``linker`` within each group and return the connected components, in the format of ``find_components``.

    ``members`` has the columns ``group``, ``blocks`` (the group's block count) and ``id``. ``features`` holds the
    linker's input columns for each ``id``.

    The first pass compares adjacent blocks in a ring. This takes linear work, covers all pairs in groups of up to
    three blocks, and connects a group of near duplicates of any size. For larger groups, a second pass compares the
    members outside the largest component with all members, excluding those returned by ``singleton_finder``, so no
    edge that would change a component is missed.
    """

    def find_edges(df: DataFrame, partner_blocks: Column) -> DataFrame:
        def build_spanning_forest(tile: pa.RecordBatch) -> Columns:
            return _to_component_mapping(tile["id"].to_numpy(), linker(tile))

        return materialize(
            map_tiles(
                replicate_to_tiles(df, partner_blocks)
                .select("tile", "id")
                .join(features, "id"),
                build_spanning_forest,
                LINKS,
            )
        )

    adjacent_blocks = expr(
        "array_distinct(array(pmod(block - 1, blocks), pmod(block + 1, blocks)))"
    )
    ring_components = find_components(
        find_edges(
            members.withColumn("block", assign_block(col("blocks"))), adjacent_blocks
        )
    )
    large_group_members = members.filter("blocks > 3")
    if large_group_members.isEmpty():
        return ring_components

    ids = materialize(large_group_members.select("id").distinct())
    labels = ids.join(ring_components, expr("id = node"), "left").selectExpr(
        "id", "coalesce(component, id) AS component"
    )
    if singleton_finder is not None:
        labels = labels.join(singleton_finder(ids), "id", "left_anti")
    labelled_members = join_materialized(
        large_group_members, materialize(labels), "id", "left"
    )
    block_layouts = (
        labelled_members.groupBy("group", "blocks", "component")
        .agg(count("*").alias("members"), count("component").alias("count"))
        .groupBy("group", "blocks")
        .agg(
            *map(
                expr,
                (
                    "max(struct(count, component)) AS core",
                    "sum(count) AS size",
                    "sum(members) AS members",
                ),
            )
        )
        .filter("core.count < size")
        .selectExpr(
            "group",
            "core.component AS core",
            "ceil(blocks * (size - core.count) / members) AS outer_blocks",
            "ceil(blocks * core.count / members) AS core_blocks",
        )
    )
    in_core = expr("component = core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    unresolved = join_materialized(
        labelled_members.filter("component IS NOT NULL"),
        materialize(block_layouts),
        "group",
    )
    unresolved = unresolved.withColumn(
        "block",
        when(in_core, outer_blocks + assign_block(core_blocks)).otherwise(
            assign_block(outer_blocks)
        ),
    )
    partner_blocks = sequence(
        lit(0), when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    return find_components(
        ring_components.unionByName(find_edges(unresolved, partner_blocks))
    )
