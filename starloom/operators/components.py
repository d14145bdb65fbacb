"""Connected components by alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never grows.
"""

from __future__ import annotations

from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from starloom.execution import materialize, materialize_steps
from starloom.operators.joins import lookup_join


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map each connected ``node`` to the minimum node of its ``component``, omitting the minimum node itself."""
    links = edges.select(
        greatest(source_col, target_col).alias("high"),
        least(source_col, target_col).alias("low"),
    )
    steps = chain(
        [lambda df: df.filter("high <> low").distinct()], repeat(_contract_edges)
    )
    return materialize_steps(links, steps, until=_is_star_forest).toDF(
        "node", "component"
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links).distinct()))


def _get_min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return lookup_join(links, _get_min_neighbours(links, "low"), "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined_df = lookup_join(links, _get_min_neighbours(links, "high"), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter("points_down AND degree > 1").isEmpty()
