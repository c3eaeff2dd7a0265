"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation with a map-side combine followed by a salted join, so it tolerates heavy skew, such as one
node with a third of all edges. The number of iterations grows with the logarithm of the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from creditmart.llm.lookup import salted_join
from creditmart.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return salted_join(edges, min_neighbours, "low", "high", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        salted_join(edges, min_neighbours, "high", "low")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single edge, pointing to a star's centre, or only incoming edges."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") > 0) & (col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``edge_list`` holds the endpoints in ``left`` and ``right``. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    edges = edge_list.where(col("left") != col("right"))
    edges = edges.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges, _ = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges, _ = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
