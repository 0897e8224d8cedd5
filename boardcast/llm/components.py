"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join. It never increases the edge count or requires all of a
node's neighbours to fit in one task. The number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.operators.joins import salted_join
from boardcast.sources.steps import MaterializedStep


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min(links["root"]).alias("least")
    )
    joined = salted_join(links, min_neighbours, "root")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(links, min_neighbours, "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = links.select("node", F.lit(1).alias("up")).union(
        links.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("all") > 1)).count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Roots get no row of their own.

    ``links`` is an edge list with two node ID columns. Edges may be in either direction and may
    contain duplicates.
    """
    endpoint_cols = links.columns
    oriented_edges = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current = MaterializedStep(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current.rows):
        for star_step in (_large_star, _small_star):
            previous = current
            current = MaterializedStep(star_step(current.rows))
            previous.drop()
    return current.rows
