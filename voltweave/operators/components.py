"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, materialise_if_needed


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each vertex to the member of its neighbourhood with the lowest hash in this iteration."""

    def build_sort_key(column: str):
        return F.struct(
            F.xxhash64(F.lit(iteration), column).alias("hash"),
            F.col(column).alias("vertex"),
        )

    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("vertex"),
        F.least(build_sort_key("left"), build_sort_key("right")).alias("ticket"),
    )
    return endpoints.groupBy("vertex").agg(F.min("ticket")["vertex"].alias("component"))


def _relabel_vertices(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each vertex in ``column`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("vertex").alias(column), F.col("component").alias("_leader")
    )
    joined = join_lookup(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (vertex, component) for the endpoints of undirected (left, right) edges.

    A component is identified by one of its vertices. Each iteration contracts a constant fraction
    of the vertices on average, so even a long chain takes a logarithmic number of iterations,
    each on a smaller graph.
    """
    edges = materialise_if_needed(edges.select("left", "right"), "edges")
    levels = []
    for iteration in count():
        representatives = materialise(
            _choose_representatives(edges, iteration), "leaders"
        )
        levels.append(representatives)
        contracted = _relabel_vertices(
            _relabel_vertices(edges, "left", representatives), "right", representatives
        )
        edges = materialise(_deduplicate_edges(contracted), "edges")
        if edges.isEmpty():
            break
    components = levels.pop()
    for representatives in reversed(levels):
        components = _relabel_vertices(representatives, "component", components)
    return components
