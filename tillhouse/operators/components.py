"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import join_pair_attributes, skew_join
from tillhouse.scratch import materialize

_EDGE_COLUMNS = ("node_a", "node_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with its ``component``, a representative node ID.

    Each iteration maps every node to the one with the lowest seeded hash among itself and its neighbours, then
    contracts those groups into the nodes of a smaller graph. This removes a constant fraction of the nodes,
    so even a long chain takes only O(log n) iterations, each on less data.
    """
    contractions = []
    edges = _to_undirected_edges(edges)
    while not edges.isEmpty():
        contractions.append(_find_min_neighbours(edges, seed=len(contractions)))
        edges = _to_undirected_edges(
            join_pair_attributes(edges, contractions[-1], "node").select(
                "component_a", "component_b"
            )
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        relabelled = skew_join(
            contraction, labels.toDF("component", "final"), ["component"]
        )
        labels = materialize(
            relabelled.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        *_EDGE_COLUMNS
    )
    return materialize(ordered.filter("node_a != node_b").distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("node")
        )

    neighbours = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"),
        least(*map(build_sort_key, _EDGE_COLUMNS)).alias("lowest"),
    )
    return materialize(
        neighbours.groupBy("node").agg(F.min("lowest")["node"].alias("component"))
    )
