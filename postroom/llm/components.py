"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from postroom.operators.skew import KeySplit
from postroom.sources.folders import materialize


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader as the minimum of itself and its neighbours: by value first, then by a per-iteration hash."""
    pairs = [
        struct(col(node).alias("node"), col(other).alias("other"))
        for node in "ab"
        for other in "ab"
    ]
    sort_key = (
        struct(xxhash64(lit(iteration), "other"), "other")
        if iteration
        else col("other")
    )
    return (
        edges.select(inline(array(*pairs)))
        .groupBy("node")
        .agg(min_by("other", sort_key).alias("component"))
    )


def _relabel_nodes(df: DataFrame, leaders: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in `columns` with their leaders. The join is salted to avoid skew from high-degree nodes."""
    relabeled_df = df.withColumn("salt", xxhash64(*df.columns))
    for column in columns:
        mapping_df = leaders.select(
            col("node").alias(column), col("component").alias("leader")
        )
        joined_df = KeySplit(df, [column]).join(
            relabeled_df, mapping_df, "salt", "left"
        )
        relabeled_df = joined_df.withColumn(column, coalesce("leader", column)).drop(
            "leader"
        )
    return relabeled_df.drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by one member. Edge endpoints `a` and `b` must not be null.

    Each iteration contracts nodes that share a leader, so the number of iterations is logarithmic in the size of the
    largest component, regardless of topology. A node's adjacency list is never collected.
    """
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(
            materialize(_select_leaders(edges, iteration), "leaders")
        )
        contracted_df = _relabel_nodes(edges, leader_mappings[-1], "a", "b").filter(
            "a != b"
        )
        edges = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    while leader_mappings:
        components = _relabel_nodes(leader_mappings.pop(), components, "component")
    return components.select("node", "component")
