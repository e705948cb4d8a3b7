"""Iterative graph algorithms implemented with joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from clickmart.operators.joins import HotKeys, fits_broadcast, lookup_join
from clickmart.workspace import materialize, temporary_folder

# Number of iterations in one query plan before the lineage is truncated.
STEPS_PER_PLAN = 5


def propagate(
    edges: DataFrame, initial_values: DataFrame, num_iterations: int
) -> DataFrame:
    """Propagate values along weighted edges for ``num_iterations`` synchronous iterations.

    ``edges`` is (source, target, weight) and ``initial_values`` is (node, value). Each iteration sets a node to the
    sum of weight times source value over its incoming edges. Nodes that receive no value are dropped.
    """
    with temporary_folder(edges.sparkSession, "propagate") as temp_dir:
        edges = materialize(edges.withColumnRenamed("source", "node"), temp_dir)
        nodes = edges.select("target").union(initial_values.select("node")).distinct()
        hot_keys = (
            None
            if fits_broadcast(nodes.withColumn("value", lit(0.0)))
            else HotKeys.of(edges, "node")
        )

        def join_edges(values: DataFrame) -> DataFrame:
            """Join ``values`` to the edges. Both strategies reuse one edge shuffle per plan and avoid sorting."""
            if hot_keys:
                return hot_keys.join(edges, values.hint("shuffle_hash"))
            # The node count is small, which also bounds the number of edges per target.
            return edges.repartition("target").join(broadcast(values), "node")

        values, weighted_sum = initial_values, F.sum(
            col("weight") * col("value")
        ).alias("value")
        for iteration in range(1, num_iterations + 1):
            values = (
                join_edges(values)
                .groupBy(col("target").alias("node"))
                .agg(weighted_sum)
            )
            if iteration % STEPS_PER_PLAN == 0 and iteration < num_iterations:
                values = materialize(values, temp_dir)
        return materialize(values)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node by an undirected (a, b) edge.

    Each component is labeled with one of its nodes. Every iteration merges each node into its neighbor with
    the lowest hash, then contracts the resulting groups into the nodes of a smaller graph. This converges in a
    logarithmic number of iterations regardless of graph diameter (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges = materialize(_normalize_edges(edges), temp_dir)
        label_history, is_small = [], False
        while not label_history or not edges.isEmpty():
            labels = materialize(
                _find_min_neighbors(edges, seed=len(label_history)), temp_dir
            )
            is_small = is_small or fits_broadcast(labels)  # the graph only shrinks
            label_history.append((labels, is_small))
            edges = materialize(
                _normalize_edges(_relabel_nodes(edges, ["a", "b"], labels, is_small)),
                temp_dir,
            )
        components, is_small = label_history.pop()
        for labels, labels_are_small in reversed(label_history):
            components, is_small = (
                _relabel_nodes(labels, ["component"], components, is_small),
                labels_are_small,
            )
        return materialize(components.select("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), column).alias("place"), col(column).alias("node"))
        for column in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame, is_small: bool
) -> DataFrame:
    """Replace the nodes in ``columns`` with their component labels, leaving unlabeled nodes unchanged."""
    relabeled_df = df
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("component").alias("_name")
        )
        relabeled_df = lookup_join(relabeled_df, lookup, column, "left", df, is_small)
        relabeled_df = relabeled_df.withColumn(column, coalesce("_name", column)).drop(
            "_name"
        )
    return relabeled_df
