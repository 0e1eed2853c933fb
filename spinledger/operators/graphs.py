"""Iterative graph algorithms implemented with joins and aggregations."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.operators.joins import skew_join
from spinledger.sources.scratch import checkpoint

ITERATIONS_PER_CHECKPOINT = 5

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` in the edge list ``a``, ``b`` with its ``component``.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each task finds the components within its partition, and every node merges into
    the locally connected node with the lowest hash, reseeded on each iteration. The graph shrinks
    geometrically, so even a long chain takes O(log n) iterations, each cheaper than the last.
    """
    mappings = []
    node_type = edges.schema["a"].dataType.simpleString()
    while num_edges := (edges := checkpoint(_normalize_edges(edges))).count():
        order_cols = {
            f"order_{side}": xxhash64(lit(len(mappings)), side) for side in "ab"
        }
        # Larger partitions contract further, so coalescing saves iterations as the graph shrinks.
        coalesced = edges.coalesce(num_edges // EDGES_PER_TASK + 1)
        local_components = coalesced.withColumns(order_cols).mapInArrow(
            _find_local_components,
            f"node {node_type}, leader {node_type}, order bigint",
        )
        representative = min_by("leader", "order").alias("component")
        mapping = checkpoint(local_components.groupBy("node").agg(representative))
        mappings.append(mapping)
        edges = _remap_column(_remap_column(edges, "a", mapping), "b", mapping)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _remap_column(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ordered node of its component within each chunk of edges."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints, hashes = (
            pa.concat_arrays([batch[prefix + side] for side in "ab" for batch in chunk])
            for prefix in ("", "order_")
        )
        nodes = pc.unique(endpoints.take(pc.sort_indices(hashes)))
        a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        leaders = nodes.take(_min_component_labels(a, b, len(nodes)))
        leader_hashes = hashes.take(pc.index_in(leaders, endpoints))
        yield pa.record_batch(
            {"node": nodes, "leader": leaders, "order": leader_hashes}
        )


def _min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each index below ``num_nodes`` with the smallest index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using an (old, new) mapping table, keeping unmapped values."""
    joined = skew_join(df, mapping.toDF(column, "_new"), [column])
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``node`` to each ``target``.

    ``edges`` has ``node``, ``target`` and ``weight``. The restart probability is assigned to a null
    target, so each node's shares sum to 1.
    """
    edges = checkpoint(edges)
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges, out_weights, ["node"]).select(
        "node", "target", (damping * col("weight") / col("total")).alias("share")
    )
    restarts = nodes.join(out_weights, "node", "left").select(
        "node", when(col("total").isNull(), 1.0).otherwise(1 - damping).alias("share")
    )
    return checkpoint(transitions.unionByName(restarts, allowMissingColumns=True))


def personalized_page_rank(
    sources: Sequence[str], transitions: DataFrame, iterations: int
) -> DataFrame:
    """Compute each ``node``'s personalized PageRank ``score`` per ``source``, omitting zeros.

    Expects few sources: each gets its own column, so an iteration processes every transition once.
    Scores are partially aggregated before each shuffle, so a popular target causes no skew. Both
    join inputs come directly from a shuffle, so AQE can split a node with a high out-degree.
    """
    if not sources:
        return transitions.limit(0).toDF("source", "node", "score")
    score_cols = [f"score_{i}" for i in range(len(sources))]
    targets = when(isnull("target"), lit(list(sources))).otherwise(array("target"))

    def apply_restarts(incoming: DataFrame) -> DataFrame:
        """Reassign the null target's score in each column to that column's source node."""
        exprs = [
            f"if(target IS NULL AND pos != {i}, 0D, {c}) AS {c}"
            for i, c in enumerate(score_cols)
        ]
        return incoming.select("*", posexplode(targets)).selectExpr(
            "col AS node", *exprs
        )

    initial_exprs = [
        "string(NULL) AS target",
        *[f"1D AS {column}" for column in score_cols],
    ]
    scores = apply_restarts(
        transitions.sparkSession.range(1, numPartitions=1).selectExpr(*initial_exprs)
    )
    weighted_sums = [
        expr(f"sum({column} * share) AS {column}") for column in score_cols
    ]
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        # A hash join avoids re-sorting all transitions on every iteration.
        contributions = transitions.join(scores.hint("shuffle_hash"), "node")
        scores = apply_restarts(contributions.groupBy("target").agg(*weighted_sums))

    by_source = map_from_arrays(lit(list(sources)), array(*map(F.sum, score_cols)))
    return (
        scores.groupBy("node")
        .agg(by_source.alias("scores"))
        .select("node", explode("scores").alias("source", "score"))
        .filter(col("score") > 0)
    )


def page_rank(transitions: DataFrame, iterations: int) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, starting from a uniform distribution.

    ``transitions`` comes from ``build_transition_matrix``. The uniformly distributed part of the
    score is held by a virtual node whose transitions are the mean of all nodes' transitions. This
    avoids a global aggregation or a second join in each iteration.
    """
    nodes = transitions.filter(col("target").isNull()).select("node")
    num_nodes, max_node = nodes.agg(count("*"), F.max("node")).first()
    virtual_node = f"{max_node}*"
    mean_transitions = transitions.groupBy("target").agg(
        (F.sum("share") / num_nodes).alias("share")
    )
    augmented = transitions.unionByName(
        checkpoint(mean_transitions.withColumn("node", lit(virtual_node)))
    )

    scores = checkpoint(personalized_page_rank([virtual_node], augmented, iterations))
    uniform_score = (
        scores.filter(col("node") == virtual_node)
        .agg(F.sum("score") / num_nodes)
        .scalar()
    )
    return nodes.join(scores, "node", "left").select(
        "node", (zeroifnull("score") + uniform_score).alias("score")
    )
