"""Connected components and single-linkage edge selection for graphs stored as edge tables."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from segmill import limits
from segmill.functions.arrays import component_roots
from segmill.operators.relational.joins import lookup_join
from segmill.operators.relational.running import max_group_size, with_running_totals
from segmill.runtime import Sized, materialize, union_all

# Number of edges sampled to choose a pivot distance that splits a large edge table roughly in half.
_PIVOT_SAMPLE = 101


def connected_components(edges: Sized, max_task_edges: int | None = None) -> DataFrame:
    """Compute the connected components of multiple graphs, one per ``group``.

    ``edges`` has the bigint columns ``group``, ``a`` and ``b``. The result has ``group``, ``node``
    and ``component``, the smallest node ID in the component. While any graph is too large for one
    task, every node is contracted into a pseudo-randomly chosen neighbor, which removes a
    constant fraction of the nodes per iteration (Lacki, Mirrokni and Wlodarczyk, 2018). Each contracted
    graph, at most ``max_task_edges`` edges (by default ``limits.TASK_ROWS``), is then labeled in memory.
    """
    max_task_edges = limits.TASK_ROWS if max_task_edges is None else max_task_edges
    remaining = edges.derive(edges.df.select("group", "a", "b"))
    if remaining.rows > limits.SINGLE_PARTITION_ROWS:
        remaining = materialize(remaining.df)
    contractions = []
    while (
        remaining.rows > max_task_edges
        and max_group_size(remaining.df, ["group"]) > max_task_edges
    ):
        contractions.append(
            materialize(_min_hash_neighbors(remaining.df, seed=len(contractions)))
        )
        contracted = between_components(remaining.df, contractions[-1])
        remaining = materialize(contracted.select("group", "a", "b").distinct())

    schema = "group long, node long, component long"
    if remaining.rows <= limits.SINGLE_PARTITION_ROWS:
        labels = remaining.compact.mapInArrow(_label_partition, schema)
    else:
        labels = remaining.df.groupBy("group").applyInArrow(_label_in_memory, schema)
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = _relabel(contraction.df, "component", materialize(labels))
    labels = materialize(labels).df
    min_nodes = labels.groupBy("group", "component").agg(
        F.min("node").alias("smallest")
    )
    return _relabel(
        labels, "component", materialize(min_nodes.toDF("group", "node", "component"))
    )


def label_components(edges: Sized) -> DataFrame:
    """Return ``group``, ``node`` and ``segment``, numbering components from 0 in order of their smallest node."""
    components = connected_components(edges).selectExpr(
        "*", "int(node = component) AS opens"
    )
    nodes = edges.derive(components, 2)
    nodes = nodes if nodes.rows <= limits.WINDOW_ROWS else materialize(components)
    ranked = with_running_totals(nodes, ["group"], ["component", "node"], ["opens"])
    return ranked.selectExpr(
        "group", "node", "int(opens_before + opens - 1) AS segment"
    )


def single_linkage_edges(edges: DataFrame, merges: int) -> DataFrame:
    """Return edges that form the same components as the ``merges`` shortest minimum spanning tree edges.

    ``edges`` is one graph with ``a``, ``b`` and ``distance`` and no duplicate pairs. While it is too
    large for one task, it is split at a pivot distance. If the shorter half yields more than ``merges``
    merges, the longer half is discarded; otherwise the whole shorter half is selected and contracted.
    """
    sort_key = struct("distance", "a", "b").alias("link")
    remaining = materialize(
        edges.select(lit(0).cast("long").alias("group"), "a", "b", sort_key)
    )
    selected_dfs = []
    while remaining.rows > limits.TASK_ROWS:
        sample = (
            remaining.df.orderBy(xxhash64("link")).select("link").take(_PIVOT_SAMPLE)
        )
        pivot = sorted(row.link for row in sample)[(len(sample) - 1) // 2]
        pivot = struct(*map(lit, pivot)).cast(
            "struct<distance: double, a: long, b: long>"
        )
        short_edges = remaining.df.filter(col("link") <= pivot)
        components = connected_components(remaining.derive(short_edges))
        labels = materialize(components, merges=expr("count_if(node != component)"))
        if labels.figures["merges"] > merges:
            remaining = materialize(short_edges)
        else:
            selected_dfs.append(short_edges.select("link.a", "link.b"))
            merges -= labels.figures["merges"]
            remaining = materialize(between_components(remaining.df, labels))

    def select_shortest_edges(batches):
        for table in _concat_batches(batches):
            links = (
                table["link"].combine_chunks().take(_select_merge_edges(table, merges))
            )
            yield pa.record_batch({"a": links.field("a"), "b": links.field("b")})

    sorted_edges = remaining.df.coalesce(1).sortWithinPartitions("link")
    return union_all(
        [
            *selected_dfs,
            sorted_edges.mapInArrow(select_shortest_edges, "a long, b long"),
        ]
    )


def between_components(edges: DataFrame, labels: Sized) -> DataFrame:
    """Return the inter-component edges, with endpoints replaced by component IDs so that ``a`` < ``b``."""
    relabeled = _relabel(_relabel(edges, "a", labels), "b", labels).filter("a != b")
    return relabeled.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors."""
    hash_a, hash_b = (xxhash64(endpoint, lit(seed)) for endpoint in "ab")
    candidates = edges.select(
        "group",
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("group", "node").agg(
        min_by("leader", "priority").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: Sized) -> DataFrame:
    """Replace node IDs in ``column`` with their component from ``labels``, leaving unmatched nodes unchanged."""
    mapping = labels.derive(labels.df.toDF("group", column, "_label"))
    joined = lookup_join(df, mapping, ["group", column], "left", width=3)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _concat_batches(batches) -> list[pa.Table]:
    """Concatenate a partition's batches into a single-table list, or return ``[]`` for an empty partition."""
    batches = list(batches)
    return [pa.Table.from_batches(batches)] if batches else []


def _index_endpoints(edges: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (group, node) pairs and each edge's endpoints as indices into them."""
    groups, group_idx = np.unique(edges["group"].to_numpy(), return_inverse=True)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    codes, endpoint_idx = np.unique(
        np.tile(group_idx, 2) * len(nodes) + node_idx, return_inverse=True
    )
    return (
        groups[codes // len(nodes)],
        nodes[codes % len(nodes)],
        *np.split(endpoint_idx, 2),
    )


def _label_in_memory(edges: pa.Table) -> pa.Table:
    groups, nodes, a, b = _index_endpoints(edges)
    return pa.table(
        {
            "group": groups,
            "node": nodes,
            "component": nodes[component_roots(len(nodes), a, b)],
        }
    )


def _label_partition(batches):
    for edges in _concat_batches(batches):
        yield from _label_in_memory(edges).to_batches()


def _select_merge_edges(edges: pa.Table, merges: int) -> np.ndarray:
    """Return the indices of the shortest prefix of ``edges`` that yields ``merges`` merges."""
    _, nodes, a, b = _index_endpoints(edges)

    def count_merges(num_edges):
        roots = component_roots(len(nodes), a[:num_edges], b[:num_edges])
        return np.count_nonzero(roots != np.arange(len(nodes)))

    return np.arange(bisect_left(range(len(a)), merges, key=count_merges))
