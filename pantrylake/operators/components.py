"""Connected components by iterative graph contraction.

In each iteration, every task runs union-find on its own edges, an aggregation reconciles the local
labels, and the edges are relabeled. Nodes merge towards the lowest hash, reseeded each iteration, so
even a long chain shrinks by a constant factor each time. The edges of a high-degree node can span any
number of tasks. Once the remaining edges fit in one batch, a single task performs the final merge.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, min_by

from pantrylake.operators.joins import lookup_join
from pantrylake.operators.lineage import materialize_counted, materialize_table

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return (node, component) for every node with a neighbour. A component's ID is its smallest node.

    `edges` has two columns of the same string or integer type, and is treated as undirected.
    `edges_per_merge` bounds how many edges a task holds in memory at a time, and does not affect the result.
    """
    edges, edge_count = materialize_counted(_to_undirected(edges))
    label_history = []
    while edge_count > edges_per_merge:
        local_labels = _merge_neighbours(edges, len(label_history), edges_per_merge)
        labels = materialize_table(
            local_labels.groupBy("node").agg(min_by("label", "priority").alias("label"))
        )
        label_history.append(labels)
        edges, edge_count = materialize_counted(
            _to_undirected(_relabel(_relabel(edges, labels, "a"), labels, "b"))
        )

    labels = materialize_table(
        _merge_neighbours(edges.coalesce(1), None, edges_per_merge).drop("priority")
    )
    if not label_history:
        return labels.withColumnRenamed("label", "component")
    for prev_labels in reversed(label_history):
        labels = materialize_table(_relabel(prev_labels, labels, "label"))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "label").select("node", "component")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's component ID as `output_col`. An isolated node is its own component."""
    components = connected_components(edges).toDF(node_col, output_col)
    return lookup_join(df, components, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the edges (`src`, `dst`) into `root` and return the lowest node index in each node's component."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _to_undirected(edges: DataFrame) -> DataFrame:
    src, dst = (edges[name] for name in edges.columns)
    canonical_edges = edges.where(src != dst).select(
        least(src, dst).alias("a"), greatest(src, dst).alias("b")
    )
    return canonical_edges.distinct()


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(
        df, labels.select("node", "label").toDF(column, "_new"), column, "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _merge_neighbours(
    edges: DataFrame, iteration: int | None, edges_per_merge: int
) -> DataFrame:
    """Return task-local (node, label, priority) rows. Labels are chosen by hash, or by value if `iteration` is None."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_merge):
                buffer.append(batch.slice(start, edges_per_merge))
                if sum(chunk.num_rows for chunk in buffer) >= edges_per_merge:
                    yield _merge_edges(pa.Table.from_batches(buffer), iteration)
                    buffer = []
        if buffer:
            yield _merge_edges(pa.Table.from_batches(buffer), iteration)

    node_type = edges.dtypes[0][1]
    return edges.mapInArrow(
        merge_partition, f"node {node_type}, label {node_type}, priority bigint"
    )


def _merge_edges(edges: pa.Table, iteration: int | None) -> pa.RecordBatch:
    """Run vectorized union-find. Nodes are indexed in priority order, and each root is the lowest index in its tree."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    if iteration is None:
        priorities = pc.rank(endpoints.dictionary).to_numpy().view(np.int64)
    else:
        node_ids = endpoints.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        priorities = pd.util.hash_array(
            node_ids, hash_key=f"{iteration:016d}", categorize=False
        ).view(np.int64)
    sort_order = np.argsort(priorities)
    src, dst = np.argsort(sort_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    root = union_components(np.arange(len(sort_order)), src, dst)
    nodes = endpoints.dictionary.take(sort_order)
    return pa.record_batch(
        {
            "node": nodes,
            "label": nodes.take(root),
            "priority": priorities[sort_order][root],
        }
    )
