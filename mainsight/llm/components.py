"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of the graph size rather than with its diameter.
Each task also contracts its own edges locally, which eliminates most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least

from mainsight.operators.joins import salted_join
from mainsight.sources.workspace import ship_package, snapshot

# Approximate number of edges a task contracts at a time.
MAX_EDGES_PER_BATCH = 1 << 20


def find_connected_components(
    pairs: DataFrame, max_tasks: int, batch_size: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each `node` in the id pairs to its `root`, the smallest id in its component.

    Roots have no row of their own. Self-loops and pairs containing a null are ignored. At most
    `max_tasks` tasks contract the edges, since contraction is more effective on larger partitions.
    """
    ship_package(pairs.sparkSession)
    endpoints = [col(name).cast("long") for name in pairs.columns]
    edges = pairs.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = edges.where("node > root")
    while True:
        # Contracting before the shuffle reduces a high-degree node to one edge per task.
        edges_by_node = _contract_edges(
            edges.coalesce(max_tasks), batch_size
        ).repartition("node")
        star_edges = snapshot(
            _contract_edges(edges_by_node.coalesce(max_tasks), batch_size)
        )
        endpoints_df = star_edges.selectExpr(
            "stack(2, node, true, root, false) AS (id, below)", "root"
        )
        degrees = snapshot(
            endpoints_df.groupBy(col("id").alias("root"))
            .agg(
                F.min("root").alias("least"),
                count_if("below").alias("n_roots"),
                count_if(~col("below")).alias("n_rows"),
            )
            .coalesce(max_tasks)
        )
        if degrees.where("n_roots > 1 OR n_roots > 0 AND n_rows > 0").isEmpty():
            return star_edges
        joined_df = salted_join(
            star_edges, degrees.where("n_rows > 0"), ["root"], "node", counts=degrees
        )
        edges = joined_df.selectExpr("node", "least AS root")


def _contract_edges(edges: DataFrame, batch_size: int) -> DataFrame:
    """Contract each batch of edges so nodes point to the smallest node in their local component.

    Sorting keeps a node's edges adjacent and makes the output deterministic across task retries.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), np.int64)]
        n_buffered = 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            n_buffered += batch.num_rows
            if n_buffered >= batch_size:
                star_edges = _to_star_edges(np.hstack(buffer))
                # Carry over the largest node's edge to merge with any it has in the next batch.
                buffer, n_buffered = [star_edges[:, -1:]], 0
                yield pa.record_batch(list(star_edges[:, :-1]), ["node", "root"])
        yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["node", "root"])

    return edges.sortWithinPartitions("node", "root").mapInArrow(
        contract_partition, "node bigint, root bigint"
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
