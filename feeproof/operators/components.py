"""Connected components of a graph of any size.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The small-star step is extended to merge all nodes connected within an Arrow batch, which saves iterations.
No step collects a node's neighbours, so nodes of arbitrarily high degree are supported.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feeproof.operators.joins import lookup
from feeproof.sources.scratch import Workspace

# Pickle the mapInPandas function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes have no row of their own.

    `edges` must have two non-null columns of the same type, in either order.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    with Workspace("components") as workspace:
        stale_tables = []
        while True:
            # Unlike a checkpoint, writing a table resets the size estimates, which would compound across iterations.
            stars = workspace.spool(_small_star(directed_edges))
            workspace.release(*stale_tables)
            if _is_star_forest(stars):
                return workspace.keep(stars)
            min_neighbours = workspace.spool(
                stars.groupBy(col("node").alias("root")).agg(
                    F.min("root").alias("lowest")
                )
            )
            directed_edges, stale_tables = _large_star(stars, min_neighbours), [
                stars,
                min_neighbours,
            ]


def _small_star(edges: DataFrame) -> DataFrame:
    """Co-locate each node's edges to smaller nodes, then connect all of those nodes to the smallest."""
    return (
        edges.hint("rebalance", "node")
        .sortWithinPartitions("node")
        .mapInPandas(_merge_batches, edges.schema)
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return lookup(edges, min_neighbours, ["root"], spread_by="node").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing to a root with no outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_linked)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(is_linked) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def _merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codes, ids = pd.factorize(pd.concat([batch["node"], batch["root"]]), sort=True)
        endpoints = codes.reshape(2, -1)
        parent = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        non_roots = np.flatnonzero(parent != np.arange(len(ids)))
        yield pd.DataFrame({"node": ids[non_roots], "root": ids[parent[non_roots]]})
