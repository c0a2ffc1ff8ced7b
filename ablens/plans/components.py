"""Connected components by iterative graph contraction.

Each task contracts the edges in its partition into star graphs. A node that appears in several partitions
links their roots, and those links form a smaller graph that is contracted in the same way. A task emits
one row per node regardless of its degree, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64
from pyspark.sql.types import StructType

from ablens.plans.joins import lookup_join
from ablens.plans.scratch import store

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every node of the undirected, non-null edges ``a, b``.

    The component id is one of the component's nodes; which one is unspecified.
    """
    levels = []
    while True:
        edges = store(edges, "edges")
        num_partitions = edges.count() // edges_per_task + 1
        seed = len(levels)
        stars = store(
            _find_local_components(edges.repartition(num_partitions, "a", "b"), seed),
            "stars",
        )
        if num_partitions == 1:
            break
        parent = min_by("centre", struct(xxhash64("centre", lit(seed)), "centre"))
        levels.append(stars.groupBy("node").agg(parent.alias("parent")))
        root_edges = stars.select(
            col("centre").alias("a"), parent.over(Window.partitionBy("node")).alias("b")
        )
        edges = root_edges.where("a != b").distinct()

    labels = stars.withColumnRenamed("centre", "component")
    for parents in reversed(levels):
        resolved = lookup_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        labels = store(
            resolved.select("node", coalesce("component", "parent").alias("component")),
            "labels",
        )
    return labels


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, centre`` per partition, where ``centre`` is the local component's root (lowest-hash node).

    Reseeding the hash at each level shrinks a path graph by a steady fraction, regardless of node numbering.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if not pdfs:
            return
        pdf = pd.concat(pdfs)
        endpoints, nodes = pd.factorize(pd.concat([pdf["a"], pdf["b"]]))
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[endpoints] = np.concatenate([pdf["hash_a"], pdf["hash_b"]])
        hash_order = np.argsort(hashes, kind="stable")
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        parents = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pd.DataFrame({"node": nodes, "centre": nodes[parents]})

    node_type = edges.schema["a"].dataType
    hashed_edges = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    return hashed_edges.mapInPandas(
        contract_partition, StructType().add("node", node_type).add("centre", node_type)
    )
