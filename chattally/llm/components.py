"""Connected components over integer ids, using per-task union-find and pointer jumping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.tasks import map_hash_partitions
from chattally.operators.skew import salted_join
from chattally.workspace import Materializer

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, store: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``links`` is a materialized edge list. Each task contracts about ``edges_per_task`` edges into
    stars rooted at their smallest ids. While there are several tasks, each edge is then redirected
    to its root's own root (pointer jumping), and the edges are repartitioned by their larger
    endpoint, which spreads even the largest star across all tasks.
    """
    links = links.toDF("node", "root")
    partition_cols = ["node", "root"]
    while True:
        n_edges = links.count()
        n_tasks = max(math.ceil(n_edges / edges_per_task), 1)
        stars = store(
            map_hash_partitions(
                links,
                partition_cols,
                n_tasks,
                _contract_to_stars,
                "node bigint, root bigint",
            )
        )
        if n_tasks == 1:
            return stars
        parents = stars.groupBy("node").agg(F.min("root"), F.count("*"))
        parents = store(parents.toDF("root", "next_root", "n_roots"))
        jumps = store(salted_join(stars, parents, "root", "left", max_rows=n_edges))
        if (
            jumps.filter("next_root IS NOT NULL").isEmpty()
            and parents.filter("n_roots > 1").isEmpty()
        ):
            return stars
        redirected = jumps.select("node", F.coalesce("next_root", "root").alias("root"))
        links = store(redirected.distinct())
        partition_cols = ["node"]


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    (left, right), roots = endpoints.reshape(2, -1), np.arange(len(ids))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = ids[roots] != ids
    return pa.table({"node": ids[is_leaf], "root": ids[roots[is_leaf]]})
