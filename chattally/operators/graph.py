"""PageRank and connected components for graphs whose node ids are non-empty strings."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.operators.skew import ROWS_PER_SHARD, salted_join
from chattally.schemas import empty_dataframe
from chattally.workspace import (
    cached,
    materialize,
    choose_num_partitions,
    temporary_tables,
)

_DANGLING_POOL_NODE = ""
_CHECKPOINT_INTERVAL = 5
_PASSES_PER_SEED = 8


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank over edges with columns ``source``, ``target`` and ``weight``.

    Returns ``node``, its incoming ``weight`` and its ``score``. A dangling node (one with no
    outgoing edges) distributes its score evenly across all nodes, so the scores sum to 1.

    The edges are partitioned once and cached; iterations shuffle only the scores. A node with more
    than ``rows_per_shard`` outgoing edges is split into shards, and its score is replicated to each.
    """
    spark = edges.sparkSession
    with temporary_tables(spark, "page-rank") as checkpoint:
        edges = checkpoint(edges)
        nodes = checkpoint(_compute_node_stats(edges, rows_per_shard))
        node_count, dangling_count, edge_count = nodes.agg(
            F.count("*"), F.count_if(F.col("out_links") == 0), F.sum("out_links")
        ).first()
        if not node_count:
            return empty_dataframe(spark, "node string, weight bigint, score double")

        pool_shards = F.lit(math.ceil(node_count / rows_per_shard)).cast("bigint")
        initial_scores = nodes.select(
            "node", "shards", F.lit(1 / node_count).alias("score")
        ).union(
            spark.range(1).select(
                F.lit(_DANGLING_POOL_NODE),
                pool_shards,
                F.lit(dangling_count / node_count),
            )
        )
        transitions = checkpoint(
            _build_transitions(
                edges, nodes, initial_scores, pool_shards, edge_count, rows_per_shard
            )
        )
        join_keys = ["node", "shard"]
        num_partitions = choose_num_partitions(spark, edge_count + node_count)
        with cached(
            transitions.repartition(num_partitions, *join_keys).sortWithinPartitions(
                *join_keys
            )
        ) as transitions:
            scores = initial_scores
            for iteration in range(1, iterations + 1):
                scores = _propagate_scores(scores, transitions, damping)
                if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                    scores = checkpoint(scores)
            scored_nodes = nodes.select("node", "weight").join(
                scores.drop("shards"), "node"
            )
            return materialize(scored_nodes, "page-rank")


def _compute_node_stats(edges: DataFrame, rows_per_shard: int) -> DataFrame:
    endpoints = edges.select(
        "weight", F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    is_outgoing = F.col("end") == 0
    return (
        endpoints.groupBy("node")
        .agg(
            F.sum(F.when(is_outgoing, 0).otherwise(F.col("weight"))).alias("weight"),
            F.sum(F.when(is_outgoing, F.col("weight"))).alias("out_weight"),
            F.count_if(is_outgoing).alias("out_links"),
        )
        .withColumn(
            "shards", F.greatest(F.ceil(F.col("out_links") / rows_per_shard), F.lit(1))
        )
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    initial_scores: DataFrame,
    pool_shards: Column,
    edge_count: int,
    rows_per_shard: int,
) -> DataFrame:
    """Build the transition matrix: the ``share`` of each ``node``'s score sent to each ``target``.

    A virtual pool node holds the total score of the dangling nodes. Every transition into a
    dangling node is duplicated into the pool, and the pool links to all nodes with weights taken
    from ``initial_scores``. Each iteration is then one join and one aggregation, with no need to
    collect the dangling total on the driver.
    """
    join_options = {"max_rows": edge_count, "rows_per_shard": rows_per_shard}
    sources = nodes.select(F.col("node").alias("source"), "out_weight", "shards")
    targets = nodes.select(
        F.col("node").alias("target"),
        F.col("shards").alias("target_shards"),
        "out_links",
    )
    edges_with_source = salted_join(edges, sources, "source", **join_options)
    enriched_edges = salted_join(edges_with_source, targets, "target", **join_options)
    to_pool = F.col("to_pool")
    edge_transitions = enriched_edges.withColumn(
        "to_pool",
        F.explode(F.array_distinct(F.array(F.lit(False), F.col("out_links") == 0))),
    ).select(
        F.col("source").alias("node"),
        "shards",
        F.when(to_pool, _DANGLING_POOL_NODE).otherwise(F.col("target")).alias("target"),
        F.when(to_pool, pool_shards)
        .otherwise(F.col("target_shards"))
        .alias("target_shards"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
        F.xxhash64("target").alias("salt"),
    )
    pool_transitions = initial_scores.select(
        F.lit(_DANGLING_POOL_NODE),
        pool_shards,
        "node",
        "shards",
        "score",
        F.xxhash64("node"),
    )
    return edge_transitions.union(pool_transitions).select(
        "node",
        F.pmod("salt", "shards").alias("shard"),
        "target",
        "target_shards",
        "share",
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    teleport = F.when(F.col("node") == _DANGLING_POOL_NODE, 1 - damping).otherwise(0.0)
    outgoing_scores = scores.select(
        "node",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        (damping * F.col("score") + teleport).alias("outflow"),
    )
    return (
        outgoing_scores.join(transitions, ["node", "shard"])
        .groupBy("target", "target_shards")
        .agg(F.sum(F.col("outflow") * F.col("share")))
        .toDF("node", "shards", "score")
    )


def connected_components(
    edges: DataFrame, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    Edges are undirected. Each pass labels every node with its minimum neighbour, itself included,
    under a pseudo-random ordering, then contracts nodes that share a label. The graph shrinks
    geometrically, so even a long chain takes a logarithmic number of passes (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    with temporary_tables(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(_to_undirected(edges))
        contractions = []
        while edge_count := edges.count():
            join_options = {
                "max_rows": 2 * edge_count,
                "rows_per_shard": rows_per_shard,
            }
            representatives = checkpoint(
                _find_min_neighbours(edges, seed=len(contractions) // _PASSES_PER_SEED)
            )
            contractions.append((representatives, join_options))
            edges = checkpoint(_contract_edges(edges, representatives, join_options))
        if not contractions:
            return empty_dataframe(
                edges.sparkSession, "node string, component string, size bigint"
            )

        labels, join_options = contractions.pop()
        for representatives, join_options in reversed(contractions):
            later_labels = labels.toDF("name", "later_name")
            labels = checkpoint(
                salted_join(
                    representatives, later_labels, "name", "left", **join_options
                ).select("node", F.coalesce("later_name", "name").alias("name"))
            )
        components = labels.groupBy("name").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return materialize(
            salted_join(labels, components, "name", **join_options).drop("name"),
            "components",
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("source", "target")
    return (
        edges.select(F.least(*endpoint_cols), F.greatest(*endpoint_cols))
        .toDF(*endpoint_cols)
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint_col).alias("rank"),
            F.col(endpoint_col).alias("id"),
        )
        for endpoint_col in ("source", "target")
    )
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(source, target).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["id"].alias("name"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, join_options: dict
) -> DataFrame:
    for endpoint_col in ("source", "target"):
        joined_df = salted_join(
            edges,
            representatives.toDF(endpoint_col, "name"),
            endpoint_col,
            **join_options,
        )
        edges = joined_df.withColumn(endpoint_col, F.col("name")).drop("name")
    return _to_undirected(edges.filter(F.col("source") != F.col("target")))
