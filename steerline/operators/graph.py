"""Join-based graph algorithms whose iteration count is logarithmic in the graph's depth."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from steerline.operators.skew import salted_join
from steerline.storage.folders import materialize


def _materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``df`` and collect the given metrics in the same job."""
    observation = Observation()
    named_metrics = [metric.alias(f"figure_{i}") for i, metric in enumerate(metrics)]
    materialized = materialize(df.observe(observation, *named_metrics), "graph")
    return materialized, tuple(observation.get.values())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of node ``a`` and its neighbours. Salting spreads high-degree nodes across tasks."""
    nodes = edges.groupBy("a").agg(
        F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("degree")
    )
    return salted_join(edges, nodes, ["a"], "degree", F.col("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("b") > F.col("a")
    )
    return larger_neighbours.select(
        F.col("b").alias("a"), F.col("least").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable over undirected edges ``a``-``b``.

    Isolated nodes and each component's smallest node are omitted. Implements the alternating
    star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    checksum_metrics = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    stars, checksum = _materialize_with_metrics(
        oriented_edges.filter(F.col("a") != F.col("b")), *checksum_metrics
    )
    while checksum[0]:
        stars, new_checksum = _materialize_with_metrics(
            _small_star(materialize(_large_star(stars), "graph")), *checksum_metrics
        )
        if new_checksum == checksum:
            break
        checksum = new_checksum
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``edges`` must have one row per pair, with a non-negative cost. ``n_links`` is the lowest hop count among
    the minimum-cost paths. Each iteration doubles the path length covered: a longer shortest path of up to
    ``2 * max_hops`` edges starts with a shortest path of exactly ``max_hops``, so only those are extended.
    """
    max_hops = 1
    direct_paths = edges.select("source", "target", "cost", F.lit(1).alias("n_links"))
    best_paths, (longest_path_hops,) = _materialize_with_metrics(
        direct_paths.filter(F.col("source") != F.col("target")), F.max("n_links")
    )
    while longest_path_hops is not None and longest_path_hops >= max_hops:
        head = best_paths.filter(F.col("n_links") >= max_hops).alias("head")
        tail = best_paths.alias("tail")
        extended_paths = head.join(
            tail, F.col("head.target") == F.col("tail.source")
        ).select(
            "head.source",
            "tail.target",
            (F.col("head.cost") + F.col("tail.cost")).alias("cost"),
            (F.col("head.n_links") + F.col("tail.n_links")).alias("n_links"),
        )
        min_cost_paths = (
            best_paths.unionByName(
                extended_paths.filter(F.col("source") != F.col("target"))
            )
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "n_links")).alias("path"))
        )
        best_paths, (longest_path_hops,) = _materialize_with_metrics(
            min_cost_paths.select("source", "target", "path.*"), F.max("n_links")
        )
        max_hops *= 2
    return best_paths
