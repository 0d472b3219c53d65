"""Iterative graph algorithms on DataFrames.

Each iteration uses joins and partial aggregations, so the edges of a high-degree node are never
collected in one task. Each result is materialized to shared scratch storage, with convergence
metrics computed in the same pass, and is deleted once the next result has been written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.joins import lookup_join
from railtally.workspace import IterationScratch, materialize, materialize_measuring


def lowest_costs(
    sources: DataFrame,
    keys: Sequence[str],
    cost_col: str,
    expand: Callable[[DataFrame, list], DataFrame],
    subgraph_key: Column | None = None,
) -> DataFrame:
    """Compute the minimum ``cost_col`` to reach each node from the nodes in ``sources``.

    ``expand`` takes the frontier (nodes whose cost just decreased) and returns the nodes and costs
    reachable in one more hop. Iteration stops when no cost decreases. If the graph has a few
    disjoint subgraphs, such as one per date, ``expand`` also receives the values of
    ``subgraph_key`` that have not yet converged.
    """
    subgraph_key = F.lit(0) if subgraph_key is None else subgraph_key
    active_subgraphs = F.collect_set(F.when(F.col("_fell"), subgraph_key))
    sources = sources.select(*keys, cost_col, F.lit(True).alias("_fell"))
    best_costs, metrics = materialize_measuring(sources, parts=active_subgraphs)
    min_cost = F.min(cost_col)
    scratch = IterationScratch(sources.sparkSession)
    while metrics["parts"]:
        with scratch.step():
            candidates = expand(
                best_costs.filter("_fell").drop("_fell"), metrics["parts"]
            )
            merged = (
                best_costs.select(*keys, cost_col, F.col(cost_col).alias("_before"))
                .unionByName(
                    candidates.select(*keys, cost_col), allowMissingColumns=True
                )
                .groupBy(*keys)
                .agg(
                    min_cost.alias(cost_col),
                    (~min_cost.eqNullSafe(F.min("_before"))).alias("_fell"),
                )
            )
            best_costs, metrics = materialize_measuring(merged, parts=active_subgraphs)
    return best_costs.drop("_fell")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component, given
    undirected edges (``a``, ``b``). Roots have no row of their own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a long chain converges in a logarithmic number of iterations.
    """
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root")).distinct()
    fingerprint = None
    scratch = IterationScratch(links.sparkSession)
    while True:
        prev_fingerprint = fingerprint
        with scratch.step():
            edges, fingerprint = materialize_measuring(
                edges,
                edges=F.count("*"),
                checksum=F.bit_xor(F.xxhash64("node", "root")),
            )
        if fingerprint == prev_fingerprint:
            return edges
        edges = _small_star(_large_star(edges))


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from edges (``source``, ``target``, ``weight``).

    Each node distributes its score in proportion to its outgoing edge weights. Dangling nodes (no
    outgoing edges) distribute theirs uniformly over all nodes, so the scores always sum to 1.
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    endpoints = edges.select("node", "weight").union(edges.select("target", F.lit(0)))
    is_dangling = F.col("outflow") == 0
    nodes, counts = materialize_measuring(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")),
        nodes=F.count("*"),
        stranded=F.count_if(is_dangling),
    )
    uniform_score = 1 / max(counts["nodes"], 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    dangling_mass = counts["stranded"] * uniform_score
    scratch = IterationScratch(edges.sparkSession)
    for _ in range(num_iterations):
        contributions = lookup_join(edges, scores, ["node"]).select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("weight") / F.col("outflow")).alias("received"),
        )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        scores = (
            nodes.withColumn("received", F.lit(0.0))
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("outflow").alias("outflow"),
                (base_score + damping * F.sum("received")).alias("score"),
            )
        )
        with scratch.step():
            scores, metrics = materialize_measuring(
                scores, unplaced=F.sum(F.when(is_dangling, F.col("score")))
            )
        dangling_mass = metrics["unplaced"] or 0.0
    return scores.select("node", "score")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(
        source.alias("node"), F.col("smallest").alias("root")
    ).distinct()
