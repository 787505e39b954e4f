"""Graph algorithms implemented as iterative joins.

A graph is a DataFrame of `src`, `dst` and a positive `weight`, with one row per pair of distinct,
non-null nodes. Each loop checkpoints its state to shared storage; the driver only checks for convergence.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from holdlog.storage.workspace import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 8


def top_edges_by_weight(edges: DataFrame, limit: int) -> DataFrame:
    """Return each node's top `limit` outgoing edges by weight, ranked in `place`. Ties go to the smaller `dst`."""
    rank = row_number().over(Window.partitionBy("src").orderBy(desc("weight"), "dst"))
    return edges.withColumn("place", rank).where(col("place") <= limit)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Symmetrize the graph: return an edge in each direction, weighted by the sum of both directions."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    bidirectional = edges.select(inline(array(forward, backward)), "weight")
    return bidirectional.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted in-degree (`weight_in`) and out-degree (`weight_out`) of each `node`."""
    incoming = edges.select(
        col("dst").alias("node"), col("weight").alias("in"), lit(0).alias("out")
    )
    outgoing = edges.select(
        col("src").alias("node"), lit(0).alias("in"), col("weight").alias("out")
    )
    totals = [F.sum("in").alias("weight_in"), F.sum("out").alias("weight_out")]
    return incoming.unionByName(outgoing).groupBy("node").agg(*totals)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each node's `weighted_degrees` and weighted PageRank `score`. Scores sum to 1.

    Iteration stops when no score's relative change in the last step exceeds `tolerance`.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    edges = checkpoint(edges)
    nodes = checkpoint(weighted_degrees(edges))
    transitions = materialize(_build_transitions(edges, nodes, damping))
    ranks = _run_power_iterations(
        nodes.select(array("node").alias("at"), lit(1.0).alias("share")), transitions
    )
    while not ranks.where(F.abs("change") > tolerance * col("share")).isEmpty():
        ranks = _run_power_iterations(ranks, transitions)
    node_ranks = nodes.join(ranks, array("node") == col("at"))
    return node_ranks.select(
        *nodes.columns,
        (col("share") / node_ranks.agg(F.sum("share")).scalar()).alias("score"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transition matrix: the fraction (`chance`) of rank moving from node `at` to node `to` per step.

    A virtual null node accumulates the rank about to teleport and redistributes it uniformly. This needs
    two rows per node instead of one per pair, and no global sum between steps. Nodes are wrapped in
    arrays to make the join keys null-safe.
    """
    teleport_node = array(lit(None).cast(nodes.schema["node"].dataType))
    edge_transitions = edges.join(nodes, col("src") == col("node")).select(
        array("src").alias("at"),
        "dst",
        (damping * col("weight") / col("weight_out")).alias("chance"),
    )
    node_transitions = edge_transitions.union(
        nodes.select(teleport_node, "node", 1 / nodes.agg(F.count("*")).scalar())
    )
    teleport_probability = when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    teleport_transitions = (
        node_transitions.join(nodes, col("dst") == col("node"))
        .groupBy("at")
        .agg(
            teleport_node.alias("to"),
            F.sum(col("chance") * teleport_probability).alias("chance"),
        )
    )
    return node_transitions.select(
        "at", array("dst").alias("to"), "chance"
    ).unionByName(teleport_transitions)


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run `_STEPS_PER_CHECKPOINT` iterations and return the ranks with their `change` in the last one."""
    for _ in range(_STEPS_PER_CHECKPOINT):
        previous_ranks = ranks.select("at", col("share").alias("earlier_share"))
        ranks = (
            transitions.join(previous_ranks, "at")
            .groupBy(col("to").alias("at"))
            .agg(F.sum(col("earlier_share") * col("chance")).alias("share"))
        )
    change = col("share") - col("earlier_share")
    return materialize(
        ranks.join(previous_ranks, "at").select("at", "share", change.alias("change"))
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `src` to every other reachable `dst`, along with the smallest
    `first_stop` among the shortest paths.

    Runs a breadth-first search from all nodes at once. Each pair is expanded once along its destination's
    outgoing edges, so intermediate rows are bounded by the result size times the out-degree.
    """
    paths = checkpoint(
        edges.select("src", "dst", lit(1).alias("hops"), col("dst").alias("first_stop"))
    )
    next_hops = paths.select(col("src").alias("via"), "dst")
    for hops in count(1):
        frontier = paths.where(col("hops") == hops).withColumnRenamed("dst", "via")
        if frontier.isEmpty():
            break
        extended = (
            frontier.join(next_hops, "via")
            .where(col("src") != col("dst"))
            .withColumn("hops", lit(hops + 1))
        )
        paths = checkpoint(
            paths.unionByName(extended.drop("via"))
            .groupBy("src", "dst")
            .agg(F.min(struct("hops", "first_stop")).alias("best"))
            .select("src", "dst", "best.*")
        )
    return paths


def cluster_by_heaviest_neighbour(edges: DataFrame) -> DataFrame:
    """Link each `node` of an undirected graph to its heaviest neighbour (`partner`) and label the
    resulting connected components with a `root`.

    Weights are non-decreasing along a chain of partners, so every chain ends in a mutual pair. The
    smaller node of that pair is the root, which pointer doubling finds in O(log n) iterations.
    """
    partners = checkpoint(
        top_edges_by_weight(edges, 1).select(
            col("src").alias("node"), col("dst").alias("partner")
        )
    )
    partner_lookup = partners.select(
        col("node").alias("partner"), col("partner").alias("their_partner")
    )
    is_mutual = col("their_partner") == col("node")
    pointers = checkpoint(
        partners.join(partner_lookup, "partner").select(
            "node",
            "partner",
            when(is_mutual, least("node", "partner"))
            .otherwise(col("their_partner"))
            .alias("root"),
            is_mutual.alias("settled"),
        )
    )
    while not pointers.where(~col("settled")).isEmpty():
        next_pointers = pointers.select(col("node").alias("via"), "root", "settled")
        doubled = pointers.select("node", "partner", col("root").alias("via")).join(
            next_pointers, "via"
        )
        pointers = materialize(doubled.drop("via"))
    return pointers.drop("settled")


def bounded_clusters(edges: DataFrame, max_size: int) -> DataFrame:
    """Assign each `node` of an undirected graph to a `cluster` of at most `max_size` nodes, favouring high
    intra-cluster weight. A cluster is identified by its smallest node.

    Uses heavy-edge coarsening (Karypis and Kumar, 1998). Cluster sizes roughly double per pass, until no
    adjacent clusters can merge within the limit. During coarsening, a cluster is a struct of its `volume`
    (the total weight of its edges) and its `nodes`.
    """
    edges = checkpoint(edges)
    singletons = edges.groupBy("src").agg(
        struct(F.sum("weight").alias("volume"), array("src").alias("nodes"))
    )
    cluster_edges = checkpoint(
        edges.join(singletons.toDF("src", "from_cluster"), "src")
        .join(singletons.toDF("dst", "to_cluster"), "dst")
        .select(
            col("from_cluster").alias("src"), col("to_cluster").alias("dst"), "weight"
        )
    )
    while not (
        merges := materialize(_find_cluster_merges(cluster_edges, max_size))
    ).isEmpty():
        for endpoint in ("src", "dst"):
            joined = cluster_edges.join(
                merges.toDF(endpoint, "merged"), endpoint, "left"
            )
            cluster_edges = joined.withColumn(
                endpoint, coalesce("merged", endpoint)
            ).drop("merged")
        cluster_edges = checkpoint(
            cluster_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
    clusters = cluster_edges.select("src.nodes").distinct()
    return clusters.select(
        explode("nodes").alias("node"), array_min("nodes").alias("cluster")
    )


def _find_cluster_merges(cluster_edges: DataFrame, max_size: int) -> DataFrame:
    """Map each `cluster` that merges in this pass to the resulting `merged` cluster.

    A cluster proposes to merge into its highest-affinity neighbour if that neighbour has the larger volume.
    A merge target drops its own proposal and accepts as many as fit. Affinity is edge weight normalized
    by the volumes; otherwise every cluster would pick the same high-volume neighbour.
    """
    src_size = size("src.nodes")
    remaining_capacity = max_size - size("dst.nodes")
    affinity = col("weight") / sqrt("src.volume") / sqrt("dst.volume")
    candidates = cluster_edges.where(
        (col("src") != col("dst")) & (src_size <= remaining_capacity)
    ).withColumn("weight", affinity)
    proposals = top_edges_by_weight(candidates, 1).where(col("src") < col("dst"))
    affinity_window = Window.partitionBy("dst").orderBy(desc("weight"), "src")
    merged = struct("volume", flatten("parts.nodes").alias("nodes"))
    return (
        proposals.join(proposals.select(col("dst").alias("src")), "src", "left_anti")
        .withColumn("fits", F.sum(src_size).over(affinity_window) <= remaining_capacity)
        .where("fits")
        .groupBy("dst")
        .agg(
            array_append(sort_array(collect_list("src")), col("dst")).alias("parts"),
            (F.sum("src.volume") + col("dst.volume")).alias("volume"),
        )
        .select(explode("parts").alias("cluster"), merged.alias("merged"))
    )
