"""Iterative graph algorithms over edges with ``source`` and ``target`` columns.

Each iteration is checkpointed to the session's shared directory, which truncates the lineage and
limits recomputation after an executor failure to one iteration. A checkpoint is deleted once no
later iteration reads it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardtalk.operators.joins import lookup_join, union_all
from wardtalk.sources.storage import ScratchTable, materialize

EDGES_PER_SHARD = 200_000


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score`` and ``in_degree``. Scores sum to 1.

    Edges must be distinct and have a ``weight``. A dangling node's score is distributed across all
    nodes. Nodes with a high out-degree are sharded, with the score replicated to each shard. Edges
    are partitioned once; iterations shuffle only scores and partially aggregated contributions.
    Scores are never broadcast, as that would collect them on the driver in every iteration.
    """
    edges = materialize(edges)
    degrees = ScratchTable(_node_degrees(edges, edges_per_shard))
    nodes = degrees.rows
    node_count = max(degrees.total, 1)
    source_nodes = nodes.select(col("node").alias("source"), "out_weight", "shards")
    transitions = (
        lookup_join(edges, source_nodes.hint("merge"), "source")
        .select(
            "source",
            pmod(xxhash64("target"), "shards").alias("shard"),
            "target",
            (damping * col("weight") / col("out_weight")).alias("share"),
        )
        .repartition("source", "shard")
        .sortWithinPartitions("source", "shard")
        .persist()
    )
    initial_state = nodes.select(
        "node", "shards", "in_degree", lit(0.0).alias("received")
    )
    # Score not propagated along edges is distributed uniformly as every node's base score.
    state = initial_state
    base_score = 1 / node_count
    checkpoint = None
    try:
        for _ in range(iterations):
            shard_scores = state.filter(col("shards") > 0).select(
                col("node").alias("source"),
                explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
                (col("received") + base_score).alias("score"),
            )
            contributions = transitions.join(
                shard_scores.hint("merge"), ["source", "shard"]
            ).select(
                col("target").alias("node"),
                (col("score") * col("share")).alias("received"),
            )
            next_state = (
                contributions.unionByName(initial_state, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("shards", "in_degree", "received")
                    ]
                )
            )
            prev_checkpoint, checkpoint = checkpoint, ScratchTable(
                next_state, weight=col("received")
            )
            if prev_checkpoint:
                prev_checkpoint.remove()
            state, base_score = checkpoint.rows, (1 - checkpoint.total) / node_count
    finally:
        transitions.unpersist()
    return state.select(
        "node", (col("received") + base_score).alias("score"), "in_degree"
    )


def _node_degrees(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    outgoing = edges.select(col("source").alias("node"), "weight")
    incoming = edges.select(col("target").alias("node"))
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            ceil(count("weight") / edges_per_shard).alias("shards"),
            count_if(col("weight").isNull()).alias("in_degree"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another, ignoring edge direction.

    A component's id is an arbitrary member node. Each iteration contracts every node into its
    minimum-hash neighbour, shrinking the graph by a constant factor on average regardless of its
    diameter (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    mappings = []
    graph = ScratchTable(_to_undirected(edges))
    while graph.total:
        mappings.append(
            materialize(_min_hash_neighbours(graph.rows, seed=len(mappings)))
        )
        prev_graph = graph
        graph = ScratchTable(_contract_edges(graph.rows, mappings[-1]))
        prev_graph.remove()

    components = mappings.pop() if mappings else graph.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.select(
            col("node").alias("component"), col("component").alias("end")
        )
        components = lookup_join(mapping, final_labels, "component").select(
            "node", coalesce("end", "component").alias("component")
        )
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = lookup_join(
            edges, mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.withColumn(endpoint, col("component")).drop("component")
    return _to_undirected(edges)


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    canonical_edges = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return canonical_edges.filter(col("source") != col("target")).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            least(*hashed_endpoints).alias("least"),
        )
        .groupBy("node")
        .agg(F.min("least")["node"].alias("component"))
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its final ``target`` and the number of ``hops`` to reach it.

    Each source must have one pointer. A chain terminates at a node that has no pointer or points to
    itself. ``target`` and ``hops`` are null for chains that never terminate.

    Uses pointer jumping: each iteration replaces a pointer with its target's pointer, doubling the
    distance covered. If an iteration resolves no new chains, all remaining ones lead into cycles.
    """
    is_self_loop = col("source") == col("target")
    state = materialize(
        pointers.select(
            "source",
            "target",
            (~is_self_loop).cast("long").alias("hops"),
            is_self_loop.alias("ended"),
        )
    )
    resolved_dfs = []
    while True:
        next_pointers = union_all([*resolved_dfs, state]).select(
            col("source").alias("target"),
            struct("target", "hops", "ended").alias("next"),
        )
        resolved_dfs.append(state.filter("ended"))
        next_state = lookup_join(
            state.filter(~col("ended")), next_pointers, "target"
        ).select(
            "source",
            coalesce("next.target", "target").alias("target"),
            (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        checkpoint = ScratchTable(next_state, weight=col("ended").cast("int"))
        state = checkpoint.rows
        if not checkpoint.total:
            break
    return union_all([*resolved_dfs, state]).select(
        "source",
        *[when(col("ended"), col(name)).alias(name) for name in ("target", "hops")],
    )
