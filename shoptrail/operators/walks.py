"""Directed graph algorithms on ``links`` with a ``source``, a ``target`` and a ``weight``."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.operators.lookups import lookup_join
from shoptrail.workspace import caching, checkpoint, materialize, measure

# A node with more outgoing links than this is salted across several join keys.
SHARD_LINKS = 1_000_000

# Fewer links than this do not justify the overhead of a separate task in every iteration.
_MIN_LINKS_PER_TASK = 25_000

# Number of Krylov basis vectors that GMRES builds before restarting from its current solution.
KRYLOV_DIRECTIONS = 64
_MAX_RESTARTS = 200

# Rounding errors degrade the basis once the residual has shrunk by about this factor.
_MIN_IMPROVEMENT_PER_RESTART = 1e-7


def page_rank(
    nodes: DataFrame, links: DataFrame, passes: int, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after exactly ``passes`` iterations.

    Scores start uniform. The score of dangling nodes is redistributed evenly, so scores always sum
    to 1.
    """
    with caching() as cache:
        layout = cache(_partition_graph(nodes, _normalize_link_weights(links)))
        graph_nodes = _get_nodes(layout)
        node_count = max(graph_nodes.count(), 1)
        scores = graph_nodes.withColumn("amount", lit(1 / node_count))
        for _ in range(passes):
            inflow = checkpoint(_step(layout, scores))
            # Distribute the teleport and dangling-node mass evenly across all nodes.
            base_score = (
                1 - damping * (measure(inflow, F.sum("amount")) or 0)
            ) / node_count
            scores = inflow.withColumn("amount", col("amount") * damping + base_score)
    return scores.select("node", col("amount").alias("score"))


def compute_hop_distances(links: DataFrame, start: int) -> DataFrame:
    """Return each reachable ``node`` with its BFS ``depth`` and smallest predecessor, ``via``."""
    links = materialize(links.select("source", "target"))
    visited = links.sparkSession.range(1).select(
        lit(start).cast("long").alias("node"),
        lit(0).alias("depth"),
        lit(None).cast("long").alias("via"),
    )
    for depth in count(1):
        frontier = visited.filter(col("depth") == depth - 1).select(
            col("node").alias("source")
        )
        next_frontier = (
            links.join(frontier, "source", "left_semi")
            .groupBy(col("target").alias("node"))
            .agg(lit(depth).alias("depth"), F.min("source").alias("via"))
            .join(visited.select("node"), "node", "left_anti")
        )
        visited = checkpoint(visited.unionByName(next_frontier))
        if measure(visited, F.max("depth")) < depth:
            return visited


def compute_hitting_probabilities(
    links: DataFrame, goal: int, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the probability (``chance``) that a walk from each source ``node`` reaches ``goal``.

    The random walk picks links by weight and terminates on one whose target is null. The linear
    system is solved on the cluster by restarted GMRES (Saad and Schultz, 1986), until the residual
    norm is at most ``tolerance`` times the solution norm. A tight cycle, which would cost
    fixed-point iteration as many passes as the walk repeats it, takes GMRES only a step or two.
    """
    links = materialize(links)
    nodes = links.select(col("source").alias("node")).distinct()
    # Drop self-loops, which only delay the outcome, and links out of the goal, which is absorbing.
    relevant_links = links.filter(
        ~col("source").eqNullSafe(col("target")) & (col("source") != goal)
    )
    transitions = _normalize_link_weights(relevant_links).filter(
        col("target").isNotNull()
    )
    reversed_links = transitions.select("target", "source", "share").toDF(
        "source", "target", "share"
    )
    is_goal = col("node") == goal
    probability = col("chance")
    with caching() as cache:
        layout = cache(_partition_graph(nodes, reversed_links))
        state = _get_nodes(layout).withColumn("chance", is_goal.cast("double"))
        for _ in range(_MAX_RESTARTS):
            residual = when(is_goal, 0.0).otherwise(col("onward") - probability)
            state = _propagate_amounts(layout, state, probability).withColumn(
                "residual", residual
            )
            residual_norm, solution_norm = np.sqrt(
                _collect_sums(state, [col("residual") ** 2, probability**2])
            )
            if residual_norm <= tolerance * solution_norm:
                clipped = least(greatest(probability, lit(0.0)), lit(1.0))
                return state.select("node", clipped.alias("chance"))
            target_norm = max(
                residual_norm * _MIN_IMPROVEMENT_PER_RESTART,
                tolerance * solution_norm / 2,
            )
            state = _minimize_residual(layout, state, residual_norm, target_norm)
    raise ArithmeticError(
        f"the walker's equations still have a residual of {residual_norm}"
    )


def _minimize_residual(
    layout: DataFrame, state: DataFrame, residual_norm: float, target_norm: float
) -> DataFrame:
    """Run one GMRES cycle, improving ``chance`` within the Krylov subspace of the ``residual``.

    Each node holds its own entries of the orthonormal ``basis``. Only their inner products, a small
    matrix, are collected to the driver.
    """

    def combine_basis(coefficients: np.ndarray) -> Column:
        terms = zip_with("basis", lit(coefficients), lambda entry, coeff: entry * coeff)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    state = state.withColumn("basis", array(col("residual") / residual_norm))
    hessenberg = np.eye(KRYLOV_DIRECTIONS + 1, KRYLOV_DIRECTIONS)
    basis = col("basis")
    propagated = col("onward")
    for dim in range(1, KRYLOV_DIRECTIONS + 1):
        state = _propagate_amounts(layout, state, basis[dim - 1])
        sums = _collect_sums(
            state, [*(basis[index] * propagated for index in range(dim)), propagated**2]
        )
        projections = sums[:-1]
        orthogonal_norm = np.sqrt(max(sums[-1] - sums[:-1] @ sums[:-1], 0))
        hessenberg[: dim + 1, dim - 1] -= [*projections, orthogonal_norm]
        matrix = hessenberg[: dim + 1, :dim]
        rhs = residual_norm * np.eye(dim + 1)[0]
        coefficients = np.linalg.lstsq(matrix, rhs)[0]
        if (
            not orthogonal_norm
            or np.linalg.norm(matrix @ coefficients - rhs) <= target_norm
        ):
            break
        state = state.withColumn(
            "basis",
            array_append(
                basis, (propagated - combine_basis(projections)) / orthogonal_norm
            ),
        )
    state = state.withColumn("basis", F.slice(basis, 1, len(coefficients)))
    return state.select(
        "node", "shards", (col("chance") + combine_basis(coefficients)).alias("chance")
    )


def _propagate_amounts(
    layout: DataFrame, state: DataFrame, amount: Column
) -> DataFrame:
    """Propagate ``amount`` one step and add each node's incoming total as ``onward``."""
    inflow = _step(layout, state.select("node", "shards", amount.alias("amount")))
    propagated = inflow.select("node", col("amount").alias("onward"))
    return checkpoint(state.drop("onward").join(propagated, "node"))


def _collect_sums(rows: DataFrame, terms: list[Column]) -> np.ndarray:
    return np.array([total or 0.0 for total in rows.agg(*map(F.sum, terms)).first()])


def _normalize_link_weights(links: DataFrame) -> DataFrame:
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (col("weight") / col("outgoing")).alias("share")
    return materialize(
        lookup_join(links, out_weights, ["source"]).select("source", "target", share)
    )


def _partition_graph(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Partition and sort the links once, so that each step shuffles only the nodes' amounts."""
    shard_counts = transitions.groupBy("source").agg(
        ceil(F.count("*") / SHARD_LINKS).alias("shards")
    )
    links = lookup_join(transitions, shard_counts, ["source"]).select(
        *transitions.columns, pmod(xxhash64("target"), "shards").alias("shard")
    )
    # A zero-weight self-loop keeps every node in the result and carries its shard count.
    self_loops = (
        nodes.select(col("node").alias("source"), col("node").alias("target"))
        .join(shard_counts, "source", "left")
        .fillna(1, ["shards"])
        .withColumns({"share": lit(0.0), "shard": lit(0)})
    )
    max_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(transitions.count() // _MIN_LINKS_PER_TASK + 1, max_partitions)
    layout = self_loops.unionByName(links, allowMissingColumns=True)
    return layout.repartition(num_partitions, "source", "shard").sortWithinPartitions(
        "source", "shard"
    )


def _get_nodes(layout: DataFrame) -> DataFrame:
    return layout.filter(col("shards").isNotNull()).select(
        col("source").alias("node"), "shards"
    )


def _step(layout: DataFrame, amounts: DataFrame) -> DataFrame:
    """Propagate each node's ``amount`` along its links and sum the contributions per target."""
    shard = explode(sequence(lit(0).cast("long"), col("shards") - 1)).alias("shard")
    source_amounts = amounts.select(col("node").alias("source"), shard, "amount")
    inflow = F.sum(col("amount") * col("share"))
    return (
        layout.join(source_amounts, ["source", "shard"])
        .groupBy(col("target").alias("node"))
        .agg(F.max("shards").alias("shards"), inflow.alias("amount"))
    )
