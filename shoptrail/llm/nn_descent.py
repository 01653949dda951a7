"""Near-duplicate embedding detection using NN-descent.

Each vector keeps a short list of its nearest known neighbours. The lists are initialized from the
leaves of random projection trees and refined iteratively by comparing each vector's forward and
reverse neighbours with each other (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011).

Two vectors share an edge if their cosine similarity meets the threshold. A list doubles in capacity
when it is filled entirely by edges. If that happens at the maximum capacity, the whole connected
component is treated as a *dense cluster*. Its edges are counted exactly, in tiles: both within the
cluster and against every external vector that an angular bound cannot prune.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    Batches,
    build_list_array,
    unpack_list_array,
    map_groups,
    lengths_to_offsets,
    find_run_offsets,
)
from shoptrail.llm.links import (
    TILE_KEY,
    compute_weighted_degrees,
    build_cross_join_tiles,
    build_distinct_nodes,
    find_component_roots,
    materialize_with_row_ids,
    split_tile,
    build_self_join_tiles,
    with_duplicate_clusters,
)
from shoptrail.operators.components import smallest_reachable
from shoptrail.operators.lookups import salted_join
from shoptrail.operators.ranking import top_n_per_group, with_global_rank
from shoptrail.workspace import TempTables, measure

log = logging.getLogger(__name__)

# The first ``n_linked`` neighbours are edges. ``bridges`` preserve connectivity when a full list
# is truncated.
_NEIGHBOUR_LIST_SCHEMA = (
    "node bigint, n_linked bigint, neighbours array<bigint>, cosines array<double>, "
    "bridges array<bigint>"
)
_HASH_CODE_SCHEMA = "node bigint, space bigint, tie bigint, tree bigint, code bigint"
# ``n_linked`` counts adjacent nodes and ``links`` counts the input rows they represent.
# ``root`` is a node in the same connected component.
_MATCH_SCHEMA = "node bigint, root bigint, links bigint, n_linked bigint"
_CONE_SCHEMA = (
    "node bigint, group bigint, crowd bigint, vector array<double>, reach double"
)
_NUM_HYPERPLANES = 48
_NO_DENSE_CLUSTER = 2**63 - 1
# Safety margin, in radians, added to a bounding cone to cover floating-point error.
_ANGLE_MARGIN = 1e-5


@dataclass(frozen=True)
class NnDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Each pass builds ``trees`` random projection trees and runs up to ``max_rounds`` refinement
    rounds, stopping early when two consecutive rounds together add at most ``min_gain`` edges per
    vector. After each pass, recall is estimated against exact results for ``audit_size`` sampled
    vectors. Passes repeat until recall reaches ``target_recall``, up to ``max_passes`` times.
    """

    threshold: float = 0.93
    list_size: int = 8
    max_list_size: int = 64
    trees: int = 8
    leaf_size: int = 128
    max_rounds: int = 12
    min_gain: float = 0.001
    target_recall: float = 0.99
    audit_size: int = 2048
    max_passes: int = 6
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.list_size <= self.max_list_size
            or min(self.trees, self.max_passes) < 1
        ):
            raise ValueError("needs 0 < list_size <= max_list_size, a tree and a pass")


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: NnDescentConfig = NnDescentConfig()
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding``s meet the cosine threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the minimum id in its connected component), ``kept`` (true for one
    row per component) and the run's ``audited_recall``. Recall is estimated separately for vectors
    with full and non-full neighbour lists, and the lower value is reported. Cosine similarity is
    computed in double precision.

    A vector never matches if it is null, empty or zero, contains a null or non-finite element, or
    has a null label. Vectors of different dimensions never match. Duplicate rows match each other,
    and ``component_id`` is null only if every id in the component is null. Empty input produces
    empty output.
    """
    rows = materialize_with_row_ids(_validate_embeddings(embeddings))
    with TempTables() as temp_tables, TempTables() as round_tables, TempTables() as pass_tables:
        points = temp_tables.save(
            build_distinct_nodes(rows, "vec_id", "space", "vector")
        )
        ground_truth = temp_tables.save(_compute_ground_truth_degrees(points, config))
        neighbour_lists = None
        for pass_index in range(config.max_passes):
            leaves = _build_projection_leaves(points, config, pass_index)
            neighbour_lists = round_tables.replace(
                _refine_neighbour_lists(neighbour_lists, leaves, points, config)
            )
            mean_degrees = [_mean_degree(neighbour_lists)]
            for _ in range(config.max_rounds):
                neighbour_lists = round_tables.replace(
                    _refine_neighbour_lists(
                        neighbour_lists,
                        _build_neighbourhoods(neighbour_lists, config),
                        points,
                        config,
                    )
                )
                mean_degrees.append(_mean_degree(neighbour_lists))
                if (
                    len(mean_degrees) > 2
                    and mean_degrees[-1] - mean_degrees[-3] <= config.min_gain
                ):
                    break
            degrees = _compute_degrees(neighbour_lists, points, config, pass_tables)
            recall = _estimate_recall(degrees, neighbour_lists, ground_truth, config)
            log.info(
                "links per vector by round: %s; audited recall %.4f",
                mean_degrees,
                recall,
            )
            if recall >= config.target_recall:
                break
        else:
            log.warning(
                "the audited recall is %.4f, below %s", recall, config.target_recall
            )
        components = smallest_reachable(degrees.select("node", "root"))
        clustered = with_duplicate_clusters(
            rows.drop("vector"), "vec_id", points, components, degrees
        )
    result = clustered.select(
        "vec_id", "n_links", col("class_id").alias("component_id"), "kept"
    )
    return result.withColumn("audited_recall", lit(recall))


def _validate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Add a ``space`` key (hash of label and dimension) and, for valid vectors, a ``digest``."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest_fields = [
        xxhash64(lit(name), "label", vector).alias(name) for name in ("high", "low")
    ]
    return embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        vector.alias("vector"),
        xxhash64("label", size(vector)).alias("space"),
        when(is_valid, struct(*digest_fields)).alias("digest"),
    )


def _build_projection_leaves(
    points: DataFrame, config: NnDescentConfig, pass_index: int
) -> DataFrame:
    """Sort each ``space`` by random hyperplane hash code and split it into equal-sized leaves.

    Later hyperplanes break ties in dense regions, so a leaf never exceeds ``leaf_size``.
    """

    def compute_hash_codes(batches: Batches) -> Batches:
        for batch in batches:
            for _, rows in _group_row_indices(
                pc.list_value_length(batch["vector"]).to_numpy()
            ):
                vectors = _normalize_vectors(batch["vector"], rows)
                keys = {
                    name: batch[name].take(rows) for name in ("node", "space", "tie")
                }
                rng = np.random.default_rng([config.seed, pass_index])
                for tree in range(config.trees):
                    sign_bits = (
                        vectors
                        @ rng.standard_normal((vectors.shape[1], _NUM_HYPERPLANES))
                        > 0
                    )
                    codes = sign_bits @ (1 << np.arange(_NUM_HYPERPLANES))
                    yield pa.record_batch(
                        keys | {"tree": np.full(len(rows), tree), "code": codes}
                    )

    keyed = points.select("node", "space", col("digest.low").alias("tie"), "vector")
    hashed = keyed.mapInArrow(compute_hash_codes, _HASH_CODE_SCHEMA)
    ranked = with_global_rank(hashed, ["space", "tree", "code", "tie"], "rank")
    leaf = call_function("div", col("rank"), lit(config.leaf_size))
    return ranked.select(xxhash64("space", "tree", leaf).alias("group"), "node")


def _build_neighbourhoods(
    neighbour_lists: DataFrame, config: NnDescentConfig
) -> DataFrame:
    """Build a ``group`` per vector from the vector itself and its forward and reverse neighbours.

    Only the closest reverse neighbours are kept, so hubs have the same bound on group memberships
    as any other vector. A list that is full at ``max_list_size`` contributes only its first
    ``list_size`` entries, because its edges are counted later.
    """
    entries = posexplode(arrays_zip("neighbours", "cosines")).alias("place", "entry")
    has_capacity = col("n_linked") < config.max_list_size
    pairs = (
        neighbour_lists.select("node", "n_linked", entries)
        .filter(has_capacity | (col("place") < config.list_size))
        .select("node", "entry.*")
        .toDF("node", "neighbour", "cosine")
    )
    order_by = [desc("cosine"), "node"]
    top_pairs = top_n_per_group(
        pairs, ["neighbour"], order_by, config.max_list_size, "rank"
    ).filter(
        (col("cosine") >= config.threshold) | (col("rank") <= 2 * config.list_size)
    )
    endpoints = array("node", "neighbour")
    memberships = top_pairs.select(
        explode(endpoints).alias("group"), endpoints.alias("ends")
    )
    return memberships.select("group", explode("ends").alias("node")).distinct()


def _refine_neighbour_lists(
    neighbour_lists: DataFrame | None,
    members: DataFrame,
    points: DataFrame,
    config: NnDescentConfig,
) -> DataFrame:
    """Compare all pairs within each group and merge the candidates into the neighbour lists."""

    def generate_candidates(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()[
            group_offsets[:-1]
        ]
        for (group_size, _), groups in _group_row_indices(
            np.diff(group_offsets), dimensions
        ):
            yield _propose_neighbours(
                batch, group_offsets[groups, None] + np.arange(group_size), config
            )

    def merge_candidates(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Batches:
        yield _merge_neighbour_candidates(batch, group_offsets, config)

    member_vectors = members.join(points.select("node", "vector"), "node")
    candidates = map_groups(
        member_vectors, ["group"], ["node"], generate_candidates, _NEIGHBOUR_LIST_SCHEMA
    )
    return map_groups(
        candidates if neighbour_lists is None else candidates.union(neighbour_lists),
        ["node"],
        [],
        merge_candidates,
        _NEIGHBOUR_LIST_SCHEMA,
    )


def _propose_neighbours(
    batch: pa.RecordBatch, rows: np.ndarray, config: NnDescentConfig
) -> pa.RecordBatch:
    """Return each member's edges and nearest neighbours within its group.

    ``rows`` holds row indices with shape ``[group, member]``.
    """
    group_size = rows.shape[1]
    nodes = batch["node"].to_numpy()[rows.ravel()]
    vectors = _normalize_vectors(batch["vector"], rows.ravel()).reshape(*rows.shape, -1)
    cosines = vectors @ vectors.mT
    cosines = np.where(
        np.eye(group_size, dtype=bool), -np.inf, np.minimum(cosines, cosines.mT)
    )
    cosines = cosines.reshape(-1, group_size)
    group_start = np.arange(len(nodes)) // group_size * group_size
    left, right = np.nonzero(cosines >= config.threshold)
    roots = nodes[find_component_roots(len(nodes), left, group_start[left] + right)]

    nearest = np.argsort(-cosines, kind="stable")[
        :, : min(group_size - 1, config.max_list_size)
    ]
    cosines = np.take_along_axis(cosines, nearest, 1)
    is_edge = cosines >= config.threshold
    is_candidate = is_edge | (np.arange(nearest.shape[1]) < config.list_size)
    offsets = lengths_to_offsets(is_candidate.sum(1))
    return pa.record_batch(
        {
            "node": nodes,
            "n_linked": is_edge.sum(1),
            "neighbours": build_list_array(
                nodes[group_start[:, None] + nearest][is_candidate], offsets
            ),
            "cosines": build_list_array(cosines[is_candidate], offsets),
            "bridges": build_list_array(
                roots[roots != nodes], lengths_to_offsets(roots != nodes)
            ),
        }
    )


def _merge_neighbour_candidates(
    batch: pa.RecordBatch, group_offsets: np.ndarray, config: NnDescentConfig
) -> pa.RecordBatch:
    """Merge each node's candidates into one list, doubling its capacity while edges fill it."""
    num_nodes = len(group_offsets) - 1

    def deduplicate(column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, offsets = unpack_list_array(batch[column])
        node_indices = np.repeat(np.arange(num_nodes), np.diff(offsets[group_offsets]))
        order = np.lexsort((values, node_indices))
        unique_indices = order[
            find_run_offsets(node_indices[order], values[order])[:-1]
        ]
        return node_indices[unique_indices], values[unique_indices], unique_indices

    node_indices, neighbours, unique_indices = deduplicate("neighbours")
    cosines = unpack_list_array(batch["cosines"])[0][unique_indices]
    degrees = np.bincount(
        node_indices[cosines >= config.threshold], minlength=num_nodes
    )
    capacity = np.full(num_nodes, config.list_size)
    while (
        is_saturated := (degrees >= capacity) & (capacity < config.max_list_size)
    ).any():
        capacity[is_saturated] = np.minimum(
            2 * capacity[is_saturated], config.max_list_size
        )
    candidate_counts = np.bincount(node_indices, minlength=num_nodes)
    ranks = (
        np.arange(len(node_indices))
        - lengths_to_offsets(candidate_counts)[node_indices]
    )
    top_indices = np.lexsort((-cosines, node_indices))[ranks < capacity[node_indices]]
    offsets = lengths_to_offsets(np.minimum(candidate_counts, capacity))
    bridge_node_indices, bridges, _ = deduplicate("bridges")
    return pa.record_batch(
        {
            "node": batch["node"].take(group_offsets[:-1]),
            "n_linked": np.minimum(degrees, capacity),
            "neighbours": build_list_array(neighbours[top_indices], offsets),
            "cosines": build_list_array(cosines[top_indices], offsets),
            "bridges": build_list_array(
                bridges,
                lengths_to_offsets(
                    np.bincount(bridge_node_indices, minlength=num_nodes)
                ),
            ),
        }
    )


def _mean_degree(neighbour_lists: DataFrame) -> float:
    return measure(neighbour_lists, avg("n_linked")) or 0.0


def _compute_ground_truth_degrees(
    points: DataFrame, config: NnDescentConfig
) -> DataFrame:
    """Compute the exact degrees of ``audit_size`` randomly sampled vectors by brute force."""
    vectors = points.select("node", "space", "vector")
    shuffled = points.orderBy(xxhash64(lit(config.seed), "digest"))
    sample = shuffled.limit(config.audit_size).select(vectors.columns).toArrow()
    queries_by_space = {
        space: (
            sample["node"].to_numpy()[rows],
            _normalize_vectors(sample["vector"], rows),
        )
        for (space,), rows in _group_row_indices(sample["space"].to_numpy())
    }

    def count_matches(batches: Batches) -> Batches:
        for batch in batches:
            for (space,), space_rows in _group_row_indices(batch["space"].to_numpy()):
                if space not in queries_by_space:
                    continue
                nodes, queries = queries_by_space[space]
                for rows in np.array_split(
                    space_rows, -(-len(space_rows) // config.block_size)
                ):
                    is_match = (
                        queries @ _normalize_vectors(batch["vector"], rows).T
                        >= config.threshold
                    )
                    is_other_node = nodes[:, None] != batch["node"].to_numpy()[rows]
                    yield pa.record_batch(
                        {"node": nodes, "n": (is_match & is_other_node).sum(1)}
                    )

    partial_counts = vectors.mapInArrow(count_matches, "node bigint, n bigint").filter(
        col("n") > 0
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("true_links"))


def _estimate_recall(
    degrees: DataFrame,
    neighbour_lists: DataFrame,
    ground_truth: DataFrame,
    config: NnDescentConfig,
) -> float:
    """Estimate recall as the mean fraction of true edges found per sampled vector.

    Full and non-full lists are evaluated separately and the lower recall is returned, so neither
    group masks the other's missed edges.
    """
    sampled_nodes = broadcast(ground_truth.select("node"))
    observed_degrees = (
        degrees.join(sampled_nodes, "node")
        .groupBy("node")
        .agg(F.sum("n_linked").alias("found"))
    )
    is_full = (col("n_linked") == config.max_list_size).alias("is_full")
    strata = neighbour_lists.select("node", is_full).join(
        broadcast(ground_truth), "node"
    )
    node_recall = coalesce("found", lit(0)) / col("true_links")
    recalls = (
        strata.join(observed_degrees, "node", "left")
        .groupBy("is_full")
        .agg(avg(node_recall).alias("recall"))
    )
    return measure(recalls, coalesce(F.min("recall"), lit(1.0)))


def _compute_degrees(
    neighbour_lists: DataFrame,
    points: DataFrame,
    config: NnDescentConfig,
    pass_tables: TempTables,
) -> DataFrame:
    """Compute partial degree counts for each node.

    Edges with an endpoint in a dense cluster are counted from tiles, the rest from neighbour lists.
    """

    def count_edges(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Batches:
        return (
            _count_tile_edges(batch[start:stop], config)
            for start, stop in pairwise(group_offsets)
        )

    components = smallest_reachable(neighbour_lists.select("node", explode("bridges")))
    adjacent_nodes = F.slice("neighbours", 1, col("n_linked"))
    with TempTables() as temp_tables:
        matched_nodes = temp_tables.save(
            neighbour_lists.filter(col("n_linked") > 0)
            .select("node", "n_linked", adjacent_nodes.alias("linked"))
            .join(points.select("node", "space", "weight", "vector"), "node")
            .join(components, "node", "left")
            .withColumn("group", coalesce("component", "node"))
        )
        component_stats = temp_tables.save(
            matched_nodes.groupBy("group").agg(
                ceil(count("*") / config.block_size).alias("blocks"),
                (F.max("n_linked") == config.max_list_size).alias("overflows"),
            )
        )
        members = salted_join(matched_nodes, component_stats, ["group"], "node")
        partial_degrees = members.filter("NOT overflows").select(
            explode("linked").alias("node"),
            col("group").alias("root"),
            col("weight").alias("links"),
            lit(1).cast("bigint").alias("n_linked"),
        )
        if not component_stats.filter("overflows").isEmpty():
            dense_clusters = members.filter("overflows")
            tile_columns = ["group", "node", "weight", "vector"]
            external_candidates = _find_external_candidates(
                dense_clusters, points, config, temp_tables
            ).join(points, "node")
            join_sides = dense_clusters.select(tile_columns), temp_tables.save(
                external_candidates.select(tile_columns)
            )
            self_join_tiles = build_self_join_tiles(
                dense_clusters.select(*tile_columns, "blocks"), col("blocks")
            ).drop("blocks")
            tiles = self_join_tiles.unionByName(
                build_cross_join_tiles(*join_sides, config.block_size, temp_tables)
            )
            partial_degrees = partial_degrees.union(
                map_groups(tiles, TILE_KEY, ["block"], count_edges, _MATCH_SCHEMA)
            )
        return pass_tables.replace(partial_degrees)


def _find_external_candidates(
    dense_clusters: DataFrame,
    points: DataFrame,
    config: NnDescentConfig,
    temp_tables: TempTables,
) -> DataFrame:
    """For each dense cluster (``group``), find every external ``node`` that may match a member.

    Each block of members gets a bounding cone that contains all of its possible matches, and the
    cone's axis is compared with every vector in the same ``space``. Each pair of dense clusters is
    checked only once, from the cluster with the smaller id.
    """

    def compute_cones(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Batches:
        return (
            _compute_bounding_cone(batch[start:stop], config)
            for start, stop in pairwise(group_offsets)
        )

    def filter_candidates(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Batches:
        return (
            _find_nodes_in_cones(batch[start:stop])
            for start, stop in pairwise(group_offsets)
        )

    block = pmod(xxhash64("node"), col("blocks")).alias("block")
    blocks = dense_clusters.select("group", block, "node", "space", "vector")
    cones = temp_tables.save(
        map_groups(blocks, ["group", "block"], ["node"], compute_cones, _CONE_SCHEMA)
    )
    points_with_cluster = points.join(
        dense_clusters.select("node", col("group").alias("crowd")), "node", "left"
    )
    cluster_id = coalesce("crowd", lit(_NO_DENSE_CLUSTER)).alias("crowd")
    all_nodes = points_with_cluster.select(
        "node", col("space").alias("group"), cluster_id, "vector"
    )
    tiles = build_cross_join_tiles(cones, all_nodes, config.block_size, temp_tables)
    return map_groups(
        tiles, TILE_KEY, ["block"], filter_candidates, "group bigint, node bigint"
    ).distinct()


def _compute_bounding_cone(
    block: pa.RecordBatch, config: NnDescentConfig
) -> pa.RecordBatch:
    """Return the block's cone axis and a lower bound on its cosine with any member's match."""
    vectors = _normalize_vectors(block["vector"], np.arange(len(block)))
    axis = vectors[np.argmax(vectors @ vectors.sum(0))]
    angles = np.arccos(np.clip([(vectors @ axis).min(), config.threshold], -1, 1))
    half_angle = angles.sum() + _ANGLE_MARGIN
    return pa.record_batch(
        {
            "node": block["node"][:1],
            "group": block["space"][:1],
            "crowd": block["group"][:1],
            "vector": build_list_array(axis, [0, len(axis)]),
            "reach": [np.cos(half_angle) if half_angle < np.pi else -np.inf],
        }
    )


def _find_nodes_in_cones(tile: pa.RecordBatch) -> pa.RecordBatch:
    num_cones = len(tile) - tile["reach"].null_count
    vectors = _normalize_vectors(tile["vector"], np.arange(len(tile)))
    cluster_ids = tile["crowd"].to_numpy()
    is_in_cone = (
        vectors[:num_cones] @ vectors[num_cones:].T
        >= tile["reach"][:num_cones].to_numpy()[:, None]
    )
    cone_indices, node_indices = np.nonzero(
        is_in_cone & (cluster_ids[:num_cones, None] < cluster_ids[num_cones:])
    )
    return pa.record_batch(
        {
            "group": cluster_ids[cone_indices],
            "node": tile["node"].take(num_cones + node_indices),
        }
    )


def _count_tile_edges(tile: pa.RecordBatch, config: NnDescentConfig) -> pa.RecordBatch:
    low_block, high_block = (
        tile[name][0].as_py() for name in ("low_block", "high_block")
    )
    left_rows, right_rows, pair_mask = split_tile(
        tile["block"].to_numpy(), low_block, high_block
    )
    vectors = _normalize_vectors(tile["vector"], np.arange(len(tile)))
    left, right = np.nonzero(
        pair_mask & (vectors[left_rows] @ vectors[right_rows].T >= config.threshold)
    )
    right += right_rows.start
    weighted_degrees = compute_weighted_degrees(tile["weight"].to_numpy(), left, right)
    degrees = np.bincount(np.concatenate([left, right]), minlength=len(tile))
    columns = {
        "node": tile["node"],
        "root": tile["group"],
        "links": weighted_degrees,
        "n_linked": degrees,
    }
    return pa.record_batch(columns).filter(degrees > 0)


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, rows: np.ndarray
) -> np.ndarray:
    """L2-normalize the selected rows without overflow. They must all have the same dimension."""
    matrix = np.asarray(pc.list_flatten(vectors.take(rows)), np.float64).reshape(
        len(rows), -1
    )
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_row_indices(
    *keys: np.ndarray,
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Yield each distinct combination of ``keys`` with its row indices."""
    order = np.lexsort(keys)
    for start, stop in pairwise(find_run_offsets(*(key[order] for key in keys))):
        yield tuple(int(key[order[start]]) for key in keys), order[start:stop]
