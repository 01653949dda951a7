"""Jaccard similarity self-join on word n-grams, using a MinHash LSH forest.

Each tree is a trie of MinHash signatures, stored as a sorted table in which a run of equal prefixes
forms a bucket (Bawa, Condie and Ganesan, "LSH Forest", 2005). Texts in the same bucket are
candidates. Buckets with the same minimum node id are verified together, so a text is shuffled a few
times rather than once per tree or candidate pair. Large groups are split into tiles, and no
candidate is ever dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    substring,
)

from shoptrail.llm import documents
from shoptrail.llm.batches import (
    SLICE_BYTES,
    Batches,
    build_binary_array,
    map_groups,
    slice_batches,
    split_by_budget,
)
from shoptrail.llm.links import (
    TILE_KEY,
    compute_weighted_degrees,
    build_distinct_nodes,
    find_component_roots,
    materialize_with_row_ids,
    split_tile,
    build_self_join_tiles,
    with_duplicate_clusters,
)
from shoptrail.llm.shingles import Shingles
from shoptrail.operators.components import smallest_reachable
from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import TempTables

log = logging.getLogger(__name__)

_HASH_VALUE_BYTES = 2
_SIGNATURE_SCHEMA = (
    "doc_id bigint, text_hash bigint, digest binary, shingles bigint, signature binary"
)
_MATCH_COLUMNS = ("node", "root", "links", "pairs", "lone_matches")


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold, recall target and tuning parameters for the LSH forest.

    Texts are verified in blocks of about ``block_shingles`` shingles and at most ``block_texts``
    texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    max_depth: int = 12
    block_shingles: int = 1 << 18
    block_texts: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and 0 < self.trees < 64
        ):
            raise ValueError(
                "needs 0 < threshold <= 1, 0 < target_recall < 1 and 1 to 63 trees"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides in any tree at ``depth``."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def first_depth(self) -> int:
        """Return the longest prefix length whose expected recall meets the target, or else 1."""
        depth = self.max_depth
        while depth > 1 and self.expected_recall(depth) < self.target_recall:
            depth -= 1
        return depth

    def measured_recall(
        self, depth: int, pair_count: int, single_tree_pairs: int
    ) -> float:
        """Estimate recall from the number of verified pairs that collided in exactly one tree."""
        collision_prob = self.threshold**depth
        missed = int(
            single_tree_pairs * (1 - collision_prob) / (self.trees * collision_prob)
        )
        return pair_count / (pair_count + missed) if missed else 1.0


def jaccard_join(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_links`` (the number of direct matches),
    ``class_id`` (the minimum id in its cluster), ``kept`` (true for one row per cluster) and
    ``text_hash``.

    The prefix length is reduced until both the expected recall and the recall estimated from the
    verified pairs meet the target. Every match is verified against the full shingle sets.

    Text is lowercased and split on whitespace. A text shorter than one shingle becomes a single
    shingle. Null, empty and blank texts never match. Duplicate rows match each other, and
    ``class_id`` is null only if every id in the cluster is null. Empty input yields empty output.
    """
    initial_depth = config.first_depth()

    def hash_batches(batches: Batches) -> Batches:
        return (
            _compute_signatures(batch, config, initial_depth)
            for batch in slice_batches(batches, "text")
        )

    texts = docs.select(documents.doc_id(), documents.text_hash(), documents.text())
    signatures = materialize_with_row_ids(
        texts.mapInArrow(hash_batches, _SIGNATURE_SCHEMA)
    )
    with TempTables() as temp_tables:
        payload_columns = ["identity", "shingles", "signature"]
        keyed_df = signatures.withColumn("identity", struct("doc_id", "text_hash"))
        nodes = temp_tables.save(
            build_distinct_nodes(keyed_df, "doc_id", *payload_columns)
        )
        for depth in range(initial_depth, 0, -1):
            with TempTables() as depth_tables:
                candidates = _assign_candidate_groups(
                    _find_shared_prefixes(nodes, config, depth, depth_tables),
                    config,
                    depth_tables,
                )
                matches = temp_tables.save(
                    _verify_candidates(candidates, nodes, texts, config, depth)
                )
            totals = [
                n or 0
                for n in matches.agg(F.sum("pairs"), F.sum("lone_matches")).first()
            ]
            recall = config.measured_recall(depth, *totals)
            log.info("prefixes of %d: %d links, recall %.6f", depth, totals[0], recall)
            if recall >= config.target_recall:
                break
        components = smallest_reachable(matches.select("node", "root"))
        doc_keys = signatures.drop("shingles", "signature")
        clustered_df = with_duplicate_clusters(
            doc_keys, "doc_id", nodes, components, matches
        )
    return clustered_df.select("doc_id", "n_links", "class_id", "kept", "text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster found by :func:`jaccard_join`."""
    return documents.select_documents(docs, jaccard_join(docs, config), col("kept"))


def _compute_signatures(
    batch: pa.RecordBatch, config: LshForestConfig, depth: int
) -> pa.RecordBatch:
    shingles = Shingles.of(batch["text"], config.shingle_words)
    minhashes = shingles.labels(config.trees, depth, config.seed)
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in shingles.sets()
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "digest": pa.array(digests, pa.binary()),
            "shingles": shingles.sizes,
            "signature": build_binary_array(
                minhashes, np.arange(len(batch) + 1) * config.trees * depth
            ),
        }
    )


def _find_shared_prefixes(
    nodes: DataFrame, config: LshForestConfig, depth: int, temp_tables: TempTables
) -> DataFrame:
    """Sort entries by tree and prefix, and keep those that may share a prefix with a neighbour."""
    bytes_per_tree = config.first_depth() * _HASH_VALUE_BYTES
    prefixes = [
        substring("signature", tree * bytes_per_tree + 1, depth * _HASH_VALUE_BYTES)
        for tree in range(config.trees)
    ]
    exploded_prefixes = posexplode(array(prefixes)).alias("tree", "prefix")
    entries = nodes.select(exploded_prefixes, "node", "shingles")

    def drop_unique_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            same_prefix = pc.equal(batch["prefix"][1:], batch["prefix"][:-1]).to_numpy(
                False
            )
            # Always keep the first and last entries, as their matches may be in another batch.
            yield batch.filter(
                np.append(True, same_prefix) | np.append(same_prefix, True)
            )

    # Including the node id in the range key splits even skewed buckets evenly. Sorting in range key
    # order puts an entry first or last when a partition boundary separates it from its match.
    range_key = ["tree", "prefix", "node"]
    sorted_entries = entries.repartitionByRange(*range_key).sortWithinPartitions(
        "tree", "prefix"
    )
    return temp_tables.save(
        sorted_entries.mapInArrow(drop_unique_prefixes, entries.schema)
    )


def _assign_candidate_groups(
    entries: DataFrame, config: LshForestConfig, temp_tables: TempTables
) -> DataFrame:
    """Assign each text to its candidate groups, keyed by the minimum node id of each bucket.

    ``trees`` is a bitmask of the trees that placed the text in that ``group``.
    """
    buckets = entries.groupBy("tree", "prefix").agg(
        F.min("node").alias("group"), count("*")
    )
    shared_buckets = buckets.toDF("tree", "prefix", "group", "size").filter(
        col("size") > 1
    )
    tree_bit = call_function("shiftleft", lit(1).cast("bigint"), col("tree"))
    candidates = temp_tables.save(
        salted_join(entries, shared_buckets, ["tree", "prefix"], "node")
        .groupBy("group", "node", "shingles")
        .agg(bit_or(tree_bit).alias("trees"))
    )
    block_fraction = greatest(
        col("shingles") / config.block_shingles, lit(1 / config.block_texts)
    )
    block_counts = candidates.groupBy("group").agg(
        ceil(F.sum(least(block_fraction, lit(1)))).alias("blocks")
    )
    return salted_join(
        candidates, temp_tables.save(block_counts), ["group"], "node"
    ).drop("shingles")


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    config: LshForestConfig,
    depth: int,
) -> DataFrame:
    """Verify candidate pairs, returning each node's ``links`` and component ``root`` per tile."""

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        tile_bytes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]
        )
        for start, stop in split_by_budget(tile_bytes, SLICE_BYTES):
            chunk = batch[offsets[start] : offsets[stop]]
            chunk_offsets = offsets[start : stop + 1]
            matches = np.hstack(
                list(
                    _verify_tiles(
                        chunk, chunk_offsets - chunk_offsets[0], config, depth
                    )
                )
            )
            yield pa.record_batch(list(matches), names=list(_MATCH_COLUMNS))

    distinct_docs = documents.deduplicate_documents(texts.drop("text_hash"))
    members = candidates.join(nodes.select("node", "weight", "identity"), "node").join(
        distinct_docs.select("identity", "document.text"), "identity"
    )
    tiles = build_self_join_tiles(members, col("blocks")).drop("identity", "blocks")
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    return map_groups(tiles, TILE_KEY, ["block"], verify_batch, schema)


def _verify_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, config: LshForestConfig, depth: int
) -> Iterator[np.ndarray]:
    shingles = Shingles.of(batch["text"], config.shingle_words)
    prefixes = shingles.labels(config.trees, depth, config.seed).view(
        f"V{depth * _HASH_VALUE_BYTES}"
    )
    bucket_ids = (
        np.unique(prefixes, return_inverse=True)[1]
        .reshape(len(batch), -1)
        .astype(np.int32)
    )
    column_names = ("node", "weight", "trees", "block", "low_block", "high_block")
    columns = np.array([batch[name].to_numpy() for name in column_names])
    for start, stop in pairwise(offsets):
        node, weight, tree_masks, block, low_block, high_block = columns[:, start:stop]
        left_rows, right_rows, pair_mask = split_tile(
            block, low_block[0], high_block[0]
        )
        collision_counts, is_first_collision = _count_tree_collisions(
            bucket_ids[start:stop], tree_masks, left_rows, right_rows
        )
        is_match = pair_mask & is_first_collision
        if is_match.any():
            is_match &= (
                shingles[start:stop].jaccard(left_rows, right_rows) >= config.threshold
            )
        left, right = np.nonzero(is_match)
        right += right_rows.start
        degrees = compute_weighted_degrees(weight, left, right)
        roots = node[find_component_roots(len(node), left, right)]
        pair_counts = np.bincount(left, minlength=len(node))
        single_tree_pairs = np.bincount(
            left[collision_counts[is_match] == 1], minlength=len(node)
        )
        yield np.array([node, roots, degrees, pair_counts, single_tree_pairs])[
            :, degrees > 0
        ]


def _count_tree_collisions(
    bucket_ids: np.ndarray, tree_masks: np.ndarray, left_rows: slice, right_rows: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many trees each pair collides in, and whether it first collides in this group.

    A pair can appear in many groups. Only the group of its first collision counts it, which avoids
    double counting.
    """
    collision_masks = np.zeros(
        (len(tree_masks[left_rows]), len(tree_masks[right_rows])), np.int64
    )
    for tree, buckets in enumerate(bucket_ids.T):
        np.bitwise_or(
            collision_masks,
            1 << tree,
            out=collision_masks,
            where=buckets[left_rows, None] == buckets[right_rows],
        )
    return (
        np.bitwise_count(collision_masks),
        (collision_masks & -collision_masks & tree_masks[left_rows, None]) != 0,
    )
