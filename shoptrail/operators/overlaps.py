"""Co-occurrence counts and set similarity joins for items that share groups.

The input, ``members``, has one row per ``group`` and ``item``, and a ``weight``: the number of
identical groups that the group represents.

Only small groups are expanded into all their pairs, which keeps that step linear in the input.
Large groups are first pruned by lossless prefix filtering, which empties an oversized group, and
are then counted by lookup for each candidate pair. Nothing is capped, and only
:func:`approx_similar_pairs` can miss a pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.operators.lookups import (
    lookup_join,
    salted_join,
    broadcast_or_salted_join,
)
from shoptrail.operators.merges import semi_join, anti_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.workspace import materialize

# Maximum size of a group that is expanded into all its pairs.
SMALL_GROUP = 256

# Approximate number of rows from one side per salted join key in a self-join.
SHARD_ROWS = 1000

# MinHashes per LSH band, and bands per aggregate row (the ``sheet`` column). Bands are batched to
# keep the aggregate small enough for Spark's code generation.
HASHES_PER_BAND = 4
BANDS_PER_BATCH = 10

PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least ``min_shared`` groups.

    ``shared`` counts the common groups; ``total_a`` and ``total_b`` count all groups of each item.
    """
    return _count_overlaps(
        members, min_shared, lambda df: _overlap_prefix_candidates(df, min_shared)
    )


def find_top_similar_items(
    members: DataFrame, min_shared: int, limit: int
) -> DataFrame:
    """Return each ``item``'s top matches by Jaccard ``similarity``, then by lowest ``partner``."""
    pairs = _count_overlaps(
        members, min_shared, lambda df: _top_k_candidates(df, min_shared, limit)
    )
    directed_pairs = pairs.select(
        _explode_both_directions("item", "partner"), "shared", _jaccard()
    )
    return top_n_per_group(
        directed_pairs, ["item"], [desc("similarity"), "partner"], limit, "rank"
    )


def find_similar_pairs(
    members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return all pairs that meet both thresholds, with ``shared`` and Jaccard ``similarity``.

    Weights must be 1.
    """
    members = materialize(members)
    candidates = _jaccard_prefix_candidates(members, min_shared, min_similarity)
    return _verify_candidates(candidates, members, min_shared, min_similarity)


def approx_similar_pairs(
    members: DataFrame, min_shared: int, min_similarity: float, recall: float = 0.99
) -> DataFrame:
    """Approximate :func:`find_similar_pairs` with MinHash LSH.

    Each pair is found with probability at least ``recall``. Sharing a large group is not enough to
    become a candidate, so far fewer pairs are compared. Every returned pair is verified exactly.
    """
    members = materialize(members)
    candidates = find_band_collisions(
        members, min_shared, min_similarity, recall
    ).distinct()
    return _verify_candidates(candidates, members, min_shared, min_similarity)


def find_band_collisions(
    members: DataFrame, min_shared: int, min_similarity: float, recall: float
) -> DataFrame:
    """Return one row per item pair and MinHash band in which they collide, with their totals."""
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError("min_similarity and recall must lie between 0 and 1")
    num_bands = math.log1p(-recall) / math.log1p(-(min_similarity**HASHES_PER_BAND))
    batch_ids = sequence(lit(1), lit(math.ceil(num_bands / BANDS_PER_BATCH)))
    totals = members.groupBy("item").agg(count("*").alias("total"))
    totals = materialize(totals.filter(col("total") >= min_shared))

    def hash_band(band: int) -> Column:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        return xxhash64(*[F.min(xxhash64(lit(seed), "draw")) for seed in seeds])

    # Co-locate each item's rows so that partial aggregation completes its signatures before they
    # are shuffled.
    salt = pmod(xxhash64("group"), ceil(col("total") / SHARD_ROWS))
    item_buckets = materialize(
        lookup_join(members, totals, ["item"])
        .repartition("item", salt)
        .withColumn("sheet", explode(batch_ids))
        .withColumn("draw", xxhash64("group", "sheet"))
        .groupBy("item", "total", "sheet")
        .agg(array(*map(hash_band, range(BANDS_PER_BATCH))).alias("buckets"))
        .select("item", "total", explode("buckets").alias("group"))
    )
    shared_buckets = materialize(
        item_buckets.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    colliding_items = materialize(
        salted_join(item_buckets, shared_buckets, ["group"], "item")
    )
    passes_length_filter = col("a.total") / col("b.total") >= min_similarity
    return (
        _salted_group_join(colliding_items, colliding_items, struct("total", "item"))
        .filter((col("a") < col("b")) & passes_length_filter)
        .select("a.item", "b.item", "a.total", "b.total")
        .toDF(*PAIR_COLUMNS, "total_a", "total_b")
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    return (
        _find_shared_memberships(candidates, members)
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .select(*_canonical_pair(*PAIR_COLUMNS), "shared", _jaccard())
        .filter((col("shared") >= min_shared) & (col("similarity") >= min_similarity))
    )


def _jaccard_prefix_candidates(
    members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return prefix-filtered candidate pairs with their totals; ``item_a`` has the smaller total.

    With groups ordered by ascending size, two similar items must share a group in the prefixes of
    their lists, so large groups seldom produce candidates (Xiao et al., "Efficient Similarity
    Joins for Near Duplicate Detection", 2008). Long lists use a slightly extended prefix and need
    correspondingly more matches, which prunes most false positives (Wang et al., "Can We Beat the
    Prefix Filtering?", 2012).
    """
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    # Ordering by a coarse band bounds the window below, however many groups an item has.
    band = floor(log2("size") * 8) * 64 + pmod(F.hash("group"), 64)
    banded_members = lookup_join(members, group_sizes, ["group"]).withColumn(
        "band", band
    )
    item_window = Window.partitionBy("item")
    band_counts = (
        banded_members.groupBy("item", "band")
        .count()
        .withColumn("remaining", F.sum("count").over(item_window.orderBy(desc("band"))))
        .withColumn("total", F.sum("count").over(item_window))
    )

    def prefix_extension(total: Column) -> Column:
        return floor(total * (min_similarity / 5))

    def is_in_prefix(remaining: Column, total: Column, other_total: Column) -> Column:
        min_overlap = (
            (total + other_total)
            * (min_similarity / (1 + min_similarity))
            * (1 - 1e-12)
        )
        return remaining + prefix_extension(total) >= greatest(
            min_overlap, lit(min_shared)
        )

    remaining = col("remaining")
    total = col("total")
    prefix_bands = band_counts.filter(
        is_in_prefix(remaining, total, total * min_similarity)
    )
    probe_prefixes = materialize(banded_members.join(prefix_bands, ["item", "band"]))
    index_prefixes = probe_prefixes.filter(is_in_prefix(remaining, total, total))
    return (
        _salted_group_join(
            index_prefixes, probe_prefixes, struct("total", "item", "remaining")
        )
        .filter(col("a") < col("b"))
        .filter(
            is_in_prefix(
                least("a.remaining", "b.remaining"), col("a.total"), col("b.total")
            )
        )
        .select("a.item", "b.item", "a.total", "b.total")
        .toDF(*PAIR_COLUMNS, "total_a", "total_b")
        .groupBy(*PAIR_COLUMNS, "total_a", "total_b")
        .count()
        .filter(col("count") > prefix_extension(col("total_a")))
        .drop("count")
    )


def _count_overlaps(
    members: DataFrame,
    min_shared: int,
    generate_candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count shared groups for all pairs in small groups and for candidate pairs in large ones."""
    members = materialize(members)
    totals = members.groupBy("item").agg(F.sum("weight").alias("total"))
    totals = materialize(totals.filter(col("total") >= min_shared))
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > SMALL_GROUP))
    members = lookup_join(members, totals, ["item"])

    if large_groups.isEmpty():
        pairs = _generate_small_group_pairs(members)
    else:
        members = lookup_join(members, large_groups, ["group"], "left")
        large_members = materialize(members.filter(col("size").isNotNull()))
        candidates = generate_candidates(large_members).withColumn("shared", lit(0))
        pairs = _generate_small_group_pairs(
            members.filter(col("size").isNull())
        ).unionByName(candidates)
        pairs = _add_large_group_overlaps(
            _sum_shared_counts(pairs), large_members, min_shared
        )
    return _join_item_attributes(
        _sum_shared_counts(pairs).filter(col("shared") >= min_shared), totals
    )


def _generate_small_group_pairs(members: DataFrame) -> DataFrame:
    groups = members.groupBy("group", "weight").agg(
        sort_array(collect_list("item")).alias("all")
    )
    following_items = F.slice("all", col("position") + 2, SMALL_GROUP)
    return groups.select("*", posexplode("all").alias("position", "item_a")).select(
        "item_a",
        explode(following_items).alias("item_b"),
        col("weight").alias("shared"),
    )


def _add_large_group_overlaps(
    pairs: DataFrame, large_members: DataFrame, min_shared: int
) -> DataFrame:
    """Add a row for each large group shared by a pair that can still reach ``min_shared``."""
    large_totals = materialize(
        large_members.groupBy("item").agg(F.sum("weight").alias("reach"))
    )
    pairs = _join_item_attributes(pairs, large_totals, "left").fillna(
        0, ["reach_a", "reach_b"]
    )
    max_large_overlap = least("reach_a", "reach_b")
    pairs = materialize(pairs.filter(col("shared") + max_large_overlap >= min_shared))
    a_is_rarer = col("reach_a") <= col("reach_b")
    rarer_first = pairs.filter(max_large_overlap > 0).select(
        when(a_is_rarer, col("item_a")).otherwise(col("item_b")).alias("item_a"),
        when(a_is_rarer, col("item_b")).otherwise(col("item_a")).alias("item_b"),
    )
    large_overlaps = _find_shared_memberships(rarer_first, large_members).select(
        *_canonical_pair(*PAIR_COLUMNS), "weight"
    )
    return pairs.select(*PAIR_COLUMNS, "shared").union(large_overlaps)


def _overlap_prefix_candidates(large_members: DataFrame, min_shared: int) -> DataFrame:
    """Return the candidate pairs that may reach ``min_shared`` through large groups alone.

    Prefix filtering drops each item from its largest groups, up to a weight of ``min_shared - 1``.
    A qualifying pair still co-occurs in another group, and an oversized group is left empty.
    """
    largest_first = [desc("size"), "group"]
    cumulative_weight = F.sum("weight").over(Window.partitionBy("item").orderBy("rank"))
    suffixes = (
        top_n_per_group(large_members, ["item"], largest_first, min_shared - 1, "rank")
        .withColumn("so_far", cumulative_weight)
        .filter(col("so_far") < min_shared)
    )
    prefixes = anti_join(large_members, suffixes, ["group", "item"])
    candidates = _salted_group_join(prefixes, prefixes, col("item")).filter(
        col("a") < col("b")
    )
    return candidates.toDF(*PAIR_COLUMNS).distinct()


def _top_k_candidates(
    large_members: DataFrame, min_shared: int, limit: int
) -> DataFrame:
    """Return the candidate pairs that may rank in the top ``limit`` through large groups alone.

    Items in exactly the same large groups form an equivalence class (the ``twins`` column).
    Relative to any other item they differ only in their own totals, so only the ``limit + 1`` with
    the smallest totals can be among its top matches. This prevents a pair explosion when a few huge
    groups contain the same items.
    """
    # Two independent 64-bit XOR checksums identify an item's set of groups without collecting it.
    fingerprint = struct(*[bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)])
    items = materialize(
        large_members.groupBy("item", "total")
        .agg(fingerprint.cast("string").alias("twins"), F.sum("weight").alias("reach"))
        .filter(col("reach") >= min_shared)
    )
    top_per_class = materialize(
        top_n_per_group(items, ["twins"], ["total", "item"], limit + 1, "rank")
    )
    representatives = top_per_class.filter(col("rank") == 1).select("item", "twins")
    representative_pairs = _overlap_prefix_candidates(
        semi_join(large_members, representatives, ["item"]), min_shared
    )
    class_pairs = (
        _join_item_attributes(
            representative_pairs.select(_explode_both_directions(*PAIR_COLUMNS)),
            representatives,
        )
        .select("twins_a", "twins_b")
        .union(representatives.select("twins", "twins"))
    )
    query_items = items.select("twins", "item").toDF("twins_a", "item_a")
    candidate_items = top_per_class.select("twins", "item").toDF("twins_b", "item_b")
    class_candidates = materialize(
        broadcast_or_salted_join(class_pairs, candidate_items, ["twins_b"], "twins_a")
    )
    return (
        salted_join(query_items, class_candidates, ["twins_a"], "item_a")
        .filter(col("item_a") != col("item_b"))
        .select(*_canonical_pair(*PAIR_COLUMNS))
    )


def _salted_group_join(left: DataFrame, right: DataFrame, value: Column) -> DataFrame:
    """Join on ``group``, salted in proportion to ``size``; return the values as ``a`` and ``b``."""
    num_salts = ceil(col("size") / SHARD_ROWS)
    salted_left = left.select(
        "group", pmod(xxhash64("item"), num_salts).alias("shard"), value.alias("a")
    )
    all_salts = explode(sequence(lit(0).cast("long"), num_salts - 1)).alias("shard")
    replicated_right = right.select("group", all_salts, value.alias("b"))
    return salted_left.join(replicated_right, ["group", "shard"]).select("a", "b")


def _find_shared_memberships(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per pair and shared group, probing with the groups of ``item_a``."""
    groups_a = members.select(col("item").alias("item_a"), "group", "weight")
    pair_groups = broadcast_or_salted_join(pairs, groups_a, ["item_a"], "item_b")
    return semi_join(
        pair_groups, members.withColumnRenamed("item", "item_b"), ["item_b", "group"]
    )


def _join_item_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join item attributes to both sides of each pair, with the suffixes ``_a`` and ``_b``.

    To handle skew, an item that is in very many pairs is salted by the other item of each pair.
    """
    for side, other in ("ab", "ba"):
        suffixed = attributes.toDF(*[f"{name}_{side}" for name in attributes.columns])
        pairs = broadcast_or_salted_join(
            pairs, suffixed, [f"item_{side}"], f"item_{other}", how
        )
    return pairs


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _canonical_pair(item: str, other: str) -> list[Column]:
    return [least(item, other).alias("item_a"), greatest(item, other).alias("item_b")]


def _explode_both_directions(first: str, second: str) -> Column:
    directions = [
        struct(col(a).alias(first), col(b).alias(second))
        for a, b in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    return inline(array(*directions))


def _jaccard() -> Column:
    union_size = col("total_a") + col("total_b") - col("shared")
    return try_divide("shared", union_size).alias("similarity")
