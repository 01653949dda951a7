"""URL filtering by explicit rules and by a tree of path templates learned for each host.

Only built-in functions are used. URLs are counted by host and path shape before anything else is
shuffled, and no step lists a host's URLs or a node's branches in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    format_string,
    get,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.exact_dedup import lower_ascii
from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import TempTables, materialize, measure

ALLOW, BLOCK = "allow", "block"

# Parts of a path that are variable by their form, and the wildcards that stand for them.
WILDCARD_PATTERNS = (
    (r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b[0-9a-f]{16,}\b", "{id}"),
    (r"[0-9]+", "{n}"),
)
ANY_SEGMENT, ANY_TAIL = "*", "**"

_NODE_KEY = ["host", "template"]
_COUNT_COLUMNS = ["urls", "labelled", "unwanted"]
_HAS_MORE_SEGMENTS = "depth < size(shape)"
_PURITY_BANDS = 10


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """How paths are generalised, and when a template is rejected.

    A segment seen in fewer than ``min_support`` URLs of its node becomes ``*``. Labelled sibling
    branches merge unless their purities differ by ``z_limit`` standard errors. Purity is the
    unwanted share of a template's labelled URLs, smoothed by ``prior_weight`` imaginary URLs of
    which the share ``prior`` is unwanted.

    Beyond ``max_depth`` segments, a node goes on splitting while it has ``min_support`` URLs with
    mixed labels, or enough unwanted ones for a part of it to be rejected. Other tails, and those
    that are all alike, are the one wildcard ``**``. So no verdict depends on ``max_depth``.
    """

    min_support: int = 5
    z_limit: float = 1.96
    max_depth: int = 8
    prior: float = 0.5
    prior_weight: float = 2.0
    reject_purity: float = 0.9


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: Column | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Judge the ``url`` of every page: by the longest rule that fits, or else by its template.

    The tree learns from ``unwanted``, a boolean over the columns of ``pages`` that is null for
    unlabelled pages, and from the verdicts of the rules where it is null. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    A URL that is null or lacks ``://`` has an empty host and path. Among rules of equal length the
    first wins. A template without labels has the prior's purity. Repeated rows are all judged and
    all count. No rows give no rows.
    """
    label = lit(None) if unwanted is None else unwanted
    parts = pages.select(
        "page_id", *split_url(col("url")), label.cast("boolean").alias("label")
    )
    ruled = parts.withColumn("rule", _match_longest_rule(rules)).withColumns(
        {
            "label": coalesce("label", col("rule.verdict") == BLOCK),
            "shape": normalize_path(col("path")),
            "spread": xxhash64("page_id", "path"),
        }
    )
    urls = materialize(ruled)
    judged = salted_join(urls, learn_templates(urls, tree), ["host", "shape"], "spread")
    by_template = when(col("purity") >= tree.reject_purity, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", by_template).alias("verdict"),
        "template",
        "purity",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """The ``host`` after the first ``://``, with A to Z lower-cased, and the ``path`` after it."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def normalize_path(path: Column) -> Column:
    """The path's segments, with wildcards for numbers and identifiers."""
    for pattern, wildcard in WILDCARD_PATTERNS:
        path = regexp_replace(path, pattern, wildcard)
    return array_remove(split(path, "/"), "")


def learn_templates(urls: DataFrame, tree: TemplateTree) -> DataFrame:
    """The ``template`` and ``purity`` of each ``host`` and ``shape``, from the URLs' ``label``.

    The tree grows from the root, one level per pass. Branches that merge on one level pool their
    subtrees on the next.
    """
    counted = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("unwanted"),
    )
    with TempTables() as levels, TempTables() as tails:
        shapes = levels.save(
            counted.withColumns({"template": lit(""), "depth": lit(0)})
        )
        longest = measure(shapes, F.max(F.size("shape"))) or 0
        for _ in range(min(longest, tree.max_depth)):
            shapes = _split_nodes(shapes, tree, levels)
        if longest > tree.max_depth:
            deep = _skip_common_prefixes(shapes.filter(_HAS_MORE_SEGMENTS), tree, tails)
            while not deep.filter(_HAS_MORE_SEGMENTS).isEmpty():
                deep = _skip_common_prefixes(
                    _split_nodes(deep, tree, tails), tree, tails
                )
            shapes = shapes.filter(f"NOT ({_HAS_MORE_SEGMENTS})").unionByName(deep)
        purity = _smoothed_purity(col("unwanted"), col("labelled"), tree)
        purities = _sum_counts(shapes, *_NODE_KEY).select(
            *_NODE_KEY, purity.alias("purity")
        )
        template = when(col("template") == "", "/").otherwise(col("template"))
        rated = salted_join(shapes, purities, _NODE_KEY, "shape")
        return materialize(
            rated.select("host", "shape", template.alias("template"), "purity")
        )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    fitting = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*fitting, lit(None).cast("struct<name:string,verdict:string>"))


def _sum_counts(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _smoothed_purity(unwanted: Column, labelled: Column, tree: TemplateTree) -> Column:
    return try_divide(
        unwanted + tree.prior * tree.prior_weight, labelled + tree.prior_weight
    )


def _split_nodes(
    shapes: DataFrame, tree: TemplateTree, levels: TempTables
) -> DataFrame:
    """Lengthen each template by the name of its shape's next segment."""
    stepping = shapes.withColumn("segment", get("shape", col("depth")))
    branches = _sum_counts(stepping.dropna(subset="segment"), *_NODE_KEY, "segment")
    names = levels.save(_name_branches(levels.save(branches), tree))
    named = salted_join(stepping, names, [*_NODE_KEY, "segment"], "shape", "left")
    longer = named.withColumns(
        {"template": concat_ws("/", "template", "name"), "depth": col("depth") + 1}
    )
    return levels.replace(longer.drop("segment", "name"))


def _skip_common_prefixes(
    shapes: DataFrame, tree: TemplateTree, levels: TempTables
) -> DataFrame:
    """End the nodes that need no split with ``**``, and move the others on to where they fork.

    What a node's least and greatest tail start with, all of its tails start with, so a shared run
    of any length takes one pass.
    """
    depth, size = col("depth"), F.size("shape")
    tail = F.slice("shape", depth + 1, size)
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    ends = F.min(tail).alias("first"), F.max(tail).alias("last")
    nodes = shapes.filter(_HAS_MORE_SEGMENTS).groupBy(*_NODE_KEY).agg(*totals, *ends)
    unwanted = col("unwanted")
    is_mixed = (
        (col("urls") >= tree.min_support)
        & (unwanted > 0)
        & (unwanted < col("labelled"))
    )
    may_reject = _smoothed_purity(unwanted, unwanted, tree) >= tree.reject_purity
    forking = nodes.filter((is_mixed | may_reject) & (col("first") != col("last")))
    agreeing = zip_with("first", "last", lambda one, other: one.eqNullSafe(other))
    shared = (array_position(agreeing, False) - 1).cast("int")
    forks = levels.save(forking.select(*_NODE_KEY, shared.alias("shared")))

    is_fork = col("shared").isNotNull()
    run = F.slice("shape", depth + 1, col("shared"))
    names = when(
        expr(_HAS_MORE_SEGMENTS), when(is_fork, run).otherwise(array(lit(ANY_TAIL)))
    )
    moved = salted_join(shapes, forks, _NODE_KEY, "shape", "left").withColumns(
        {
            "template": concat_ws("/", "template", names),
            "depth": when(is_fork, depth + col("shared")).otherwise(size),
        }
    )
    return levels.replace(moved.drop("shared"))


def _name_branches(branches: DataFrame, tree: TemplateTree) -> DataFrame:
    """Name each branch: ``*`` if it is rare, ``{first..last}`` if merged, or else as it is.

    Labelled branches are pooled in bands of purity, so a node has a few bands to compare however
    many branches it has. Neighbouring bands that a two-proportion test cannot tell apart merge.
    """
    is_common = col("urls") >= tree.min_support
    band = floor(try_divide("unwanted", "labelled") * _PURITY_BANDS)
    banded = branches.withColumn("band", when(is_common, band))
    bands = (
        banded.dropna(subset="band")
        .groupBy(*_NODE_KEY, "band")
        .agg(
            F.sum("labelled").alias("labelled"),
            F.sum("unwanted").alias("unwanted"),
            F.min("segment").alias("first"),
            F.max("segment").alias("last"),
        )
    )
    rising = Window.partitionBy(*_NODE_KEY).orderBy("band")
    below = lag("unwanted").over(rising), lag("labelled").over(rising)
    stands_apart = _z_score(col("unwanted"), col("labelled"), *below) >= tree.z_limit
    clustered = bands.withColumn("apart", stands_apart).withColumn(
        "cluster", count_if("apart").over(rising)
    )
    cluster = Window.partitionBy(*_NODE_KEY, "cluster")
    first = F.min("first").over(cluster)
    last = F.max("last").over(cluster)
    merged = when(first != last, format_string("{%s..%s}", first, last))
    mergers = clustered.select(*_NODE_KEY, "band", merged.alias("merged"))
    unmerged = when(is_common, col("segment")).otherwise(ANY_SEGMENT)
    return salted_join(banded, mergers, [*_NODE_KEY, "band"], "segment", "left").select(
        *_NODE_KEY, "segment", coalesce("merged", unmerged).alias("name")
    )


def _z_score(
    hits: Column, trials: Column, other_hits: Column, other_trials: Column
) -> Column:
    pooled = (hits + other_hits) / (trials + other_trials)
    error = sqrt(pooled * (1 - pooled) * (1 / trials + 1 / other_trials))
    return try_divide(F.abs(hits / trials - other_hits / other_trials), error)
