"""Small test corpora and helpers. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row node group size digest weight rank run score kept shard slot ids words offset identity "
    "document copies text_hash toxic threshold host path shape rule template section vector _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "it's we'll I'M 'tis  two  spaces \n\n Next\tline\r\nend ",
    "no\u00a0break \u00a0x \u2003 wide\u3000space \u0085 next \x1c \x00",
    "Größe ÀÉ İstanbul 日本語のテキスト 🙂🙂 e\u0301 ½ ٣",
    '<|endoftext|> 12345 3.14 a1b2 --- ...!? "q"',
    "x" * 3000 + " " * 1500 + "ab" * 900,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"new{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def build_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and long texts, and duplicate texts, ids and rows."""
    duplicate_text = generate_text(1, 80)
    long_text = generate_text(2, 60_000)
    return [
        *[(100 + n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)],
        (1, duplicate_text, "en", "web"),
        (1, duplicate_text, "en", "web"),
        (2, duplicate_text.upper(), None, None),
        (3, replace_words(duplicate_text, 0), "de", "books"),
        (3, generate_text(3, 40), "de", "books"),
        (None, duplicate_text, "en", "web"),
        (None, generate_text(4, 30), None, "Äther"),
        (None, None, None, None),
        (-(2**63), long_text, "fr", "books"),
        (2**63 - 1, long_text, "fr", "news"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)
    )


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Find connected components by brute force; return (id, degree, component's min id, kept) rows."""
    neighbours = [set() for _ in ids]
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            neighbours[left].add(right)
            neighbours[right].add(left)
    roots = {}
    for start in sorted(
        range(len(ids)), key=lambda node: (ids[node] is None, ids[node] or 0)
    ):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return sort_rows(
        (ids[i], len(neighbours[i]), ids[root], i == root) for i, root in roots.items()
    )
