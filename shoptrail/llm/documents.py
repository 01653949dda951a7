"""Input columns for document operators, and helpers that apply their keep/drop decisions.

A document table has an integer ``doc_id`` and a ``text``. Operators select only the columns they
need, so other columns may have any name. Null text is treated as empty. Decisions include a
``text_hash`` alongside the id to distinguish rows with duplicate or null ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shoptrail.operators.ranking import top_n_per_group


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    return coalesce("text", lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text()).alias("text_hash")


def sha256(content: Column) -> Column:
    """Return the 32-byte digest as a non-nullable column, so joins skip the extra null check."""
    return coalesce(unhex(sha2(content, 256)), lit(b""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ``document`` (a struct of all columns) per ``identity`` (id and text hash).

    Duplicates are dropped within each partition first. When rows differ only in other columns, the
    retained row is chosen deterministically.
    """
    tiebreaker = xxhash64(col("document").dropFields("text").cast("string"))
    keyed_df = _with_identity(docs).withColumn("details", tiebreaker)
    return top_n_per_group(keyed_df, ["identity"], ["details"], 1, "rank").drop(
        "details", "rank"
    )


def exclude_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id and text hash have no match in ``decisions_df``."""
    excluded_df = decisions_df.select(struct("doc_id", "text_hash").alias("identity"))
    return (
        _with_identity(docs).join(excluded_df, "identity", "anti").select("document.*")
    )


def select_documents(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each document as many times as its decisions specify, keeping the columns of ``docs``.

    Rows with the same id and text are treated as one document, and ``copies`` is summed over its
    decisions. The texts are shuffled once.
    """
    copy_counts_df = (
        decisions_df.groupBy(struct("doc_id", "text_hash").alias("identity"))
        .agg(F.sum(copies.cast("bigint")).alias("copies"))
        .filter(col("copies") > 0)
    )
    selected_df = deduplicate_documents(docs).join(copy_counts_df, "identity")
    return selected_df.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _with_identity(docs: DataFrame) -> DataFrame:
    identity = struct(doc_id(), text_hash()).alias("identity")
    return docs.select(identity, struct("*").alias("document"))
