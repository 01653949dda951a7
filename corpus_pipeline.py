"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the schema of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import toxicity, vocabulary
from shoptrail.llm.byte_pairs import BytePairCodec
from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.jobs import cycling_weights, read_table
from shoptrail.llm.mixing import get_mixed_documents
from shoptrail.workspace import TempTables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold.

    Null and empty texts are scored too.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.drop_toxic(docs, train_labels)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8).

    Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights.

    Upsampled copies keep their id. Documents with no words add nothing to the mix and are dropped.
    """
    return get_mixed_documents(docs, cycling_weights)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids``, with digests of the ids and of the decoded text."""
    codec = BytePairCodec(vocabulary.load_default_ranks())
    return codec.with_digests(codec.encode(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    temp_tables = TempTables()
    for _, stage in STAGES:
        docs = temp_tables.replace(stage(spark, docs, sf_dir))
    return docs
