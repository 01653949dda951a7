"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower

from shoptrail.llm import toxicity, vocabulary
from shoptrail.llm.byte_pairs import BytePairCodec
from shoptrail.llm.chat import format_chats
from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.jaccard_join import jaccard_join
from shoptrail.llm.mixing import Source, mix_sources
from shoptrail.llm.nn_descent import find_near_duplicate_vectors
from shoptrail.llm.sharding import shard_documents
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from shoptrail.workspace import resolve_output_folder

SHARD_COUNT = 16
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# DuckDB reference SQL for the rule-based part of ``url_verdicts``.
RULE_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cycling_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + index % 3 for index in range(len(sources))]


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and cluster embeddings within each label at a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating identical texts."""
    sharded_df = shard_documents(
        read_table(spark, data_dir, "documents"), shard_count=SHARD_COUNT
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as rANS token files, then read them back and return a document index."""
    output_folder = resolve_output_folder(spark, output_dir)
    tokenizer_path = vocabulary.get_vocabulary_path(
        vocabulary.TOKENIZER_FILE, tokenizer_dir
    )
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_folder, tokenizer_path, END_OF_DOCUMENT_ID)
    tokens_df = read_token_files(spark, output_folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to templates learned from the rules."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and cluster documents with a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("text_hash")


def chat_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each conversation and build a loss mask over the assistant's turns."""
    turns = read_table(spark, data_dir, "conversations")
    return format_chats(turns, vocabulary.load_default_ranks(tokenizer_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    mix_df = mix_sources(read_table(spark, data_dir, "documents"), cycling_weights)
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a network trained without the held-out third of labels.

    ``predicted`` uses the default threshold, and ``rejected`` uses the per-language threshold.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.classify_toxicity(
        docs, labels.filter(~toxicity.is_held_out())
    ).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec(vocabulary.load_default_ranks(tokenizer_dir))
    encoded_df = codec.encode(read_table(spark, data_dir, "documents"))
    return codec.with_digests(encoded_df).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    groups = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep_largest=True
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def load_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Load the job's DuckDB reference query from ``<job>.sql`` in this package.

    Returns None if there is no such file, as for jobs that cannot be expressed in SQL.
    """
    sql_file = resources.files(__package__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
