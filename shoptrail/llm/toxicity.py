"""Toxicity classification with a text CNN and per-language thresholds.

The model is trained on a bounded sample of the labelled documents. Scoring and threshold
calibration run without sampling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.llm import documents
from shoptrail.llm.batches import Batches, slice_batches
from shoptrail.llm.shingles import Shingles
from shoptrail.llm.text_cnn import CnnSettings, TextCnn, train_cnn
from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import TempTables, materialize

DEFAULT_THRESHOLD = 0.7

# Thresholds are whole percentages. Each point away from the default is penalised as this many
# misclassifications, which keeps languages with few labels close to the default.
_ERRORS_PER_PERCENT = 0.05


def is_held_out() -> Column:
    """Return true for the fixed third of ``doc_id``s whose labels are held out for evaluation."""
    return (crc32(documents.doc_id().cast("string")) % 3).eqNullSafe(1)


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 4000,
    sample_bytes: int = 8 << 20,
    settings: CnnSettings = CnnSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and ``toxic``), then score and classify every document.

    Returns each row's ``doc_id``, ``text_hash``, ``score``, the ``threshold`` for its ``lang`` and
    a ``rejected`` flag. The full text is the only input to the score. Training uses at most
    ``sample_texts`` texts and ``sample_bytes`` bytes per class.

    Null and empty texts get the same score. A null ``lang`` is treated as a separate language, and
    languages without labels use the default threshold. Null labels are ignored, and an id is toxic
    if any of its labels is true. If either class has no labels, every row scores 0.5 and none is
    rejected. Duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    lang = struct(col("lang").cast("string").alias("name")).alias("lang")
    texts = docs.select(
        documents.doc_id(), documents.text_hash(), lang, documents.text()
    )
    valid_labels = labels.select(
        documents.doc_id(), col("toxic").cast("boolean")
    ).dropna()
    with TempTables() as temp_tables:
        doc_labels = temp_tables.save(
            valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
        )
        model = train_classifier(
            texts, doc_labels, sample_texts, sample_bytes, settings
        )
        scored = materialize(score_texts(texts, model))
        labelled = scored.join(doc_labels, "doc_id").where(lit(model.is_trained))
        thresholds = materialize(calibrate_thresholds(labelled))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return salted_join(scored, thresholds, ["lang"], "doc_id", "left").select(
        "doc_id",
        "text_hash",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **options: object) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_toxicity` does not reject."""
    rejected = classify_toxicity(docs, labels, **options).where("rejected")
    return documents.exclude_documents(docs, rejected)


def train_classifier(
    texts: DataFrame,
    doc_labels: DataFrame,
    sample_texts: int,
    sample_bytes: int,
    settings: CnnSettings,
) -> TextCnn:
    """Train on a seeded sample of distinct texts per class. Only sampled texts are shuffled."""

    def train(sample: pa.Table) -> pa.Table:
        sample = _drop_near_duplicates(sample.sort_by("text_hash"))
        labels = sample["toxic"].to_numpy()
        odds = (toxic_count + 1) / (clean_count + 1)
        model = train_cnn(sample["text"].combine_chunks(), labels, odds, settings)
        return pa.table({"model": [model.to_bytes()]})

    sizes = texts.select("doc_id", "text_hash", octet_length("text").alias("bytes"))
    examples = sizes.join(doc_labels, "doc_id").groupBy("text_hash", "bytes")
    with TempTables() as temp_tables:
        examples = temp_tables.save(examples.agg(bool_or("toxic").alias("toxic")))
        toxic_count, clean_count = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        sort_keys = [xxhash64(lit(settings.seed), "text_hash"), "text_hash"]
        toxic_sample, clean_sample = (
            examples.where((col("toxic") == label) & (col("bytes") <= sample_bytes))
            .orderBy(sort_keys)
            .limit(sample_texts)
            .withColumn(
                "total",
                F.sum("bytes").over(Window.partitionBy("toxic").orderBy(sort_keys)),
            )
            .where(col("total") <= sample_bytes)
            for label in (True, False)
        )
        sampled_hashes = broadcast(
            toxic_sample.union(clean_sample).select("text_hash", "toxic")
        )
        sample = (
            texts.join(sampled_hashes, "text_hash")
            .select("text_hash", "toxic", "text")
            .distinct()
        )
        model_table = sample.groupBy().applyInArrow(train, "model binary").toArrow()
    if not model_table.num_rows:
        model_table = train(to_arrow_schema(sample.schema).empty_table())
    return TextCnn.from_bytes(model_table["model"][0].as_py())


def score_texts(df: DataFrame, model: TextCnn) -> DataFrame:
    """Replace the ``text`` column with the model's ``score``."""

    def score(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            scores = pa.array(model.score(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    return df.mapInArrow(score, df.drop("text").withColumn("score", lit(0.0)).schema)


def calibrate_thresholds(labelled: DataFrame) -> DataFrame:
    """Choose a ``threshold`` for each ``lang`` from the ``score`` and ``toxic`` columns.

    Minimises the misclassification count plus a penalty for deviating from the default threshold.
    """
    is_toxic = col("toxic")
    histogram = labelled.groupBy(
        "lang", floor(col("score") * 100).alias("percent")
    ).agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    cutoff = col("cut")
    errors = F.sum(when(col("percent") < cutoff, col("toxic")).otherwise(col("clean")))
    penalty = F.abs(cutoff - round(100 * DEFAULT_THRESHOLD)) * _ERRORS_PER_PERCENT
    return (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(99))))
        .groupBy("lang", "cut")
        .agg((errors + penalty).alias("cost"))
        .groupBy("lang")
        .agg((min_by(cutoff, struct("cost", -cutoff)) / 100).alias("threshold"))
    )


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Keep one text per near-duplicate cluster within each class.

    Otherwise, a large cluster would make all of its words look predictive.
    """
    seen, is_new = set(), []
    for batch in slice_batches(iter(sample.to_batches()), "text"):
        signatures = Shingles.of(batch["text"], width=3).labels(
            trees=8, depth=4, seed=0
        )
        for is_toxic, keys in zip(
            batch["toxic"].to_pylist(), signatures.view(np.uint64)[..., 0].tolist()
        ):
            dedup_keys = {(is_toxic, key) for key in keys}
            is_new.append(seen.isdisjoint(dedup_keys))
            seen |= dedup_keys
    return sample.filter(pa.array(is_new, pa.bool_()))
