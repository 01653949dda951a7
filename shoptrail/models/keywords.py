"""Predict the product category of a search keyword."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    md5,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    unhex,
)

from shoptrail.analysis.search import attribute_clicks_to_keywords
from shoptrail.functions import times
from shoptrail.functions.numbers import argmax
from shoptrail.models.tables import TableModel


def build_keyword_examples(actions: DataFrame) -> DataFrame:
    """Count the clicks attributed to each keyword, by category and click ``day``."""
    return (
        attribute_clicks_to_keywords(actions, "click_category_id")
        .groupBy(
            "keyword",
            col("click_category_id").alias("category_id"),
            times.utc_date("action_time").alias("day"),
        )
        .agg(F.sum("weight").alias("cases"))
    )


@dataclass(frozen=True)
class KeywordModel(TableModel):
    """Weighted-vote classifier over a keyword's exact text, words and character trigrams.

    Each feature votes for its most frequent category, weighted by its reliability. Words and
    trigrams ignore case and spacing, so the model generalizes to unseen spellings.
    """

    clues: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 2.0) -> KeywordModel:
        """Fit with ``smoothing`` negative pseudo-examples per feature to down-weight rare ones."""
        totals = examples.groupBy("keyword", "category_id").agg(
            F.sum("cases").alias("cases")
        )
        feature_stats = (
            _extract_keyword_features(totals, "category_id", "cases")
            .groupBy("kind", "clue", "category_id")
            .agg(F.sum("cases").alias("cases"))
            .groupBy("kind", "clue")
            .agg(
                argmax("category_id", "cases").alias("category_id"),
                (F.max("cases") / (F.sum("cases") + smoothing)).alias("reliability"),
            )
        )
        popularity = examples.groupBy("category_id").agg(F.sum("cases").alias("cases"))
        return cls(
            feature_stats, popularity.agg(argmax("category_id", "cases").alias("guess"))
        )

    def predict(self, keywords: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to rows that have a ``keyword``."""
        # Keywords can be long, so key the exploded feature rows by a hash instead of the text.
        hashed = keywords.withColumn("digest", unhex(md5("keyword")))
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        vote = (F.pow("reliability", 2) * col("say")).cast("decimal(8,7)")
        top_categories = (
            _extract_keyword_features(
                hashed.select("keyword", "digest").distinct(), "digest"
            )
            .join(self.clues, ["kind", "clue"])
            .groupBy("digest", "category_id")
            .agg(F.sum(vote).alias("votes"))
            .groupBy("digest")
            .agg(argmax("category_id", "votes").alias("winner"))
        )
        prediction = coalesce("winner", self.overall.scalar()).alias(
            "predicted_category"
        )
        return hashed.join(top_categories, "digest", "left").select(
            *keywords.columns, prediction
        )


def _extract_keyword_features(keywords: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode keywords into one row per feature; ``say`` weights sum to 1 per keyword and kind."""

    def extract_matches(pattern: str) -> Column:
        return array_distinct(regexp_extract_all(lower("keyword"), lit(pattern)))

    features = {
        "text": array("keyword"),
        "word": extract_matches(r"([\p{L}\p{M}]+)"),
        "triple": extract_matches(r"(?=(\p{L}{3}))"),
    }
    structs = [
        struct(lit(k).alias("kind"), v.alias("clues")) for k, v in features.items()
    ]
    return (
        keywords.select(*keep_cols, inline(array(*structs)))
        .withColumn("say", try_divide(lit(1), size("clues")))
        .select(*keep_cols, "kind", "say", explode("clues").alias("clue"))
    )
