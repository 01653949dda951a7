"""Predict a visitor's next page from their last two page views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shoptrail.analysis.pages import PAGE_VIEW_ORDER
from shoptrail.functions import times
from shoptrail.functions.numbers import argmax
from shoptrail.models.tables import TableModel
from shoptrail.operators.timelines import with_next_events

CONTEXT_COLUMNS = ["previous_page", "page_id"]


def build_page_examples(actions: DataFrame) -> DataFrame:
    """Count each three-page sequence as ``cases``, by the ``day`` of the third view."""
    return (
        with_next_events(actions, ["session_id"], PAGE_VIEW_ORDER, depth=2)
        .filter(col("page_id_2").isNotNull())
        .groupBy(
            col("page_id").alias("previous_page"),
            col("page_id_1").alias("page_id"),
            col("page_id_2").alias("next_page"),
            times.utc_date("action_time_2").alias("day"),
        )
        .agg(F.sum("weight").alias("cases"))
    )


@dataclass(frozen=True)
class NextPageModel(TableModel):
    """Second-order Markov chain that backs off to first order, then to overall page frequency."""

    after_pair: DataFrame
    after_page: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 50.0) -> NextPageModel:
        """Fit with ``smoothing`` pseudo-counts per page pair, from the first-order distribution.

        A rare pair therefore overrides the first-order prediction only with strong evidence.
        """

        def count_transitions(*context: str) -> DataFrame:
            return examples.groupBy(*context, "next_page").agg(
                F.sum("cases").alias("cases")
            )

        page_window = Window.partitionBy("page_id")
        priors = (
            count_transitions("page_id")
            .withColumn(
                "prior", col("cases") / F.sum("cases").over(page_window) * smoothing
            )
            .withColumn("highest_prior", F.max("prior").over(page_window))
            .drop("cases")
        )
        candidates = (
            count_transitions(*CONTEXT_COLUMNS)
            .join(priors, ["page_id", "next_page"])
            .withColumn("evidence", col("cases") + col("prior"))
            .filter(col("evidence") > col("highest_prior"))
        )
        return cls(
            candidates.groupBy(*CONTEXT_COLUMNS).agg(
                argmax("next_page", "evidence").alias("pair_guess")
            ),
            priors.groupBy("page_id").agg(
                argmax("next_page", "prior").alias("page_guess")
            ),
            count_transitions().agg(argmax("next_page", "cases").alias("guess")),
        )

    def predict(self, contexts: DataFrame) -> DataFrame:
        """Add ``predicted_page`` to rows that have ``previous_page`` and ``page_id``."""
        prediction = coalesce("pair_guess", "page_guess", self.overall.scalar())
        return (
            contexts.join(self.after_pair, CONTEXT_COLUMNS, "left")
            .join(self.after_page, "page_id", "left")
            .select(*contexts.columns, prediction.alias("predicted_page"))
        )
