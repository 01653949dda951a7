"""Forecast daily clicks per category."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, median, sequence, weekday

from shoptrail.functions import times
from shoptrail.models.tables import TableModel


def count_daily_clicks(actions: DataFrame) -> DataFrame:
    """Count ``clicks`` per category and logged ``day``, dropping invalid dates."""
    return (
        actions.filter(col("click_category_id").isNotNull())
        .groupBy(col("click_category_id").alias("category_id"), "action_date")
        .agg(count("*").alias("clicks"))
        .withColumn("day", times.parse_date(col("action_date").cast("string")))
        .filter(col("day").isNotNull())
        .select("category_id", "day", "clicks")
    )


@dataclass(frozen=True)
class ClickForecast(TableModel):
    """Forecasts clicks as a category's click share times the shop-wide median for that weekday.

    Pooling weekly seasonality across categories keeps low-volume ones from overfitting, and the
    median keeps an outlier such as a sale day from inflating its weekday's estimate.
    """

    shares: DataFrame
    weekdays: DataFrame

    @classmethod
    def fit(
        cls, daily_clicks: DataFrame, start_date: date, end_date: date
    ) -> ClickForecast:
        """Fit on ``start_date`` to ``end_date`` inclusive. Days without clicks count as 0."""
        if (end_date - start_date).days < 6:
            raise ValueError("a forecast needs at least a week of history")
        history = daily_clicks.filter(col("day").between(start_date, end_date))
        category_totals = history.groupBy("category_id").agg(
            F.sum("clicks").alias("clicks")
        )
        share = col("clicks") / history.agg(F.sum("clicks")).scalar()
        calendar = daily_clicks.sparkSession.range(1).select(
            _explode_date_range(start_date, end_date), lit(0)
        )
        weekday_medians = (
            history.select("day", "clicks")
            .union(calendar)
            .groupBy("day")
            .agg(F.sum("clicks").alias("clicks"))
            .groupBy(weekday("day").alias("weekday"))
            .agg(median("clicks").alias("usual_clicks"))
        )
        return cls(
            category_totals.select("category_id", share.alias("share")), weekday_medians
        )

    def predict(self, start_date: date, end_date: date) -> DataFrame:
        """Return a ``forecast`` for every known category and ``day`` in the inclusive range."""
        return (
            self.shares.withColumn("day", _explode_date_range(start_date, end_date))
            .withColumn("weekday", weekday("day"))
            .join(self.weekdays, "weekday")
            .withColumn("forecast", col("share") * col("usual_clicks"))
            .select("category_id", "day", "forecast")
        )


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(sequence(lit(start_date), lit(end_date)))
