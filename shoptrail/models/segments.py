"""Segment users by their search, click, order and payment counts."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, count, lit, log1p, struct

from shoptrail.models.tables import TableModel
from shoptrail.workspace import materialize

COUNT_COLUMNS = ("search_count", "click_count", "order_count", "pay_count")

_MAX_INITIALIZATIONS = 5


@dataclass(frozen=True)
class BehaviourSegments(TableModel):
    """K-means centroids over ``ln(1 + count)`` features, numbered from least to most active."""

    centres: DataFrame

    @classmethod
    def fit(
        cls, counts: DataFrame, num_segments: int = 5, seed: int = 1
    ) -> BehaviourSegments:
        """Fit k-means on one weighted point per distinct set of counts, to keep the input small."""
        points = (
            counts.groupBy(*COUNT_COLUMNS)
            .agg(count("*").alias("users"))
            .orderBy(*COUNT_COLUMNS)
        )
        points = materialize(points).withColumn(
            "features", array_to_vector(array(*_point()))
        )
        centroids = sorted(_fit_centroids(points, num_segments, seed), key=sum)
        table = pa.table(
            {
                "cluster": pa.array(range(len(centroids)), pa.int32()),
                "centre": pa.array(centroids, pa.list_(pa.float64())),
            }
        )
        return cls(counts.sparkSession.createDataFrame(table).coalesce(1))

    def assign(self, counts: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centroid."""
        distances = [
            struct(
                sum((x - c) ** 2 for x, c in zip(_point(), centroid)).alias("distance"),
                lit(cluster).alias("cluster"),
            )
            for cluster, centroid in self.centres.collect()
        ]
        nearest = (
            array_min(array(*distances))["cluster"]
            if distances
            else lit(None).cast("int")
        )
        return counts.withColumn("cluster", nearest)


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    first_rows = points.select("features").take(num_segments + 1)
    if len(first_rows) <= num_segments:
        return [point.toArray().tolist() for (point,) in first_rows]
    # Retry with a new seed if any cluster is empty.
    for attempt in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_segments, weightCol="users", seed=seed + attempt, tol=0.01
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _point() -> list[Column]:
    return [log1p(name) for name in COUNT_COLUMNS]
