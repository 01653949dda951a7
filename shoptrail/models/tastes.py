"""Recommend unseen products based on each user's category preferences."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence, when

from shoptrail.analysis.products import main_categories
from shoptrail.models.tables import TableModel
from shoptrail.operators.lookups import lookup_join
from shoptrail.operators.merges import anti_join
from shoptrail.operators.ranking import top_n_per_group, with_global_rank
from shoptrail.workspace import materialize

# Sentinel category for products that were never clicked with a category.
_NO_CATEGORY = -1

# Rank ranges are exploded in blocks of this size, so that no row holds a large array.
_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class CategoryPreferenceModel(TableModel):
    """Recommender that combines category preference with product popularity within the category.

    The ``shelf`` column is the category a product is most often clicked under. ``products`` ranks
    products overall and by category, ``tastes`` counts each user's distinct products per category,
    and ``seen`` lists the products each user has clicked.
    """

    products: DataFrame
    tastes: DataFrame
    seen: DataFrame

    @classmethod
    def fit(cls, actions: DataFrame, catalogue: DataFrame) -> CategoryPreferenceModel:
        """Fit on the clicks of signed-in users on products that are in the catalogue."""
        clicks = actions.dropna(subset=["user_id", "click_product_id"])
        product_id = col("click_product_id").alias("product_id")
        seen = materialize(clicks.select("user_id", product_id).distinct())
        products = materialize(
            seen.groupBy("product_id")
            .agg(count("*").alias("users"))
            .join(catalogue.select("product_id"), "product_id")
            .join(
                main_categories(clicks).toDF("product_id", "shelf"),
                "product_id",
                "left",
            )
            .fillna(_NO_CATEGORY, ["shelf"])
        )
        by_user_category = lookup_join(seen, products, ["product_id"]).groupBy(
            "user_id", "shelf"
        )
        popularity_order = [desc("users"), "product_id"]
        ranked = materialize(
            with_global_rank(products, popularity_order, "overall_rank")
        )
        ranked = with_global_rank(ranked, ["shelf", "overall_rank"], "shelf_rank")
        return cls(ranked, by_user_category.agg(count("*").alias("shelf_clicks")), seen)

    def recommend(
        self, limit: int = 10, skip_top: int = 20, smoothing: float = 5.0
    ) -> DataFrame:
        """Return each user's top ``limit`` unseen products, omitting the ``skip_top`` most popular.

        Preferences include ``smoothing`` pseudo-clicks that follow the global distribution. The
        results are exact without scoring every product: a top product is among the highest-ranked
        unseen ones either in a category the user has clicked or overall.
        """
        is_eligible = col("overall_rank") > skip_top
        categories = self.products.groupBy("shelf").agg(
            F.sum("users").alias("shelf_users"),
            F.min(when(is_eligible, col("shelf_rank"))).alias("first"),
            F.max("shelf_rank").alias("last"),
        )
        users = self.tastes.groupBy("user_id").agg(
            F.sum("shelf_clicks").alias("clicks")
        )
        preferences = lookup_join(self.tastes, categories, ["shelf"]).join(
            users, "user_id"
        )

        category_top = self._offer(
            preferences.withColumn("liking", col("shelf_clicks") / col("shelf_users")),
            rank="shelf_rank",
            first=col("first"),
            last=least("last", col("first") + col("shelf_clicks") + (limit - 1)),
        )
        overall_top = self._offer(
            users.withColumn("liking", lit(0.0)),
            rank="overall_rank",
            first=lit(skip_top + 1),
            last=col("clicks") + (skip_top + limit),
        )

        prior = smoothing / self.products.agg(F.sum("users")).scalar()
        score = col("users") * (col("liking") + prior) / (col("clicks") + smoothing)
        scored = (
            anti_join(
                category_top.unionByName(overall_top),
                self.seen,
                ["user_id", "product_id"],
            )
            .withColumn("score", score)
            .groupBy("user_id", "product_id")
            .agg(F.max("score").alias("score"))
        )
        score_order = [desc("score"), "product_id"]
        recommendations = top_n_per_group(
            scored, ["user_id"], score_order, limit, "product_rank"
        )
        return recommendations.select("user_id", "product_rank", "product_id", "score")

    def _offer(
        self, users: DataFrame, rank: str, first: Column, last: Column
    ) -> DataFrame:
        """Join each row to the products ranked ``first`` to ``last``; null bounds yield no rows."""
        blocks = users.withColumn(
            "block", explode(sequence(first, last, lit(_BLOCK_SIZE)))
        )
        block_end = least(last, col("block") + (_BLOCK_SIZE - 1))
        ranks = blocks.withColumn(rank, explode(sequence("block", block_end)))
        candidates = lookup_join(ranks, self.products, [rank])
        return candidates.select("user_id", "product_id", "users", "liking", "clicks")
