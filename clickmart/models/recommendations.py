"""Product recommendations based on each user's category affinity.

A product's score is proportional to the probability that the user carts or buys it next. The model picks a category
from the user's history, smoothed towards the global distribution when history is sparse, then a product by popularity.
The ranking within a category is therefore the same for all users, as is the ranking of products outside a user's
categories. Only the top of each list needs to be scored to find the best products in the whole catalog.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from clickmart.functions.events import has_time, sum_or_zero
from clickmart.operators.joins import lookup_join
from clickmart.operators.ranking import with_global_rank, top_k
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT
from clickmart.session import get_shuffle_partitions
from clickmart.workspace import materialize

# Weight of the global popularity prior, equivalent to this many products in a user's history.
POPULARITY_WEIGHT = 20
# Approximate limit on candidates scored per task, since a task holds them all in memory.
CANDIDATES_PER_TASK = 1_000_000

_RANKS_PER_BLOCK = 1_000


def recommend(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products per user, excluding those the user carted or purchased in ``events``."""
    interactions = events.filter(
        has_time() & col("event_type").isin(CART_EVENT, PURCHASE_EVENT)
    )
    user_products = materialize(interactions.select("user_id", "product_id").distinct())
    if user_products.isEmpty():
        warnings.warn(
            "There is no cart or purchase to learn from; nothing is recommended.",
            stacklevel=2,
        )
    catalog = _build_ranked_catalog(interactions, user_products)
    category_stats = materialize(
        catalog.groupBy("category").agg(
            F.min("shelf_rank").alias("first"),
            F.max("shelf_rank").alias("last"),
            F.sum("users").alias("exposure"),
        )
    )
    user_categories = materialize(
        lookup_join(user_products, catalog, "product_id")
        .groupBy("user_id", "category")
        .count()
    )

    # Over-fetch from each ranked list so that ``count`` products remain after excluding the user's history.
    depth = col("count") + count
    # Candidates compress so well that Spark, which sizes partitions by shuffle bytes, would give a task far too many.
    max_candidates = 2 * user_categories.agg(sum_or_zero(depth)).first()[0]
    num_partitions = max(
        get_shuffle_partitions(events.sparkSession),
        math.ceil(max_candidates / CANDIDATES_PER_TASK),
    )
    last_rank = least(col("first") + depth - 1, "last")
    category_ranks = _explode_ranks(
        lookup_join(user_categories, category_stats, "category"),
        last_rank,
        "shelf_rank",
    )
    user_totals = (
        user_categories.groupBy("user_id")
        .agg(F.sum("count").alias("count"))
        .withColumn("first", lit(1))
    )
    affinity = col("count") / col("exposure")
    category_candidates = lookup_join(category_ranks, catalog, "shelf_rank").withColumn(
        "taste", affinity
    )
    popular_candidates = lookup_join(
        _explode_ranks(user_totals, depth, "shop_rank"), catalog, "shop_rank"
    ).withColumn("taste", lit(0.0))

    candidate_columns = ["user_id", "product_id", "users", "taste"]
    prior_affinity = try_divide(
        lit(POPULARITY_WEIGHT), catalog.agg(F.sum("users")).scalar()
    )
    scored = (
        category_candidates.select(*candidate_columns)
        .union(popular_candidates.select(*candidate_columns))
        .repartition(num_partitions, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("users").alias("users"), F.max("taste").alias("taste"))
        .join(
            user_products.hint("shuffle_hash"), ["user_id", "product_id"], "left_anti"
        )
        .withColumn("score", col("users") * (col("taste") + prior_affinity))
    )
    top_products = top_k(
        scored, ["user_id"], [desc("score"), "product_id"], count, "rec_rank"
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def _build_ranked_catalog(
    interactions: DataFrame, user_products: DataFrame
) -> DataFrame:
    """Return each product's user count and latest category, ranked by popularity and by category then popularity."""
    latest_category = F.max(
        when(col("category_id") != "", struct("event_time", "category_id"))
    )["category_id"]
    categories = interactions.groupBy("product_id").agg(
        coalesce(latest_category, lit("")).alias("category")
    )
    products = (
        user_products.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(categories, "product_id")
    )
    by_popularity = [desc("users"), "product_id"]
    globally_ranked = with_global_rank(
        materialize(products), by_popularity, "shop_rank"
    )
    return materialize(
        with_global_rank(globally_ranked, ["category", *by_popularity], "shelf_rank")
    )


def _explode_ranks(rank_ranges: DataFrame, last_rank: Column, name: str) -> DataFrame:
    """Emit one row per rank from column ``first`` to ``last_rank``, distributing long ranges across tasks in blocks."""
    block_start = col("start")
    return (
        rank_ranges.withColumn(
            "start", explode(sequence("first", last_rank, lit(_RANKS_PER_BLOCK)))
        )
        .repartition(
            get_shuffle_partitions(rank_ranges.sparkSession), "user_id", "start"
        )
        .withColumn(
            name,
            explode(
                sequence(
                    block_start, least(block_start + _RANKS_PER_BLOCK - 1, last_rank)
                )
            ),
        )
    )
