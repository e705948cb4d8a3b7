"""Market basket analysis. A basket is the set of products purchased in one session."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
    try_divide,
)

from clickmart.functions.events import has_session
from clickmart.gold.facts import purchases
from clickmart.operators.cooccurrence import find_top_cooccurring_items
from clickmart.operators.joins import lookup_join
from clickmart.session import get_shuffle_partitions
from clickmart.workspace import materialize


def get_basket_items(events: DataFrame) -> DataFrame:
    """Return the distinct (basket, item) pairs across all orders."""
    session_purchases = purchases(events).filter(has_session())
    return session_purchases.select(
        col("user_session").alias("basket"), col("product_id").alias("item")
    ).distinct()


def find_co_purchased_products(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products most often purchased together with each product.

    ``confidence`` is the fraction of the product's baskets that also contain the partner product. ``lift`` is
    the confidence divided by the partner's support (the fraction of all baskets that contain it).
    """
    items = materialize(get_basket_items(events))
    item_counts = materialize(items.groupBy("item").count())
    top_pairs = materialize(
        find_top_cooccurring_items(items, top_n).join(item_counts, "item")
    )
    confidence = col("shared") / col("count")
    partner_support = try_divide(
        "partner_baskets", items.agg(count_distinct("basket")).scalar()
    )
    return lookup_join(
        top_pairs, item_counts.toDF("companion", "partner_baskets"), "companion"
    ).select(
        col("item").alias("product_id"),
        col("rank").alias("partner_rank"),
        col("companion").alias("partner_id"),
        col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        (confidence / partner_support).alias("lift"),
    )


def find_frequent_itemsets(
    events: DataFrame, min_baskets: int = 3, support_denominator: int = 1000
) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets with support of at least ``1 / support_denominator``.

    Infrequent products cannot be in a frequent itemset. Filtering them out before collecting baskets bounds
    basket size by the number of frequent products, which does not grow with the number of orders.
    """
    spark = events.sparkSession
    items = materialize(get_basket_items(events))
    total_baskets = items.select("basket").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))
    frequent_items = materialize(
        items.groupBy("item").count().filter(col("count") >= min_count).select("item")
    )
    baskets = materialize(
        lookup_join(items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .select("items")
    )
    # FPGrowth converts minSupport to a count by rounding up; subtracting 0.5 guards against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=get_shuffle_partitions(spark),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("products"),
        array_size("items").alias("set_size"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )
