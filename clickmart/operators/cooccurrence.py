"""Exact top-k co-occurring items for baskets of any size.

A small basket produces at most ``max_small_basket_size`` pairs per item, so the cost is linear in the input.
Large baskets are not exploded into pairs. Their exact contribution is derived from two properties:

* Items in the same set of large baskets form an equivalence class. Co-occurrences are counted between
  classes, and since ties go to the smallest item, only the smallest few items of a class can reach the top k.
* A class's largest basket does not need to be scanned. An item that co-occurs only there has a count of one,
  so again only the smallest few items can reach the top k. Every other candidate needs just one lookup.

Each class is aggregated within one task and emits only its top candidates, so the full pair table is never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from clickmart.operators.joins import fits_broadcast, lookup_join
from clickmart.operators.ranking import top_k
from clickmart.session import get_shuffle_partitions
from clickmart.workspace import materialize

MAX_SMALL_BASKET_SIZE = 128


def find_top_cooccurring_items(
    items: DataFrame, k: int, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return (item, companion, shared, rank) for the ``k`` items that share the most baskets with each item.

    ``items`` must contain distinct, materialized (basket, item) rows. Ties go to the smallest ``companion``.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(col("size") > max_small_basket_size)
    )
    if large_baskets.isEmpty():
        pair_counts = _count_small_basket_pairs(items)
    else:
        small_counts = _count_small_basket_pairs(
            lookup_join(items, large_baskets, "basket", "left_anti")
        )
        pair_counts = _merge_large_basket_candidates(
            small_counts, materialize(lookup_join(items, large_baskets, "basket")), k
        )
    return top_k(pair_counts, ["item"], [desc("shared"), "companion"], k)


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .select(explode("items").alias("item"), "items")
        .select("item", explode("items").alias("companion"))
        .filter(col("item") != col("companion"))
        .groupBy("item", "companion")
        .agg(count("*").alias("shared"))
    )


def _merge_large_basket_candidates(
    small_counts: DataFrame, large_basket_items: DataFrame, k: int
) -> DataFrame:
    """Return exact counts for the small-basket pairs and for any large-basket pairs that could outrank them."""
    limit = k + 1  # one extra, since an item may be a candidate for its own class
    classes = materialize(_build_equivalence_classes(large_basket_items))
    class_baskets = materialize(
        large_basket_items.join(classes, "item")
        .groupBy("basket", "class", "largest")
        .agg(F.min("item").alias("first_item"))
    )

    def select_smallest_items(df: DataFrame, group_col: str, alias: str) -> DataFrame:
        return top_k(df, [group_col], ["item"], limit).select(
            col(group_col).alias(alias), col("item").alias("companion")
        )

    # A count of 1 undercounts items that share more baskets, but those are either in a top class or outranked anyway.
    largest_baskets = classes.select(
        "class", "largest", lit(1).cast("bigint").alias("shared")
    ).distinct()
    from_largest = largest_baskets.join(
        select_smallest_items(large_basket_items, "basket", "largest"), "largest"
    ).drop("largest")
    from_others = _find_top_cooccurring_classes(class_baskets, limit).join(
        select_smallest_items(classes, "class", "other_class"), "other_class"
    )
    candidates = _max_pair_counts(
        from_largest.unionByName(from_others.drop("other_class")), "class"
    )
    top_candidates = materialize(
        top_k(candidates, ["class"], [desc("shared"), "companion"], limit)
    )
    item_candidates = lookup_join(classes, top_candidates, "class").select(
        "item", "companion", "shared"
    )
    pair_counts = _add_large_basket_counts(
        small_counts, classes, class_baskets
    ).unionByName(item_candidates.filter(col("item") != col("companion")))
    return _max_pair_counts(pair_counts, "item")


def _max_pair_counts(pair_counts: DataFrame, key: str) -> DataFrame:
    return pair_counts.groupBy(key, "companion").agg(F.max("shared").alias("shared"))


def _build_equivalence_classes(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's class (a 128-bit hash of its set of large baskets), largest basket and large-basket count."""
    hash_parts = [F.hex(bit_xor(xxhash64(lit(seed), "basket"))) for seed in (1, 2)]
    return large_basket_items.groupBy("item").agg(
        concat_ws("-", *hash_parts).alias("class"),
        F.max(struct("size", "basket"))["basket"].alias("largest"),
        count("*").alias("baskets"),
    )


def _find_top_cooccurring_classes(class_baskets: DataFrame, limit: int) -> DataFrame:
    """Return (class, other_class, shared) for each class's top ``limit`` matches found outside its largest basket."""
    # The join has a high fan-out, so repartition by class to avoid processing a whole basket in one task.
    probe_df = class_baskets.filter(col("basket") != col("largest")).drop("first_item")
    probe_df = probe_df.repartition(
        get_shuffle_partitions(class_baskets.sparkSession), "class"
    )
    other_classes = class_baskets.select(
        "basket", col("class").alias("other_class"), "first_item"
    )
    in_largest = other_classes.select(
        col("basket").alias("largest"), "other_class", lit(1).alias("in_largest")
    )
    is_small = fits_broadcast(other_classes)
    overlaps = (
        lookup_join(probe_df, other_classes, "basket", is_small=is_small)
        .groupBy("class", "largest", "other_class", "first_item")
        .count()
        .join(
            broadcast(in_largest) if is_small else in_largest,
            ["largest", "other_class"],
            "left",
        )
        .withColumn("shared", col("count") + zeroifnull("in_largest"))
    )
    return top_k(overlaps, ["class"], [desc("shared"), "first_item"], limit).select(
        "class", "other_class", "shared"
    )


def _add_large_basket_counts(
    small_counts: DataFrame, classes: DataFrame, class_baskets: DataFrame
) -> DataFrame:
    """Add shared large baskets to each pair's count, scanning only the baskets of the item that has fewer."""
    item_classes = classes.select("item", struct("baskets", "class").alias("own"))
    pair_classes = small_counts.join(item_classes, "item").join(
        item_classes.toDF("companion", "other"), "companion"
    )
    shared_baskets = (
        pair_classes.withColumns(
            {
                "class": least("own", "other")["class"],
                "wider": greatest("own", "other")["class"],
            }
        )
        .join(class_baskets.select("class", "basket"), "class")
        .join(
            class_baskets.select(col("class").alias("wider"), "basket"),
            ["wider", "basket"],
            "left_semi",
        )
        .select("item", "companion", lit(1).alias("shared"))
    )
    return (
        small_counts.unionByName(shared_baskets)
        .groupBy("item", "companion")
        .agg(F.sum("shared").alias("shared"))
    )
