"""Lookalike matching: find each prospect's nearest VIP by the Jaccard similarity of their product sets.

The number of user pairs sharing a popular product grows quadratically, so pairs are never materialized as rows.
Identical product sets are deduplicated, and both sides are hash-partitioned into blocks. Each combination of a prospect
block and a VIP block forms a *tile* of bounded size, which computes exact overlaps and emits one row per matched prospect.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickmart.config import SegmentRules
from clickmart.gold.facts import VIP, build_rfm_segmentation
from clickmart.operators.joins import lookup_join
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT
from clickmart.session import get_parallelism
from clickmart.workspace import materialize

# Upper bound on the total size of the product sets in an average block.
BLOCK_PRODUCTS = 2_000_000


def find_nearest_vips(
    events: DataFrame,
    rules: SegmentRules = SegmentRules(),
    min_shared: int = 3,
    min_similarity_pct: int = 10,
) -> DataFrame:
    """Return the nearest VIP, shared product count, similarity and number of matches for each matched non-VIP user.

    A user's product set contains the products they carted or purchased. Two sets match if they share at least
    ``min_shared`` products and reach ``min_similarity_pct`` percent Jaccard similarity. Ties go to the smallest VIP id.
    """
    interactions = events.filter(col("event_type").isin(CART_EVENT, PURCHASE_EVENT))
    user_products = materialize(interactions.select("user_id", "product_id").distinct())
    profiles = materialize(
        _build_user_profiles(
            user_products, build_rfm_segmentation(events, rules)
        ).filter(col("size") >= min_shared)
    )
    distinct_profiles = profiles.groupBy("range", "size", "is_vip").agg(
        F.min("user_id").alias("user_id"), count("*").alias("users")
    )
    # Products are distinct per user, so the catalogue size bounds each list even for very active users.
    product_sets = materialize(
        lookup_join(user_products, materialize(distinct_profiles), "user_id")
        .groupBy(*distinct_profiles.columns)
        .agg(collect_list("product_id").alias("products"))
    )
    sort_key = struct((-col("similarity")).alias("distance"), "vip_id", "shared")
    matches = (
        _match_in_tiles(_assign_tiles(product_sets), min_shared, min_similarity_pct)
        .groupBy("range")
        .agg(F.min(sort_key).alias("best"), F.sum("vips").alias("matching_vips"))
    )
    return lookup_join(
        profiles.filter(~col("is_vip")), materialize(matches), "range"
    ).select(
        "user_id",
        "best.vip_id",
        col("best.shared").alias("shared_products"),
        (-col("best.distance")).alias("similarity"),
        "matching_vips",
    )


def _build_user_profiles(user_products: DataFrame, segments: DataFrame) -> DataFrame:
    """Return (user_id, size, range, is_vip), where ``range`` is a 128-bit fingerprint of the user's product set."""
    hash_parts = [F.hex(bit_xor(xxhash64(lit(seed), "product_id"))) for seed in (1, 2)]
    vips = segments.filter(col("customer_segment") == VIP).select(
        "user_id", lit(True).alias("is_vip")
    )
    profiles = user_products.groupBy("user_id").agg(
        count("*").alias("size"), concat_ws("-", *hash_parts).alias("range")
    )
    return profiles.join(vips, "user_id", "left").fillna({"is_vip": False})


def _assign_tiles(product_sets: DataFrame) -> DataFrame:
    """Replicate each product set to every ``tile`` of its block, with one partition per tile."""
    is_vip = col("is_vip")
    total_sizes = product_sets.agg(
        *(F.sum(when(side, col("size"))) for side in (~is_vip, is_vip))
    ).first()
    min_blocks = math.ceil(math.sqrt(get_parallelism(product_sets.sparkSession)))
    grid_rows, grid_cols = (
        max(min_blocks, math.ceil((total or 0) / BLOCK_PRODUCTS))
        for total in total_sizes
    )

    def explode_block_ids(num_blocks: int, is_hashed_side: Column) -> Column:
        hashed_block = array(pmod(F.hash("range"), lit(num_blocks)))
        return explode(
            when(is_hashed_side, hashed_block).otherwise(
                sequence(lit(0), lit(num_blocks - 1))
            )
        )

    return (
        product_sets.withColumn("row", explode_block_ids(grid_rows, ~is_vip))
        .withColumn("column", explode_block_ids(grid_cols, is_vip))
        .select(
            *product_sets.columns,
            (col("row") * grid_cols + col("column")).alias("tile"),
        )
        .repartitionById(grid_rows * grid_cols, "tile")
    )


def _match_in_tiles(
    tiled_sets: DataFrame, min_shared: int, min_similarity_pct: int
) -> DataFrame:
    """Return each prospect's nearest VIP and match count per tile as (range, vip_id, shared, similarity, vips)."""

    # A nested function is serialized by value, so this package does not need to be installed on the executors.
    def match_tile(tile: pa.Table) -> pa.Table:
        vips = tile.filter(tile["is_vip"]).sort_by("user_id")
        prospects = tile.filter(pc.invert(tile["is_vip"]))
        vip_products, prospect_products = (
            side["products"].combine_chunks() for side in (vips, prospects)
        )
        encoded_products = vip_products.flatten().dictionary_encode()
        vip_codes = encoded_products.indices.to_numpy()
        # Inverted index from product to VIPs. The last entry is empty and is used for products that no VIP has.
        vips_by_product = np.split(
            vip_products.value_parent_indices().to_numpy()[np.argsort(vip_codes)],
            np.cumsum(np.bincount(vip_codes)),
        )
        prospect_codes = (
            pc.index_in(prospect_products.flatten(), encoded_products.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        codes_by_prospect = np.split(
            prospect_codes, np.cumsum(prospect_products.value_lengths().to_numpy())
        )
        vip_sizes = vips["size"].to_numpy()
        vip_user_counts = vips["users"].to_numpy()

        nearest_vips, shared_counts, match_counts = np.zeros(
            (3, len(prospects)), np.int64
        )
        similarity = np.zeros(len(prospects))
        for i, (size, codes) in enumerate(
            zip(prospects["size"].to_pylist(), codes_by_prospect)
        ):
            overlap_counts = np.bincount(
                np.concatenate(
                    [vips_by_product[code] for code in (-1, *codes.tolist())]
                )
            )
            candidates = np.flatnonzero(overlap_counts >= max(min_shared, 1))
            intersection_sizes = overlap_counts[candidates]
            union_sizes = size + vip_sizes[candidates] - intersection_sizes
            match_counts[i] = vip_user_counts[
                candidates[100 * intersection_sizes >= min_similarity_pct * union_sizes]
            ].sum()
            if match_counts[i]:
                best = np.argmax(intersection_sizes / union_sizes)
                nearest_vips[i], shared_counts[i], similarity[i] = (
                    candidates[best],
                    intersection_sizes[best],
                    intersection_sizes[best] / union_sizes[best],
                )
        matched = np.flatnonzero(match_counts)
        ids = {
            "range": prospects["range"].take(matched),
            "vip_id": vips["user_id"].take(nearest_vips[matched]),
        }
        return pa.table(
            ids
            | {
                "shared": shared_counts[matched],
                "similarity": similarity[matched],
                "vips": match_counts[matched],
            }
        )

    output_schema = (
        "range string, vip_id string, shared bigint, similarity double, vips bigint"
    )
    return tiled_sets.groupBy("tile").applyInArrow(match_tile, output_schema)
