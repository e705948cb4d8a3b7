"""Build connected components from similar pairs without enumerating all pairs in a group.

Each task compares the members of a bounded-size tile and emits only a spanning forest of the matches. The forests of
all tiles are then merged into connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickmart.llm.steps import StepStore, MaterializedResult, skew_join
from clickmart.llm.tasks import map_groups
from clickmart.operators.joins import lookup_join

# Groups are split into blocks of about BLOCK_ROWS members, or fewer if payloads reach BLOCK_BYTES. A tile is two blocks.
BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20

# Takes the index of a tile member and an array of candidate indices, and returns the candidates linked to that member.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def link_groups(
    members: DataFrame, linker: Callable[[Sequence], LinkPredicate], steps: StepStore
) -> DataFrame:
    """Return (id, root) edges that give each group the same connectivity as the full set of its linked pairs.

    ``members`` holds materialized (group, id, payload) rows, and ``linker`` builds a predicate from a tile's payloads.
    A large group is first split into blocks, with one member, the leader, replicated to each. Members connected to the
    leader need no comparison with each other, so a group of near duplicates takes linear time. The remaining ("loose")
    members are compared against every block.
    """
    blocks = col("blocks")
    leader = min_by("id", xxhash64("id")).alias("leader")
    sizes = members.groupBy("group").agg(
        count("*").alias("count"), _count_blocks(octet_length("payload")), leader
    )
    large_groups = steps.store_counts(sizes.filter(blocks > 1))
    own_block = array(zeroifnull(assign_block("id", blocks)))
    partitioned = skew_join(members, large_groups, "group", "left").withColumn(
        "tile",
        explode(
            when(col("id") == col("leader"), sequence(lit(0), blocks - 1)).otherwise(
                own_block
            )
        ),
    )
    first_pass = steps.store(
        _build_spanning_forests(partitioned, linker), loose=count("loose_bytes")
    )
    if not first_pass.measures["loose"]:
        return first_pass.rows.select("id", "root")

    loose = first_pass.rows.filter(col("loose_bytes").isNotNull())
    loose_sizes = (
        loose.groupBy("group")
        .agg(_count_blocks(col("loose_bytes")))
        .withColumnRenamed("blocks", "open_blocks")
    )
    unresolved_groups = steps.store_counts(large_groups.rows.join(loose_sizes, "group"))
    is_loose = col("is_loose").isNotNull()
    loose_blocks = col("open_blocks")
    block = when(is_loose, assign_block("id", loose_blocks)).otherwise(
        loose_blocks + assign_block("id", blocks - loose_blocks + 1)
    )
    tiled = (
        skew_join(members, unresolved_groups, "group")
        .join(
            loose.select("group", "id", lit(True).alias("is_loose")).distinct(),
            ["group", "id"],
            "left",
        )
        .withColumn(
            "tile",
            explode_tiles(block, when(is_loose, blocks + 1).otherwise(loose_blocks)),
        )
    )
    return first_pass.rows.union(_build_spanning_forests(tiled, linker)).select(
        "id", "root"
    )


def assign_block(id_column: str, num_blocks: Column) -> Column:
    """Hash a member into one of its group's ``num_blocks`` blocks."""
    return pmod(
        xxhash64(lit("block"), id_column), when(num_blocks < 1, 1).otherwise(num_blocks)
    )


def explode_tiles(block: Column, num_blocks: Column) -> Column:
    """Emit a tile id for ``block`` paired with each of the first ``num_blocks`` blocks. Ids ignore the pair's order."""
    block_ids = sequence(lit(0).cast("bigint"), num_blocks - 1)
    tiles = transform(
        block_ids,
        lambda other: shiftleft(least(block, other), 32) + greatest(block, other),
    )
    return explode(tiles)


def find_component_roots(size: int, links: LinkPredicate) -> np.ndarray:
    """Return the smallest index in each member's component. Members already known to be connected are not compared."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            neighbours = links(frontier.pop(), unvisited)
            if len(neighbours):
                roots[neighbours] = root
                frontier.extend(neighbours)
                unvisited = unvisited[roots[unvisited] != root]
    return roots


def find_connected_components(edges: DataFrame, steps: StepStore) -> MaterializedResult:
    """Map each id in the (id, root) ``edges`` to its root, the smallest id in its component. Roots get no row.

    Each iteration redirects an id's edge to its smallest neighbour to that neighbour's smallest neighbour, and
    reattaches the id's other edges to its smallest neighbour (Liu and Tarjan, "Simple concurrent labeling algorithms
    for connected components", 2019). A star converges in one iteration, and a chain in a logarithmic number.
    """
    current = steps.store(
        _orient_edges(edges, "id", "root").distinct(), moved=count("*")
    )
    while current.measures["moved"]:
        rows = current.rows
        min_neighbours = rows.groupBy("id").agg(F.min("root").alias("least"))
        joined = lookup_join(rows, min_neighbours, "id", is_small=current.is_small)
        joined = lookup_join(
            joined,
            min_neighbours.toDF("root", "above"),
            "root",
            "left",
            rows,
            current.is_small,
        )
        is_min_edge = col("root") == col("least")
        endpoints = when(is_min_edge, col("id")).otherwise(col("least")), coalesce(
            "above", "root"
        )
        updated = _orient_edges(
            joined, *endpoints, (~is_min_edge | col("above").isNotNull()).alias("moved")
        )
        current = steps.store(
            updated.groupBy("id", "root").agg(F.max("moved").alias("moved")),
            moved=count_if("moved"),
        )
    return MaterializedResult(
        current.rows.select("id", "root"), current.count, current.size, {}
    )


def _orient_edges(
    edges: DataFrame, src: Column | str, dst: Column | str, *extra_columns: Column
) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("id"), least(src, dst).alias("root"), *extra_columns
    )
    return oriented.filter(col("id") > col("root"))


def _count_blocks(payload_bytes: Column) -> Column:
    weight = greatest(payload_bytes, lit(BLOCK_BYTES // BLOCK_ROWS))
    return ceil(F.sum(weight) / BLOCK_BYTES).alias("blocks")


def _build_spanning_forests(
    tiled: DataFrame, linker: Callable[[Sequence], LinkPredicate]
) -> DataFrame:
    """Build each tile's spanning forest. ``loose_bytes`` is the payload size of a member not connected to the leader."""
    rows = tiled.select("group", "tile", "id", "payload", "leader")
    schema = "group long, id long, root long, loose_bytes int"
    return map_groups(
        rows, ["group", "tile"], partial(_build_tile_forest, linker), schema
    )


def _build_tile_forest(
    linker: Callable, key: tuple, ids: Sequence, payloads: Sequence, leaders: Sequence
) -> Iterator[tuple]:
    ids, payloads = zip(*sorted(zip(ids, payloads)))
    roots = find_component_roots(len(ids), linker(payloads)).tolist()
    leader_root = roots[ids.index(leaders[0])] if leaders[0] in ids else None
    for member_id, payload, root in zip(ids, payloads, roots):
        is_loose = leader_root is not None and root != leader_root
        if is_loose or ids[root] != member_id:
            yield key[0], member_id, ids[root], len(payload) if is_loose else None
