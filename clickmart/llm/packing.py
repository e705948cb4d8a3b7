"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Each partition of pieces is packed with best-fit decreasing and emits its nearly full bins. Underfilled bins from
several partitions become the items of the next level, forming a merge tree. Only lengths are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from clickmart.llm.arrays import ranges
from clickmart.llm.encoding import encoder_for, read_vocabulary
from clickmart.llm.steps import (
    StepStore,
    MaterializedResult,
    enrich_from_lookup,
    job_steps,
    temp_column_name,
)
from clickmart.llm.tasks import map_groups, map_texts

SEQUENCE_TOKENS = 2048
# Nominal number of partitions merged into each partition of the next level. Determines the maximum tree depth.
FAN_IN = 8


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), with ``ids`` encoded as little-endian uint32. Only a document's last
    piece can be shorter. A null or empty text yields one piece containing only ``end_id``. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    split_fn = partial(
        _split_into_pieces, read_vocabulary(tokenizer_path), capacity, end_id
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_texts(texts, split_fn, "piece int, start long, length long, ids binary")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_ratio: float = 0.995,
    task_items: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and the ``offset`` of its ``length`` tokens, with no gaps between pieces.

    A bin is emitted once it reaches ``fill_ratio`` of ``capacity``, and each task packs about ``task_items`` items.
    Ties and duplicate rows are separate items, placed in arbitrary order. Raises ValueError if a length is null or
    outside 1 to ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved. Empty input produces empty output.
    """
    item_id_column = temp_column_name()
    length = col("length")
    with job_steps(pieces.sparkSession, "packing") as steps:
        indexed = steps.keep(
            pieces.withColumn(item_id_column, monotonically_increasing_id()),
            valid=count_if(length.between(1, capacity)),
            short=count_if(length < capacity),
        )
        if indexed.measures["valid"] < indexed.count:
            raise ValueError(f"Every piece must have a length of 1 to {capacity}.")
        items = indexed.rows.filter(length < capacity).select(
            col(item_id_column).alias("key"), length.alias("size")
        )
        levels = _pack_levels(
            items,
            indexed.measures["short"],
            capacity,
            fill_ratio * capacity,
            task_items,
            steps,
        )
        placements = steps.keep(_resolve_placements(levels))

    def build_placement_columns(entry: Column) -> dict[str, Column]:
        return {
            "sequence_id": coalesce(entry["bin"], col(item_id_column)),
            "offset": zeroifnull(entry["offset"]),
        }

    return enrich_from_lookup(
        indexed.rows, col(item_id_column), placements, build_placement_columns
    ).drop(item_id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = col("parts")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    )
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indices into ``sizes``, placing each item, largest first, in the fullest bin that fits it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        best_fit = bisect_left(open_bins, (sizes[item], 0))
        free_space, bin_index = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def _split_into_pieces(
    vocabulary: str, capacity: int, end_id: int, texts: pa.Array
) -> tuple[np.ndarray, list]:
    ids, bounds = encoder_for(vocabulary).ids(texts)
    ids, bounds = np.insert(ids, bounds[1:], end_id).astype(
        "<u4", copy=False
    ), bounds + np.arange(len(bounds))
    token_counts = np.diff(bounds)
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_indices * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    piece_bytes = [
        ids[offset : offset + length].tobytes()
        for offset, length in zip(bounds[doc_indices] + starts, lengths)
    ]
    return doc_indices, [piece_indices, starts, lengths, piece_bytes]


def _pack_levels(
    items: DataFrame,
    num_items: int,
    capacity: int,
    fill_threshold: float,
    task_items: int,
    steps: StepStore,
) -> list[MaterializedResult]:
    """Pack items level by level, returning (key, bin, offset, fill) rows per level. A bin's id is its first item's key."""
    levels = []
    num_partitions = max(1, math.ceil(num_items / task_items))
    is_open = (col("key") == col("bin")) & (col("fill") < fill_threshold)
    for level in range(1 + math.ceil(math.log(num_partitions, FAN_IN))):
        partitioned = items.withColumn(
            "partition", pmod(xxhash64(lit(level), "key"), lit(num_partitions))
        )
        packed = steps.store(
            map_groups(
                partitioned,
                ["partition"],
                partial(_pack_bins, capacity),
                "key long, bin long, offset long, fill long",
            ),
            open=count_if(is_open),
            emptiest=F.min("fill"),
        )
        levels.append(packed)
        if (
            num_partitions == 1
            or packed.measures["open"] < 2
            or 2 * packed.measures["emptiest"] > capacity
        ):
            break
        can_merge = is_open & (col("fill") <= capacity - packed.measures["emptiest"])
        items = packed.rows.filter(can_merge).select("key", col("fill").alias("size"))
        num_partitions = math.ceil(packed.measures["open"] / task_items)
    return levels


def _pack_bins(
    capacity: int, _: tuple, keys: Sequence[int], sizes: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    for bin_items in best_fit_decreasing(sizes, capacity):
        offset = 0
        fill = sum(sizes[item] for item in bin_items)
        for item in bin_items:
            yield keys[item], keys[bin_items[0]], offset, fill
            offset += sizes[item]


def _resolve_placements(levels: Sequence[MaterializedResult]) -> DataFrame:
    """Resolve each first-level item's final bin and offset by following bin merges through the later levels."""
    placements = levels[0].rows.drop("fill")
    for level in levels[1:]:
        parent_bins = level.lookup(
            col("key").alias("bin"),
            col("bin").alias("outer"),
            col("offset").alias("shift"),
        )
        placements = placements.join(parent_bins, "bin", "left").select(
            "key",
            coalesce("outer", "bin").alias("bin"),
            (col("offset") + zeroifnull("shift")).alias("offset"),
        )
    return placements
