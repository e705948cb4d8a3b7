"""Uniform random shuffle into exactly sized shards with a single exchange (Gustedt, "Randomized permutations in a
coarse grained parallel environment", 2003).

The number of rows each partition sends to each shard is sampled from the multivariate hypergeometric distribution,
matching a uniform permutation. Each partition permutes its rows and distributes them by those counts, and each shard
permutes the rows it receives. Partitions are row ranges in stored files and all sampling is seeded, so every row gets
the same slot regardless of task retries or input splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, struct

from clickmart.llm.arrays import offsets, ranges, mix64
from clickmart.llm.steps import (
    enrich_from_lookup,
    job_steps,
    temp_column_name,
    with_struct_fields,
)
from clickmart.llm.tasks import distribute_library
from clickmart.session import get_shuffle_partitions
from clickmart.workspace import materialize

PARTITION_ROWS = 1 << 18
# Approximate number of contiguous slot ranges per task. Keeps tasks balanced for any number of shards.
_RUNS_PER_TASK = 8
_FEISTEL_ROUNDS = 12


@dataclass(frozen=True)
class ShufflePlan:
    """Seeded plan for shuffling partitions, delimited by the row offsets in ``bounds``, into ``shards`` shards."""

    bounds: np.ndarray
    shards: int
    seed: int

    @property
    def shard_sizes(self) -> np.ndarray:
        """The row count of each shard. The remainder is spread over the first shards."""
        base_size, remainder = divmod(int(self.bounds[-1]), self.shards)
        return base_size + (np.arange(self.shards) < remainder)

    def matrix_row(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        """Return how many rows each shard receives from ``partition``, and from all preceding partitions.

        The partition range is bisected repeatedly, with a separate seed for each split. Each task can therefore sample
        its row of the count matrix independently, in a logarithmic number of steps, without materializing the matrix.
        """
        low, high = 0, len(self.bounds) - 1
        counts = self.shard_sizes
        prior_counts = np.zeros(self.shards, np.int64)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_hypergeometric(
                rng, counts, self.bounds[middle] - self.bounds[low]
            )
            if partition < middle:
                counts, high = left_counts, middle
            else:
                counts = counts - left_counts
                prior_counts = prior_counts + left_counts
                low = middle
        return counts, prior_counts

    def places(
        self, partition: int, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each of the ``row_indices`` within a partition."""
        counts, prior_counts = self.matrix_row(partition)
        ranks = np.random.default_rng(
            [self.seed, partition, partition + 1]
        ).permutation(counts.sum())[row_indices]
        shard_ids = np.repeat(np.arange(self.shards), counts)[ranks]
        shard_offsets = ranges(prior_counts, counts)[ranks]
        keys = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.shards, dtype=np.uint64
        )
        return shard_ids, permute_below(
            shard_offsets, self.shard_sizes[shard_ids], keys[shard_ids]
        )


def shard_table(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Randomly shuffle the Parquet table at ``path``, assigning each row a ``shard`` and a contiguous 0-based ``slot``.

    Shard sizes differ by at most one row. Each shard is spread across tasks in sorted slot ranges. Assignment ignores
    column values, so nulls and empty or long texts need no special handling, and duplicate rows are placed separately.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    return _shuffle(spark.read.parquet(path), shards, seed)


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard any DataFrame like ``shard_table``, materializing it first so row positions are stable across retries."""
    return _shuffle(materialize(df), shards, seed)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows to the new directory ``path``, partitioned by shard, with each file in slot order."""
    sharded.write.partitionBy("shard").parquet(path)


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement from the ``population`` counts and return the count per category.

    Each item is selected with equal probability, then any surplus is removed or shortfall sampled the same way. All
    items are treated symmetrically, so the distribution is exact. Unlike NumPy's sampler, it supports over a billion items.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def permute_below(
    values: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each value through the pseudorandom permutation of ``range(limit)`` selected by its key.

    Uses a Feistel network with cycle walking, reapplying it until the value is in range (Black and Rogaway, "Ciphers
    with arbitrary finite domains", 2002). This permutes a shard of any size without collecting it in one task.
    """
    values, pending = values.astype(np.uint64), np.arange(len(values))
    half_bits = np.maximum(2, (np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(key + (round_index << 32) + right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _shuffle(scan: DataFrame, shards: int, seed: int) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = scan.sparkSession
    origin = temp_column_name()
    partition = temp_column_name()
    metadata = scan.metadataColumn("_metadata")
    indexed = scan.withColumn(
        origin,
        struct(metadata["file_path"].alias("file"), metadata["row_index"].alias("row")),
    )
    file = col(origin)["file"]
    row = col(origin)["row"]

    # This collects one row per file, which is no larger than the file listing Spark already holds.
    sizes, first_partitions = [], []
    for file_path, count in sorted(indexed.groupBy(file).count().collect()):
        first_partitions.append({"key": file_path, "first": len(sizes)})
        sizes += [
            min(PARTITION_ROWS, count - start)
            for start in range(0, count, PARTITION_ROWS)
        ]
    plan = ShufflePlan(offsets(np.array(sizes, np.int64)), shards, seed)
    partition_rows = PARTITION_ROWS
    with job_steps(spark, "sharding") as steps:
        file_table = pa.Table.from_pylist(
            first_partitions, pa.schema({"key": pa.string(), "first": pa.int64()})
        )
        files = steps.keep(spark.createDataFrame(file_table))

    @arrow_udf("shard int, slot long")
    def assign_slots(partition_ids: pa.Array, row_indices: pa.Array) -> pa.Array:
        partition_ids = partition_ids.to_numpy()
        row_indices = row_indices.to_numpy()
        shard = np.empty(len(row_indices), np.int32)
        slot = np.empty(len(row_indices), np.int64)
        for partition_id in np.unique(partition_ids).tolist():
            in_partition = partition_ids == partition_id
            shard[in_partition], slot[in_partition] = plan.places(
                partition_id, row_indices[in_partition]
            )
        return pa.StructArray.from_arrays([shard, slot], ["shard", "slot"])

    distribute_library(spark)
    enriched = enrich_from_lookup(
        indexed,
        file,
        files,
        lambda entry: {partition: entry["first"] + floor(row / partition_rows)},
    )
    sharded = with_struct_fields(
        enriched, assign_slots(partition, row % partition_rows)
    ).drop(origin, partition)
    run_length = max(
        1, math.ceil(sum(sizes) / (_RUNS_PER_TASK * get_shuffle_partitions(spark)))
    )
    return sharded.repartition(
        "shard", floor(col("slot") / run_length)
    ).sortWithinPartitions("shard", "slot")
