"""Lookup joins that use a broadcast join when the lookup's measured size allows it, and a salted join otherwise."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from clickmart.session import is_broadcast_enabled, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20
# Per-row and per-field overhead in a broadcast hash table, excluding string and binary data.
_ROW_BYTES = 48
_FIELD_BYTES = 16

# Keys with fewer rows than this are never worth salting.
HOT_ROWS = 50_000
_SAMPLED_PER_HOT_KEY = 100

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. The false positive rate
# stays within 10% up to about 25 million keys and rises beyond that.
FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``rows`` fits the broadcast limit. Assumes a flat schema."""
    if not is_broadcast_enabled(rows.sparkSession):
        return False
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes = row_bytes + zeroifnull(octet_length(name))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the join column ``key`` that have too many rows for one task."""

    key: str
    values: tuple[object, ...]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect keys that would fill at least half a shuffle partition, so at most two per partition.

        Counts are estimated from a sample. They affect only partitioning, never the join result.
        """
        row_count = rows.count()
        if row_count < HOT_ROWS:
            return cls(key, ())
        threshold = max(
            HOT_ROWS, row_count / (2 * get_shuffle_partitions(rows.sparkSession))
        )
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
        counts = rows.select(key).sample(fraction, seed=1).groupBy(key).count()
        return cls(
            key,
            tuple(
                row[key]
                for row in counts.filter(col("count") >= threshold * fraction).collect()
            ),
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a shuffle join that salts hot keys across all tasks and replicates their lookup rows per salt.

        The salt comes from the input partition ID rather than a random number, so task retries are deterministic.
        """
        if not self.values:
            return rows.join(lookup, self.key, how)
        num_salts = get_shuffle_partitions(rows.sparkSession)
        salted_df = rows.withColumn(
            "_salt", when(self._is_hot(), spark_partition_id() % num_salts).otherwise(0)
        )
        salts = sequence(lit(0), when(self._is_hot(), num_salts - 1).otherwise(0))
        return salted_df.join(
            lookup.withColumn("_salt", explode(salts)), [self.key, "_salt"], how
        ).drop("_salt")

    def _is_hot(self) -> Column:
        is_hot_value = col(self.key).isin(
            [value for value in self.values if value is not None]
        )
        return is_hot_value | col(self.key).isNull()


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    profile: DataFrame | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a materialized ``lookup`` that has few rows per key.

    Pass ``profile`` to detect hot keys from it when ``rows`` is streaming or expensive to compute. Pass
    ``is_small`` to reuse an earlier ``fits_broadcast`` result.
    """
    if fits_broadcast(lookup) if is_small is None else is_small:
        return rows.join(broadcast(lookup), key, how)
    return HotKeys.of(rows if profile is None else profile, key).join(rows, lookup, how)


def sparse_join(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    profile: DataFrame | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` for each join key in ``lookups``, optimized for a low match rate.

    If the lookups are too large to broadcast, a Bloom filter limits the shuffle to candidate rows. Streams are
    shuffled in full: a split stream would count as two sources and be incompatible with its checkpoint.
    """
    if is_small is None:
        is_small = all(map(fits_broadcast, lookups.values()))
    joined_df, unmatched_df = (
        (rows, None)
        if is_small or rows.isStreaming
        else split_by_bloom_filter(rows, lookups)
    )
    for key, lookup in lookups.items():
        joined_df = lookup_join(
            joined_df, lookup, key, how, rows if profile is None else profile, is_small
        )
    if unmatched_df is None or how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, lookups: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``lookups`` and definite non-matches.

    The Bloom filter is broadcast, so every row is treated as a possible match when broadcasts are disabled.
    """
    if not is_broadcast_enabled(rows.sparkSession):
        return rows, rows.limit(0)
    probed_df, might_match = rows, lit(False)
    for key, lookup in lookups.items():
        word_index, bitmask = _bloom_filter_bits(key)
        bloom_filter = lookup.groupBy(word_index.alias(f"_word_{key}")).agg(
            bit_or(bitmask).alias(f"_bits_{key}")
        )
        probed_df = probed_df.join(
            broadcast(bloom_filter), word_index == col(f"_word_{key}"), "left"
        )
        might_match = might_match | col(f"_bits_{key}").bitwiseAND(bitmask).eqNullSafe(
            bitmask
        )
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)


def split_by_composite_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``split_by_bloom_filter`` to all columns of ``keys`` as one null-safe key. Equal keys stay together."""
    key_hash = xxhash64(*keys.columns).alias("_fingerprint")
    candidate_df, unmatched_df = split_by_bloom_filter(
        rows.select("*", key_hash), {"_fingerprint": keys.select(key_hash)}
    )
    return candidate_df.drop("_fingerprint"), unmatched_df.drop("_fingerprint")


def _bloom_filter_bits(key: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for ``key``."""
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmasks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS, reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bitmasks
    )
