"""Exact substring deduplication with suffix arrays (Lee et al., "Deduplicating training data makes language
models better", 2022).

A suffix array over the whole corpus would not fit on one machine, so the text is partitioned such that identical
substrings land in the same shard. The *anchor* (minimizer) of a substring is its byte n-gram with the lowest hash, so
identical substrings have the same anchor. Consecutive substrings with the same anchor form a *segment*, and segments
are sharded by anchor. If an anchor occurs only once in the corpus, its substrings are unique and its segment need not
be shuffled. Duplicates are then found with one suffix array per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from clickmart.llm.arrays import offsets, ranges
from clickmart.llm.steps import (
    StepStore,
    enrich_from_lookup,
    document_key,
    job_steps,
    skew_join,
)
from clickmart.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from clickmart.llm.tasks import map_groups, map_texts

ANCHOR_BYTES = 64
# Average text size per shard. An anchor with more than twice this much is repartitioned using longer anchors.
SHARD_BYTES = 1 << 20

_ANCHOR_NARROWING = 20
_STARTS_PER_CHUNK = 1 << 16
# The 64-bit golden-ratio constant, used as the base of the rolling hash.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_substrings(docs_df: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove from each ``text`` every UTF-8 byte covered by a ``min_bytes``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document; substrings never cross
    documents. Adds ``spans``, the maximal removed (start, stop) byte ranges, and ``kept_bytes``, the remaining content,
    which is binary because a span may split a character. Null text is treated as empty. Every row counts regardless of
    its id, so duplicate rows match each other. Existing columns with these two names are replaced, and all others are
    preserved. Empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeated string must have at least two bytes.")
    texts_df = docs_df.select(
        document_key().alias("key"),
        _text_as_bytes().alias("text"),
        lit(1).cast("bigint").alias("copies"),
    )
    with job_steps(docs_df.sparkSession, "substrings") as steps:
        start_ranges_df = _find_repeated_start_ranges(
            texts_df, min_bytes, min(ANCHOR_BYTES, min_bytes // 2), steps
        )
        spans = steps.keep(
            _merge_spans(
                start_ranges_df.withColumn("stop", col("stop") + min_bytes - 1)
            )
        )
    return enrich_from_lookup(
        docs_df, document_key(), spans, lambda entry: _remove_spans(entry["spans"])
    )


def find_anchored_runs(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Find runs of consecutive ``length``-byte substrings that share an anchor.

    Returns four rows: start offsets, substring counts, anchor hashes and anchor occurrence counts. In periodic text
    the same anchor keeps recurring, so such runs are capped at about ``length`` substrings.
    """
    powers, inverse_powers = _compute_hash_powers(_STARTS_PER_CHUNK + length)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = (
        prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
    ) * inverse_powers[: len(data) - anchor_bytes + 1]

    minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    window_size = length - anchor_bytes + 1
    while step := min(covered, window_size - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    change_points = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    anchors = hashes[minimizers[change_points] & _LOW_32_BITS_MASK].view(np.int64)

    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    block_ids = (
        change_points - np.maximum.accumulate(change_points * is_run_start)
    ) // length
    is_run_start[1:] |= block_ids[1:] != block_ids[:-1]
    run_indices = np.append(np.flatnonzero(is_run_start), len(change_points))
    bounds = np.append(change_points, len(minimizers))[run_indices]
    return np.array(
        [
            bounds[:-1],
            bounds[1:] - bounds[:-1],
            anchors[is_run_start],
            run_indices[1:] - run_indices[:-1],
        ]
    )


def find_repeats_in_shard(
    segments: Sequence[bytes], copies: Sequence[int], length: int
) -> Iterator[tuple[int, int, int]]:
    """Return (segment index, start, stop) ranges where repeated ``length``-byte substrings begin, counting ``copies``."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array(list(map(len, segments)))
    bounds = offsets(sizes)
    suffix_array = build_suffix_array(data)
    # Substrings that would cross a segment boundary get zero weight.
    weights = np.zeros(len(data), np.uint8)
    weights[ranges(bounds[:-1], sizes - length + 1)] = np.repeat(
        np.minimum(copies, 2), sizes - length + 1
    )
    substring_ids = np.cumsum(
        (compute_permuted_lcp(data, suffix_array) < length)[suffix_array]
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(substring_ids, weights[suffix_array]) >= 2
    )[substring_ids]
    starts, stops = (
        np.flatnonzero(
            np.diff(is_repeated & (weights > 0), prepend=False, append=False)
        )
        .reshape(-1, 2)
        .T
    )
    segment_ids = np.searchsorted(bounds, starts, side="right") - 1
    return zip(
        segment_ids.tolist(),
        (starts - bounds[segment_ids]).tolist(),
        (stops - bounds[segment_ids]).tolist(),
    )


def _find_repeated_start_ranges(
    texts_df: DataFrame, length: int, anchor_bytes: int, steps: StepStore
) -> DataFrame:
    """Return (key, start, stop) ranges covering all start offsets of repeated substrings in (key, text, copies) rows."""
    segments_df = steps.store(
        _find_shared_segments(texts_df, length, anchor_bytes, steps)
    ).rows
    distinct_segments = steps.store(
        segments_df.groupBy("anchor", "digest", "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    anchor_sizes_df = distinct_segments.rows.groupBy("anchor").agg(
        F.count("*").alias("count"), F.sum(F.length("text")).alias("load")
    )
    hot_anchors = steps.store_counts(
        anchor_sizes_df.filter(
            (col("load") > 2 * SHARD_BYTES) & lit(anchor_bytes < length)
        )
    )
    flagged_df = skew_join(distinct_segments.rows, hot_anchors, "anchor", "left")

    shard = pmod(
        xxhash64("anchor"), lit(max(1, math.ceil(distinct_segments.size / SHARD_BYTES)))
    ).alias("shard")
    sharded_df = flagged_df.filter(col("load").isNull()).select(
        shard, "anchor", "digest", "text", "copies"
    )
    output_ddl = "digest binary, count long, start int, stop int"
    repeats_df = map_groups(
        sharded_df, ["shard"], partial(_search_shard, length), output_ddl
    )
    if hot_anchors.count:
        # A hot anchor means one passage appears in many contexts. Recurse with longer anchors, which include more
        # context and eventually cover the whole substring.
        key = struct("digest", "copies").alias("key")
        hot_segments_df = flagged_df.filter(col("load").isNotNull()).select(
            key, "text", "copies"
        )
        next_anchor_bytes = length - (length - anchor_bytes) // _ANCHOR_NARROWING
        repeats_df = repeats_df.union(
            _find_repeated_start_ranges(
                hot_segments_df, length, next_anchor_bytes, steps
            ).select("key.*", "start", "stop")
        )

    segment_repeats_df = repeats_df.groupBy("digest", "count").agg(
        collect_list(struct("start", "stop")).alias("found")
    )
    occurrences_df = skew_join(
        segments_df.select("key", "offset", "digest"),
        steps.store_counts(segment_repeats_df),
        "digest",
    )
    absolute_bounds = {bound: col(bound) + col("offset") for bound in ("start", "stop")}
    return (
        occurrences_df.select("key", "offset", inline("found"))
        .withColumns(absolute_bounds)
        .drop("offset")
    )


def _find_shared_segments(
    texts_df: DataFrame, length: int, anchor_bytes: int, steps: StepStore
) -> DataFrame:
    """Return (key, copies, offset, anchor, text, digest) for segments whose anchor occurs more than once."""
    eligible_df = texts_df.filter(F.length("text") >= length)
    output_ddl = "offset int, strings int, anchor long, sightings int"
    runs_df = steps.store(
        map_texts(
            eligible_df, partial(_find_runs_in_texts, length, anchor_bytes), output_ddl
        )
    ).rows
    anchor_counts_df = runs_df.groupBy("anchor").agg(
        F.sum(col("sightings") * col("copies")).alias("count")
    )
    shared_runs_df = skew_join(
        runs_df, steps.store_counts(anchor_counts_df.filter(col("count") > 1)), "anchor"
    )
    sorted_runs = sort_array(collect_set(struct("offset", "strings", "anchor")))
    runs_by_key = steps.store(
        shared_runs_df.groupBy("key").agg(sorted_runs.alias("runs"))
    )
    return (
        eligible_df.join(runs_by_key.lookup(), "key")
        .select("key", "copies", "text", inline("runs"))
        .withColumn(
            "text", substring("text", col("offset") + 1, col("strings") + length - 1)
        )
        .select(
            "key",
            "copies",
            "offset",
            "anchor",
            "text",
            unhex(sha2("text", 256)).alias("digest"),
        )
    )


def _find_runs_in_texts(
    length: int, anchor_bytes: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    source_indices, runs_per_chunk = [], []
    for index, text in enumerate(texts.to_pylist()):
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - length + 1, _STARTS_PER_CHUNK):
            runs = find_anchored_runs(
                data[offset : offset + _STARTS_PER_CHUNK + length - 1],
                length,
                anchor_bytes,
            )
            runs[0] += offset
            source_indices.append(index)
            runs_per_chunk.append(runs)
    return np.repeat(
        source_indices, [runs.shape[1] for runs in runs_per_chunk]
    ), np.hstack(runs_per_chunk)


def _search_shard(length: int, _: tuple, *columns: Sequence) -> Iterator[tuple]:
    """Yield (digest, copies, start, stop) for each repeat. Anchors whose segments are all duplicated need no search."""
    anchors, digests, segments, copies = columns
    anchors_to_search = {anchor for anchor, count in zip(anchors, copies) if count == 1}
    search_indices = []
    for index, anchor in enumerate(anchors):
        if anchor in anchors_to_search:
            search_indices.append(index)
        else:
            yield digests[index], copies[index], 0, len(segments[index]) - length + 1
    if search_indices:
        repeats = find_repeats_in_shard(
            [segments[i] for i in search_indices],
            [copies[i] for i in search_indices],
            length,
        )
        yield from (
            (digests[search_indices[i]], copies[search_indices[i]], start, stop)
            for i, start, stop in repeats
        )


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base (from exponent 1) and of its inverse (from exponent 0), modulo 2 ** 64."""
    powers, inverse_powers = (
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers, inverse_powers * np.uint64(_HASH_BASE)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (start, stop) ranges per key and return (key, spans) rows."""
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("span_no", count_if("after_gap").over(window))
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(spans: Column) -> dict[str, Column]:
    starts = concat(array(lit(0)), spans["stop"])

    def extract_retained_slices(data: Column) -> Column:
        stops = concat(spans["start"], array(F.length(data)))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )

    # The single-element array binds the bytes to a lambda variable, so they are not copied for every span.
    retained_bytes = array_join(
        transform(array(_text_as_bytes()), extract_retained_slices)[0], ""
    ).cast("binary")
    return {
        "spans": coalesce(spans, array()),
        "kept_bytes": when(spans.isNull(), _text_as_bytes()).otherwise(retained_bytes),
    }


def _text_as_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))
