"""Near-duplicate document detection using an inverted index over MinHash signature coordinates.

Each document is indexed under every (coordinate, value) pair of its signature (Broder, "On the resemblance and
containment of documents", 1997). Two documents are candidates if they collide in enough posting lists. Collisions are
counted following Li, Lu and Lu ("Efficient merging and filtering algorithms for approximate string searches", 2008):

* Prefix filtering: to collide in T of K lists, two documents must share a list among the K - T + 1 shortest of each.
  The longer lists, which come from common phrases, are never scanned, only probed for candidates from the short ones.
* Early termination: a candidate is pruned once it has too many mismatches, and skipped if it is already connected.

Documents in each candidate component are then verified on their full shingle sets, which alone determine the links.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickmart.llm.arrays import offsets, ranges, mix64, split_words
from clickmart.llm.linking import LinkPredicate, link_groups, find_connected_components
from clickmart.llm.steps import (
    StepStore,
    enrich_from_lookup,
    job_steps,
    skew_join,
    temp_column_name,
)
from clickmart.llm.tasks import map_texts
from clickmart.operators.joins import HotKeys

_SHINGLE_BATCH_SIZE = 2048
_SKETCH_SCHEMA = "n_shingles long, digest binary, postings array<long>, tags binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``shingle_words`` is the shingle size in words and ``coordinates`` is the signature length. ``miss_chance`` bounds
    the false negative probability for a pair exactly at the threshold; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 96
    miss_chance: float = 1e-4
    seed: int = 1

    @property
    def needed_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative probability within ``miss_chance``."""
        n, p = self.coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))


def find_near_duplicate_groups(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    ``component_id`` is the smallest id in the document's component, and ``kept`` is true if that is its own id.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle forms one shingle.
    A null or blank text has no shingles and is never linked. Rows that share an id are one document, which can be linked
    through any of its texts. A row with a null id is never linked and always kept. Other columns are ignored.
    """
    doc_id = col("id")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("id"), make_valid_utf8("text").alias("text")
    )
    with job_steps(docs.sparkSession, "minhash") as steps:
        raw_sketches = map_texts(
            texts, partial(_compute_sketches, resemblance), _SKETCH_SCHEMA
        )
        sketches = steps.store(
            raw_sketches.withColumn("row", monotonically_increasing_id())
        ).rows
        deduped, exact_edges = _split_exact_duplicates(
            sketches.filter(doc_id.isNotNull() & (col("n_shingles") > 0)), steps
        )

        index = _build_prefix_index(deduped, resemblance.needed_collisions, steps)
        matched = find_connected_components(
            link_groups(index, partial(_make_collision_predicate, resemblance), steps),
            steps,
        )
        candidates = matched.rows.select(
            explode(array("id", "root")).alias("id"), col("root").alias("group")
        )
        clusters = texts.join(
            steps.store(candidates.distinct()).lookup(), "id"
        ).withColumnRenamed("text", "payload")
        clusters = steps.store(clusters.dropna().distinct()).rows
        verified_edges = link_groups(
            clusters, partial(_make_jaccard_predicate, resemblance), steps
        )

        roots = find_connected_components(verified_edges.union(exact_edges), steps)
        groups = sketches.join(roots.lookup(), "id", "left").select(
            doc_id.alias("doc_id"),
            "n_shingles",
            coalesce("root", doc_id).alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return steps.keep(groups).rows


def remove_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, unchanged and deduplicated on id and text."""
    kept_counts = (
        find_near_duplicate_groups(docs, resemblance)
        .groupBy(col("doc_id").alias("key"), "kept")
        .count()
    )
    with job_steps(docs.sparkSession, "minhash") as steps:
        duplicates = steps.keep(
            kept_counts.filter(~col("kept") | (col("count") > 1)),
            repeated=count_if("kept"),
        )
    is_repeated = temp_column_name()
    flagged = enrich_from_lookup(
        docs, col("doc_id"), duplicates, lambda entry: {is_repeated: entry["kept"]}
    )
    deduped = flagged.filter(col(is_repeated).isNull())
    if duplicates.measures["repeated"]:
        deduped = deduped.union(
            flagged.filter(is_repeated).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(is_repeated)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as a sorted array of 64-bit hashes."""
    words, codes, bounds = split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )[codes]
    ngram_hashes = [word_hashes]
    for shift in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
    for start, stop in pairwise(bounds.tolist()):
        width = min(shingle_words, max(1, stop - start))
        sorted_hashes = np.sort(
            mix64(ngram_hashes[width - 1][start : stop - width + 1])
        )
        yield np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the shingle with the lowest hash under each of the odd 32-bit ``multipliers``."""
    if len(shingles) > max(_SHINGLE_BATCH_SIZE, 4 * len(multipliers)):
        halves = np.array_split(shingles, 2)
        shingles = np.unique(
            np.concatenate([compute_signature(half, multipliers) for half in halves])
        )
    return shingles[
        np.multiply.outer(multipliers, shingles.astype(np.uint32)).argmin(axis=1)
    ]


def _compute_sketches(
    resemblance: MinHashConfig, texts: pa.Array
) -> tuple[np.ndarray, list]:
    """Compute each shingle set's size, digest and posting list keys (64-bit ``postings`` and 16-bit ``tags``)."""
    num_hashes = resemblance.coordinates
    salts = np.random.default_rng(resemblance.seed).integers(
        1 << 64, size=num_hashes, dtype=np.uint64
    )
    multipliers = salts.astype(np.uint32) | 1
    counts = []
    digests = []
    signatures = np.zeros((len(texts), num_hashes), np.uint64)
    for i, shingles in enumerate(iter_shingle_sets(texts, resemblance.shingle_words)):
        counts.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        if len(shingles):
            signatures[i] = compute_signature(shingles, multipliers)
    posting_keys = mix64(signatures + salts).view(np.int64)
    postings = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * num_hashes, posting_keys.ravel()
    )
    return np.arange(len(texts)), [
        counts,
        digests,
        postings,
        [row.tobytes() for row in posting_keys.astype(np.uint16)],
    ]


def _split_exact_duplicates(
    sketches: DataFrame, steps: StepStore
) -> tuple[DataFrame, DataFrame]:
    """Return one canonical sketch per distinct shingle set, and (id, root) edges from its duplicates to its id."""
    canonical_aggs = F.min("id").alias("root"), min_by("row", "id").alias("first_row")
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(count("*").alias("count"), *canonical_aggs)
        .filter(col("count") > 1)
    )
    matched = skew_join(
        sketches.select("digest", "id", "row"),
        steps.store_counts(duplicate_digests),
        "digest",
    )
    duplicates = steps.store(
        matched.filter(col("row") != col("first_row")).select("row", "id", "root")
    )
    return sketches.join(
        duplicates.lookup("row"), "row", "left_anti"
    ), duplicates.rows.select("id", "root")


def _build_prefix_index(
    sketches: DataFrame, min_collisions: int, steps: StepStore
) -> DataFrame:
    """Return (group, id, payload) for posting lists shared by two or more prefixes. The payload is the member's tags."""
    postings = sketches.select("id", explode("postings").alias("list"))
    # List lengths come from a window count. Hot keys would overload a task, so they skip that shuffle and rank as longest.
    is_hot = col("list").isin(list(HotKeys.of(postings, "list").values))
    counted_postings = postings.filter(~is_hot).withColumn(
        "count", count("*").over(Window.partitionBy("list"))
    )
    hot_postings = postings.filter(is_hot).withColumn("count", lit(sys.maxsize))
    # Singleton lists are a document's shortest and yield no candidates. Of the rest, drop the min_collisions - 1 longest.
    shared = col("shared")
    prefixes = steps.store(
        counted_postings.filter(col("count") > 1)
        .union(hot_postings)
        .repartition("id")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "list")))["list"].alias("shared"))
        .select(
            "id",
            explode(
                F.slice(shared, 1, greatest(size(shared) - min_collisions + 1, lit(0)))
            ).alias("list"),
        )
    ).rows
    # Near duplicates share many lists. Keying each list by a hash of its members collapses identical lists into one group.
    list_stats = prefixes.groupBy("list").agg(
        count("*").alias("count"), bit_xor(xxhash64("id")).alias("group")
    )
    candidate_lists = steps.store_counts(list_stats.filter(col("count") > 1))
    members = (
        skew_join(prefixes, candidate_lists, "list").select("group", "id").distinct()
    )
    return steps.store(
        members.join(sketches.select("id", col("tags").alias("payload")), "id")
    ).rows


def _make_collision_predicate(
    resemblance: MinHashConfig, payloads: Sequence[bytes]
) -> LinkPredicate:
    """Build a predicate that links documents with enough matching tags. Accidental collisions can only add candidates."""
    tags = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), -1)
    max_misses = resemblance.coordinates - resemblance.needed_collisions
    head, tail = np.hsplit(tags, [max_misses + max_misses // 2 + 1])

    def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        misses = (head[candidates] != head[query]).sum(axis=1)
        candidates = candidates[misses <= max_misses]
        misses = misses[misses <= max_misses]
        return (
            candidates[
                misses + (tail[candidates] != tail[query]).sum(axis=1) <= max_misses
            ]
            if len(candidates)
            else candidates
        )

    return find_matches


def _make_jaccard_predicate(
    resemblance: MinHashConfig, texts: Sequence[str]
) -> LinkPredicate:
    """Build an exact Jaccard similarity predicate. Integer arithmetic ensures a pair exactly at the threshold matches."""
    shingle_sets = list(
        iter_shingle_sets(pa.array(texts, pa.large_string()), resemblance.shingle_words)
    )
    sizes = np.array(list(map(len, shingle_sets)))
    threshold = Fraction(resemblance.threshold).limit_denominator()
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    bounds = offsets(sizes)

    def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(unique_shingles), bool)
        in_query[codes[bounds[query] : bounds[query + 1]]] = True
        overlap = np.diff(
            offsets(in_query[codes[ranges(bounds[candidates], sizes[candidates])]])[
                offsets(sizes[candidates])
            ]
        )
        union = sizes[query] + sizes[candidates] - overlap
        return candidates[
            (overlap > 0)
            & (threshold.denominator * overlap >= threshold.numerator * union)
        ]

    return find_matches
