"""Detect near-duplicate embeddings using learned binary codes.

Iterative quantisation (ITQ) learns rotations under which a vector's signs form a balanced code (Gong and Lazebnik,
"Iterative quantization", 2011). The code is split into one key per hash table, so two codes whose Hamming distance is
less than the number of tables always share a key (Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012). Vectors that share a key are then verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickmart.llm import linking
from clickmart.llm.steps import (
    StepStore,
    MaterializedResult,
    job_steps,
    skew_join,
    with_struct_fields,
)
from clickmart.llm.tasks import map_groups, distribute_library

_ROTATION_DIMS = 64
_ITQ_ITERATIONS = 30
_CALIBRATION_PAIRS = 8192
# Centring widens the angles between vectors near the mean. Capping the centroid norm limits this to a factor of two.
_MAX_CENTROID_NORM = 0.5


@dataclass(frozen=True)
class SearchConfig:
    """Vectors are linked when their cosine similarity is at least ``threshold``.

    Codes are trained on at most ``sample_rows`` vectors. Hash tables are added until they reach the target ``recall``
    on calibration pairs exactly at the threshold. If ``max_tables`` is not enough, keys are shortened until it is.
    """

    threshold: float = 0.98
    recall: float = 0.999
    sample_rows: int = 8192
    max_tables: int = 96
    seed: int = 1


@dataclass(frozen=True)
class Quantiser:
    """Maps a unit vector to one key per hash table. ``planes`` has shape (dimensions, tables, bits per key)."""

    centre: np.ndarray
    planes: np.ndarray

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = np.tensordot(unit_vectors - self.centre, self.planes, axes=1) > 0
        return signs @ (1 << np.arange(self.planes.shape[2]))


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row of (vec_id, embedding, label).

    Only vectors with the same label and dimension are compared, in double precision. ``n_links`` is the number of other
    rows linked to a row, ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that
    is the row's own id. A row has no links if its id or label is null, or if its vector is null, empty, zero or
    contains a null, NaN or infinity. Duplicate rows are linked to each other. Other columns are ignored.

    Identical vectors are deduplicated before the search. Large buckets are compared in tiles, which emit counts rather
    than pairs.
    """
    dtype = (
        "float"
        if vectors.schema["embedding"].dataType.simpleString() == "array<float>"
        else "double"
    )
    typed = vectors.select(
        col("vec_id").cast("bigint"), "label", col("embedding").cast(f"array<{dtype}>")
    )
    digest = struct(
        *(
            xxhash64(lit(field), "label", "embedding").alias(field)
            for field in ("high", "low")
        )
    )
    hashed = typed.withColumn("point", when(_is_comparable(), digest))
    with job_steps(vectors.sparkSession, "embeddings") as steps:
        points = steps.store(
            hashed.filter(col("point").isNotNull())
            .groupBy(
                "point",
                xxhash64("label", size("embedding")).alias("space"),
                "embedding",
            )
            .agg(F.min("vec_id").alias("id"), count("*").alias("copies")),
            dimensions=F.max(size("embedding")),
        )
        matches = steps.store(
            _compare_buckets(
                _encode(points, config, steps), config.threshold, dtype, steps
            )
        ).rows
        roots = linking.find_connected_components(matches.select("id", "root"), steps)
        n_links = zeroifnull("links") + col("copies") - 1
        linked_points = steps.store_counts(
            points.rows.join(
                matches.groupBy("point").agg(F.sum("links").alias("links")),
                "point",
                "left",
            )
            .join(roots.lookup(), "id", "left")
            .withColumns(
                {
                    "count": col("copies"),
                    "links": n_links,
                    "root": coalesce("root", "id"),
                }
            )
            .select("point", "count", "links", "root")
            .filter(col("links") > 0)
        )
        # Salt null join keys with vec_id: they never match and would otherwise all land in one partition.
        join_key = coalesce(
            "point",
            struct(col("vec_id").alias("high"), lit(None).cast("bigint").alias("low")),
        )
        component_id = coalesce("root", "vec_id")
        result = skew_join(
            hashed.select("vec_id", join_key.alias("point")),
            linked_points,
            "point",
            "left",
        ).select(
            "vec_id",
            zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return steps.keep(result).rows


def fit_quantiser(sample: np.ndarray, key_bits: int, config: SearchConfig) -> Quantiser:
    """Fit rotations on half of the unit vectors in ``sample`` and calibrate the table count on the other half."""
    rng = np.random.default_rng(config.seed)
    dimensions = sample.shape[1]
    if len(sample) < 2 or dimensions < 2:
        return Quantiser(np.zeros(dimensions), np.zeros((dimensions, 1, 0)))
    train, holdout = sample[::2], sample[1::2]
    mean = train.mean(axis=0)
    centre = mean * _MAX_CENTROID_NORM / max(np.linalg.norm(mean), _MAX_CENTROID_NORM)
    principal_axes = np.linalg.eigh((train - centre).T @ (train - centre)).eigenvectors[
        :, -_ROTATION_DIMS:
    ]
    pairs = _sample_pairs_at_cosine(holdout, config.threshold, rng) - centre

    planes = np.empty((dimensions, 0))
    bit_matches = np.empty((_CALIBRATION_PAIRS, 0), bool)
    while key_bits:
        n_tables = min(config.max_tables, planes.shape[1] // key_bits)
        key_matches = (
            bit_matches[:, : n_tables * key_bits]
            .reshape(_CALIBRATION_PAIRS, n_tables, key_bits)
            .all(axis=2)
        )
        n_required = 1 + np.count_nonzero(
            np.logical_or.accumulate(key_matches, axis=1).mean(axis=0) < config.recall
        )
        if n_required <= n_tables:
            return Quantiser(
                centre,
                planes[:, : n_required * key_bits].reshape(
                    dimensions, n_required, key_bits
                ),
            )
        if n_tables == config.max_tables:
            key_bits -= 1
            continue
        new_planes = principal_axes @ learn_rotation(
            (train - centre) @ principal_axes, rng
        )
        planes = np.hstack([planes, new_planes])
        bit_matches = np.hstack([bit_matches, np.equal(*(pairs @ new_planes > 0))])
    return Quantiser(centre, np.zeros((dimensions, 1, 0)))


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that reduces the quantisation error of ``centred`` by alternating sign and Procrustes steps."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1], centred.shape[1]))).Q
    for _ in range(_ITQ_ITERATIONS):
        u, _, vh = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = u @ vh
    return rotation


def to_normalized_matrix(
    embeddings: Sequence[np.ndarray], dimensions: int
) -> np.ndarray:
    """Stack non-zero vectors into a matrix of zero-padded, L2-normalized rows."""
    matrix = np.zeros((len(embeddings), dimensions))
    for row, embedding in zip(matrix, embeddings):
        row[: len(embedding)] = embedding
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _sample_pairs_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Pair sampled ``unit_vectors`` with vectors at exactly ``cosine``, offset in directions where the data varies."""
    anchors, first, second = rng.choice(unit_vectors, (3, _CALIBRATION_PAIRS))
    directions = (
        first
        - second
        + rng.normal(scale=0.1 / math.sqrt(unit_vectors.shape[1]), size=anchors.shape)
    )
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return np.stack([anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions])


def _encode(
    points: MaterializedResult, config: SearchConfig, steps: StepStore
) -> DataFrame:
    """Replace ``embedding`` with its hash ``keys``, ``code`` (keys as bytes) and ``vector`` (embedding as bytes)."""
    dimensions = points.measures["dimensions"]
    sample_hash = pmod(col("point.high"), lit(max(points.count, 1)))
    sample_df = (
        points.rows.filter(sample_hash < 2 * config.sample_rows)
        .orderBy("point")
        .limit(config.sample_rows)
    )
    sample = to_normalized_matrix(
        sample_df.select("embedding").toArrow()["embedding"].to_numpy(), dimensions
    )
    # Key length grows with the log of the row count, so false-positive bucket collisions stay rare at any scale.
    quantiser = fit_quantiser(sample, points.count.bit_length() + 2, config)

    @arrow_udf("keys array<long>, code binary, vector binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        vectors = embeddings.to_numpy(zero_copy_only=False)
        keys = list(quantiser.keys(to_normalized_matrix(vectors, dimensions)))
        serialized = ([row.tobytes() for row in rows] for rows in (keys, vectors))
        return pa.StructArray.from_arrays(
            [keys, *serialized], ["keys", "code", "vector"]
        )

    distribute_library(points.rows.sparkSession)
    return steps.store(
        with_struct_fields(points.rows, encode("embedding")).drop("embedding")
    ).rows


def _compare_buckets(
    encoded: DataFrame, threshold: float, kind: str, steps: StepStore
) -> DataFrame:
    """Return (point, id, root, links) per tile and linked point. Singleton buckets are never joined to the vectors."""
    postings = (
        encoded.select("*", posexplode("keys").alias("table", "key"))
        .withColumn("bucket", xxhash64("space", "table", "key"))
        .select("point", "table", "bucket")
    )
    candidate_buckets = steps.store_counts(
        postings.groupBy("bucket").count().filter(col("count") > 1)
    )
    n_blocks = ceil(col("count") / linking.BLOCK_ROWS)
    tiled = (
        skew_join(postings, candidate_buckets, "bucket")
        .join(encoded, "point")
        .withColumn("block", linking.assign_block("point", n_blocks))
        .withColumn("tile", linking.explode_tiles(col("block"), n_blocks))
        .select(
            "table",
            "tile",
            "space",
            "bucket",
            "block",
            "id",
            "point.*",
            "copies",
            "code",
            "vector",
        )
    )
    compare = partial(
        _compare_tile, threshold, np.float32 if kind == "float" else np.float64
    )
    schema = "point struct<high: long, low: long>, id long, root long, links long"
    return map_groups(tiled, ["table", "tile", "space", "bucket"], compare, schema)


def _compare_tile(
    threshold: float, kind: type, key: tuple, *columns: Sequence
) -> Iterator[tuple]:
    (table, tile, *_), (blocks, ids, highs, lows, copies, codes, vectors) = key, columns
    keys = np.frombuffer(b"".join(codes), np.int64).reshape(len(ids), -1)
    matrix = _rescale_rows(
        np.frombuffer(b"".join(vectors), kind).reshape(len(ids), -1).astype(np.float64)
    )
    dot_products = matrix @ matrix.T
    norms = np.sqrt(dot_products.diagonal())
    adjacency = np.triu(dot_products / np.outer(norms, norms) >= threshold, 1)
    if not adjacency.any():
        return
    # Count each pair exactly once: in the tile of its two blocks, in the first table where its keys collide.
    if tile >> 32 != tile & 0xFFFFFFFF:
        adjacency &= np.not_equal.outer(blocks, blocks)
    for prior_keys in keys.T[:table]:
        adjacency &= np.not_equal.outer(prior_keys, prior_keys)
    adjacency |= adjacency.T
    roots = linking.find_component_roots(
        len(ids), lambda node, candidates: candidates[adjacency[node, candidates]]
    )
    min_ids = np.array(ids)
    np.minimum.at(min_ids, roots, ids)
    for i, n_links in enumerate((adjacency @ np.array(copies)).tolist()):
        if n_links:
            yield (highs[i], lows[i]), ids[i], int(min_ids[roots[i]]), n_links


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
