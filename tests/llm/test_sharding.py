"""Test that sharding preserves all rows, produces exact shard sizes, and shuffles uniformly."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickmart.llm import queries, sharding
from clickmart.session import default_settings
from tests.compare import assert_rows_equal, collect_rows
from tests.failures import list_data_files
from tests.llm.corpus import documents

ROWS = [
    *((n, f"text {n}") for n in range(200)),
    *[(7, "a copy")] * 100,
    (None, None),
    (-1, ""),
    (-2, "long " * 300_000),
]


def test_assigns_each_row_a_unique_slot_in_balanced_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "PARTITION_ROWS", 16)
    docs_df = documents(spark, ROWS)
    sharding.write_shards(
        sharding.shard_rows(docs_df.selectExpr("*", "'old' AS shard"), 4),
        str(tmp_path / "shards"),
    )
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(sharded_df.drop("shard", "slot"), collect_rows(docs_df))
    assert_rows_equal(
        sharded_df.select("shard", "slot"),
        [(position % 4, position // 4) for position in range(len(ROWS))],
    )
    assert all(
        10 < row["count"] < 40
        for row in sharded_df.filter("text = 'a copy'")
        .groupBy("shard")
        .count()
        .collect()
    )
    slots = [
        pq.read_table(file)["slot"].to_pylist() for file in list_data_files(tmp_path)
    ]
    assert slots == list(map(sorted, slots))


def test_shard_assignments_depend_on_seed_not_input_splits(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3_000, numPartitions=2).write.option(
        "parquet.block.row.count.limit", 100
    ).parquet(path)
    assignments = sorted(collect_rows(sharding.shard_table(spark, path, 3)))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert_rows_equal(sharding.shard_table(spark, path, 3), assignments)
    assert (
        sorted(collect_rows(sharding.shard_table(spark, path, 3, seed=1)))
        != assignments
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "é")]])
def test_manifest_with_fewer_rows_than_shards(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = queries.document_shards(spark, str(tmp_path))
    assert_rows_equal(
        manifest_df.drop("shard"),
        [(1, 16, 0, "rows", 0, None), (2, 18, 235179326, "rows", 0, None)][: len(rows)],
    )
    assert_rows_equal(
        manifest_df.select("shard"), [(shard,) for shard in range(len(rows))]
    )


def test_all_permutations_are_equally_likely():
    def sample_permutation(seed: int) -> tuple:
        plan = sharding.ShufflePlan(np.array([0, 1, 4]), 2, seed)
        return tuple(
            np.hstack(
                [plan.places(0, np.arange(1)), plan.places(1, np.arange(3))]
            ).ravel()
        )

    counts = np.array(list(Counter(map(sample_permutation, range(480))).values()))
    # A chi-squared statistic with 23 degrees of freedom exceeds 50 with a probability of about 0.001.
    assert len(counts) == 24 and ((counts - 20) ** 2 / 20).sum() < 50


def test_shuffle_matrix_has_exact_marginals_beyond_a_billion_rows():
    plan = sharding.ShufflePlan(
        np.array([0, 3, 10**10, 10**10 + 5, 3 * 10**10]), 7, seed=1
    )
    matrix, offsets = map(np.array, zip(*map(plan.matrix_row, range(4))))
    assert np.array_equal(matrix.sum(axis=1), np.diff(plan.bounds))
    assert np.array_equal(matrix.sum(axis=0), plan.shard_sizes)
    assert np.array_equal(offsets, matrix.cumsum(axis=0) - matrix)


def test_draws_have_the_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(1)
    draws = [
        sharding.draw_hypergeometric(rng, np.array([30, 20, 50]), 60)[0]
        for _ in range(4_000)
    ]
    assert (np.mean(draws), np.var(draws)) == pytest.approx(
        (18, 60 * 0.3 * 0.7 * 40 / 99), rel=0.06
    )
