"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from clickmart.llm import linking, minhash, queries
from clickmart.llm.minhash import (
    MinHashConfig,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from clickmart.llm.steps import job_steps
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    smallest_linked,
)
from tests.rows import make_df


def compute_expected_groups(
    texts: dict[int, str | None], shingle_words: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        is_candidate = left and 5 * min(len(left), len(right)) >= 4 * max(
            len(left), len(right)
        )
        return is_candidate and 9 * len(left & right) >= 4 * (len(left) + len(right))

    roots = smallest_linked(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_groups_larger_than_block_size_match_brute_force(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    original = generate_text(rng, 80)
    chain = [generate_text(rng, 60)]
    while len(chain) < 30:
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *(replace_random_words(rng, original, rng.randrange(7)) for _ in range(90)),
        *[original] * 40,
        *chain,
    ]
    texts += [None, None, "", " \t", "One", "ONE\n", "É", "é"]
    texts += ["a\xa0b", "a b", "a\vB", "a b c d e", "a b c d e f", "a b c d"]
    texts += [
        long_text := generate_text(rng, 60_000),
        f"{long_text[: len(long_text) // 2]} {generate_text(rng, 30_000)}",
        f"new start {long_text}",
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), MinHashConfig(shingle_words=2)
    )
    assert_rows_equal(groups_df, compute_expected_groups(dict(enumerate(texts)), 2))


def test_sample_document_groups_match_brute_force(spark, data_root):
    texts = dict(
        collect_rows(
            queries.read_table(spark, f"{data_root}/sf0.01", "documents").select(
                "doc_id", "text"
            )
        )
    )
    assert_rows_equal(
        queries.document_duplicates(spark, f"{data_root}/sf0.01"),
        compute_expected_groups(texts, 2),
    )


def test_keeps_one_row_per_group_and_all_rows_with_null_id_or_no_words(spark):
    text = generate_text(random.Random(2), 50)
    expected = [
        (-3, text),
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
        (4, "four words are one"),
    ]
    deduplicated_df = remove_near_duplicates(
        documents(
            spark,
            [*expected, (-3, text), (5, f"{text} more"), (6, "Four words are  one")],
        )
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_assign_min_id_in_chain_and_star_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, leaf) for leaf in range(100, 199)),
        (200, 200),
    ]
    with job_steps(spark, "test") as steps:
        components = linking.find_connected_components(
            make_df(spark, edges, "id bigint, root bigint"), steps
        )
        assert_rows_equal(
            components.rows, [(n, n // 100 * 100) for n in range(200) if n % 100]
        )


def test_signature_collision_rate_matches_jaccard_similarity():
    rng = np.random.default_rng(1)
    multipliers = rng.integers(1 << 32, size=96, dtype=np.uint32) | 1
    collision_rates = []
    for size in [10, 100, 10_000] * 70:
        shingles = rng.integers(1 << 64, size=size, dtype=np.uint64)
        left_signature, right_signature = (
            minhash.compute_signature(np.sort(subset), multipliers)
            for subset in (shingles[size // 10 :], shingles[: -size // 10])
        )
        collision_rates.append((left_signature == right_signature).mean())
    assert np.mean(collision_rates) == pytest.approx(0.8, abs=0.01) and np.var(
        collision_rates
    ) == pytest.approx(0.16 / 96, rel=0.3)
    assert min(collision_rates) * 96 >= MinHashConfig().needed_collisions == 61
