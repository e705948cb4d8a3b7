"""Test suffix arrays against a naive sort, and substring deduplication against brute-force counting."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from clickmart.llm import queries, substrings
from clickmart.llm.substrings import remove_repeated_substrings
from clickmart.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import assert_columns_preserved, documents, generate_text


def without_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Remove repeated substrings by brute force and return (doc_id, kept bytes, removed span count) per row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        n_spans = np.count_nonzero(np.diff(removed_mask, prepend=False) & removed_mask)
        results.append(
            (
                doc_id,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
                int(n_spans),
            )
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort():
    rng = random.Random(1)
    fibonacci_words = [b"b", b"a"]
    while len(fibonacci_words[-1]) < 900:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    texts = [
        bytes(rng.choices([0, 255, 7][: rng.randint(1, 3)], k=rng.randint(1, 80)))
        for _ in range(300)
    ]
    for text in [*texts, fibonacci_words[-1], b"ab" * 200, rng.randbytes(1_500) * 2]:
        data, expected_order = np.frombuffer(text, np.uint8), sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        expected_lcp = [
            len(os.path.commonprefix([text[left:], text[right:]]))
            for left, right in pairwise(expected_order)
        ]
        assert build_suffix_array(data).tolist() == expected_order
        assert compute_permuted_lcp(data, np.array(expected_order))[
            expected_order
        ].tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("shard_bytes", [substrings.SHARD_BYTES, 1_000])
def test_substring_removal_matches_brute_force(
    spark, monkeypatch, request, shard_bytes
):
    if shard_bytes < substrings.SHARD_BYTES:
        request.getfixturevalue("without_broadcast")
        monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    rng = random.Random(2)
    passage, at_threshold, below_threshold, split_text = (
        generate_text(rng, 20)[:size] for size in (70, 50, 49, 50)
    )
    texts = [
        f"{generate_text(rng, 6, 'ле')}{passage[n % 30 :]}{generate_text(rng, 6, 'ле')}"
        for n in range(120)
    ]
    texts += [
        f"{delimiter}{body}{delimiter}"
        for body in (at_threshold, below_threshold)
        for delimiter in "12"
    ]
    texts += [
        None,
        "",
        split_text,
        split_text[:25],
        split_text[25:],
        "x" * 50,
        "y" * 51,
        "ab" * 500,
        f"{generate_text(rng, 10_000)}{passage}",
    ]
    rows = [*enumerate(texts), (None, passage), *[(0, generate_text(rng, 12))] * 2]
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows).selectExpr("*", "'old' AS spans"), 50
    )
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "kept_bytes", "size(spans)"),
        without_repeats(rows, 50),
    )
    assert_columns_preserved(deduplicated_df)


def test_report_applies_byte_threshold_and_includes_input_size(spark, tmp_path):
    # Two synthetic 80-word passages, one of which is a byte below the length threshold.
    at_threshold, below_threshold = (
        "".join(f"{prefix}{n:03} " for n in range(80))[:size]
        for prefix, size in (("a", 400), ("b", 399))
    )
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (at_threshold, below_threshold)
        for delimiter in "<>"
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = queries.repeated_substrings(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_rows_equal(
        report_df, [(0, 402, 400), (1, 402, 400), (2, 401, 0), (3, 401, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_sample_report_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, n_spans) in zip(
            rows, without_repeats(rows, 400)
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, data_dir), expected)
