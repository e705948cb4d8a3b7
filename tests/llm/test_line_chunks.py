"""Test line chunk deduplication against a sequential reference implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from clickmart.llm import line_chunks
from clickmart.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import assert_columns_preserved, documents, generate_text
from tests.rows import make_df

WHOLE_TEXT_CHUNKING = ChunkingConfig(mean_lines=10**9)


def filled(lines) -> int:
    return sum(bool(line.strip()) for line in lines)


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_matches_sequential_reference(spark, without_broadcast, min_lines):
    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        "é",
        "e",
        "line\r",
        *(generate_text(rng, 2) for _ in range(7)),
    ]
    texts = [
        "\n".join(
            rng.choices(line_pool, k=rng.randrange(30)) + line_pool * (n % 3 == 0)
        )
        for n in range(90)
    ]
    hashes = dict(
        collect_rows(
            make_df(spark, zip(line_pool), "line string").select(
                "line", xxhash64("line")
            )
        )
    )
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        chunks = [[]]
        retained_lines = []
        prev_hash = 0
        for line_no, line in enumerate(lines, 1):
            chunks[-1].append(line)
            can_split = min(filled(chunks[-1]), filled(lines[line_no:])) >= min_lines
            if (
                can_split
                and (hashes[line] ^ (prev_hash << 1 | prev_hash >> 63)) % 4 == 0
            ):
                chunks.append([])
            prev_hash = hashes[line] % 2**64
        for chunk in map(tuple, chunks):
            if chunk not in seen or filled(lines) < min_lines:
                retained_lines += chunk
            seen.add(chunk)
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    result = remove_repeated_chunks(
        documents(spark, enumerate(texts)),
        ChunkingConfig(mean_lines=4, min_lines=min_lines),
    )
    assert sum(n_removed for *_, n_removed in expected) > 100
    assert_rows_equal(result.select("doc_id", "text", "n_lines_removed"), expected)


def test_removes_all_lines_from_exact_multiline_duplicate(spark):
    rng = random.Random(3)
    layouts = [("\n", ""), ("\n", "\n"), ("\n\n", ""), ("\r\n \r\n", "\n\n\n")]
    texts = [
        padding + sep.join(generate_text(rng, 5) for _ in range(n)) + padding
        for n in range(2, 22)
        for sep, padding in layouts
    ]
    texts.append("\n".join(map(str, range(100_000))))
    result = remove_repeated_chunks(documents(spark, enumerate(texts * 2)))
    originals = [(doc_id, len(text), 0) for doc_id, text in enumerate(texts)]
    duplicates = [
        (doc_id, 0, text.count("\n") + 1)
        for doc_id, text in enumerate(texts, len(texts))
    ]
    assert_rows_equal(
        result.select("doc_id", length("text"), "n_lines_removed"),
        originals + duplicates,
    )


def test_detects_duplicate_passage_at_any_line_offset(spark):
    rng = random.Random(2)
    passage = [generate_text(rng, 5) for _ in range(60)]
    texts = [
        "\n".join([*(f"own {n} {k}" for k in range(n)), *passage, f"end {n}"])
        for n in range(5)
    ]
    first_doc, *later_docs = sorted(
        collect_rows(
            remove_repeated_chunks(documents(spark, enumerate(texts))).select(
                "doc_id", "text"
            )
        )
    )
    assert first_doc == (0, texts[0])
    for doc_id, text in later_docs:
        lines = set(text.split("\n"))
        assert (
            len(lines & set(passage)) < 15 and len(lines - set(passage)) == doc_id + 1
        )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks.F, "xxhash64", lambda *_: lit(1).cast("bigint"))
    result = remove_repeated_chunks(
        documents(spark, enumerate(["a\nb", "a\nB", "a\nb"])), WHOLE_TEXT_CHUNKING
    )
    assert_rows_equal(
        result.select("doc_id", "text"), [(0, "a\nb"), (1, "a\nB"), (2, "")]
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    unchanged = [
        (0, None),
        (1, ""),
        (2, "\n\n"),
        (3, "\n\n"),
        (4, "one"),
        (5, "one"),
        (6, long_text),
        (None, "a\nb"),
    ]
    unchanged += [(7, "same\nrow")] * 2
    docs = documents(spark, [*unchanged, (8, "a\nb"), (9, long_text)]).selectExpr(
        "*", "'old' AS n_chunks_removed"
    )
    result = remove_repeated_chunks(docs, WHOLE_TEXT_CHUNKING)
    assert_rows_equal(
        result.select("doc_id", "text", "n_chunks_removed"),
        [*((*row, 0) for row in unchanged), (8, "", 1), (9, "", 1)],
    )
    assert_columns_preserved(result)
    assert remove_repeated_chunks(docs.limit(0)).isEmpty()
