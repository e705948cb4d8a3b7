"""Test benchmark decontamination against a brute-force sliding-window search. Items and documents are synthetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql.functions import inline, transform, xxhash64

from clickmart.llm import queries
from clickmart.llm.decontamination import (
    WINDOW_WIDTHS,
    MatchConfig,
    flag_contaminated,
    remove_contaminated,
)
from clickmart.llm.simhash import explode_block_keys, compute_window_fingerprints
from clickmart.operators import joins
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.rows import make_df


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


def find_expected_quotes(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (doc_id, item_id, similarity) for Jaccard similarity >= 0.8. Assumes items share no shingles."""

    def get_shingles(text: str) -> list[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    candidates = []
    shingled_items = [
        (item_id, get_shingles(text), set(get_shingles(text)))
        for item_id, text in items
    ]
    for doc_id, text in docs:
        doc_shingles = get_shingles(text)
        for item_id, item_shingles, shingle_set in (
            item for item in shingled_items if not item[2].isdisjoint(doc_shingles)
        ):
            windows = (
                set(doc_shingles[i : i + len(item_shingles)])
                for i in range(max(1, len(doc_shingles) - len(item_shingles) + 1))
            )
            candidates.append(
                (
                    doc_id,
                    item_id,
                    max(
                        len(window & shingle_set) / len(window | shingle_set)
                        for window in windows
                    ),
                )
            )
    return [quote for quote in candidates if quote[2] >= 0.8]


def explode_quotes(flagged_df):
    return flagged_df.select("doc_id", inline("quotes")).drop("first_word")


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    df = make_df(
        spark, [(generate_text(random.Random(1), 90).split(),)], "words array<string>"
    )
    hashes = np.array(
        df.select(transform("words", lambda word: xxhash64(word))).first()[0]
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            start,
            width,
            int(
                np.packbits(2 * bits[start : start + width].sum(axis=0) > width).view(
                    np.int64
                )[0]
            ),
        )
        for start in range(0, 90, 3)
        for width in WINDOW_WIDTHS
    ]
    assert_rows_equal(compute_window_fingerprints(df, WINDOW_WIDTHS, 3), expected)


def test_fingerprint_codegen_stays_below_jit_method_size_limit(spark, capsys):
    df = spark.range(9).selectExpr("id", "array(string(id)) AS words")
    compute_window_fingerprints(df, WINDOW_WIDTHS, 4).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_fingerprints_within_hamming_radius_share_a_block_key(spark):
    rng = random.Random(2)
    flipped_rows = [
        (n, sum(1 << bit for bit in rng.sample(range(64), 4)) - (1 << 63), 5)
        for n in range(300)
    ]
    fingerprints = make_df(
        spark,
        [(-1, -(1 << 63), 5), *flipped_rows],
        "n int, fingerprint bigint, width int",
    )
    keyed_df = fingerprints.withColumn("block", explode_block_keys(4))
    shared_key_counts = (
        keyed_df.join(keyed_df.filter("n < 0"), "block", "left_semi")
        .filter("n >= 0")
        .groupBy("n")
        .count()
    )
    assert_rows_equal(
        shared_key_counts.filter("count < 5").select("n"), zip(range(300))
    )


def test_quotes_match_brute_force_with_sharded_index(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 150_000)
    rng = random.Random(3)
    items = list(
        enumerate(
            generate_text(rng, n_words)
            for n_words in (14, 15, 17, 18, 26, 33, 34, 50, 59, 150)
        )
    )
    passages = [
        variant
        for _, item in items
        for variant in (item, item.upper().replace(" ", ",\n"), item[: len(item) // 2])
    ]
    passages += [
        replace_random_words(rng, item, n_replacements)
        for _, item in items
        for n_replacements in (1, 1, 1, 2, 9)
    ]
    passages += [f"x{item}" for _, item in items]
    texts = (
        f"{generate_text(rng, offset)} {passage} {generate_text(rng, offset % 2 * 9)}"
        for passage in passages
        for offset in range(4)
    )
    docs = list(enumerate(texts))
    expected = find_expected_quotes(docs, items)
    assert sum(similarity < 1 for *_, similarity in expected) > 30
    assert_rows_equal(
        explode_quotes(
            flag_contaminated(documents(spark, docs), benchmark(spark, items))
        ),
        expected,
    )


def test_edited_quote_requires_eight_ninths_shingle_overlap(spark):
    rng = random.Random(5)
    short_item, long_item = (
        generate_text(rng, n_words).split() for n_words in (48, 49)
    )
    passages = [
        [*item[:24], "changed", *item[25:]] for item in (short_item, long_item)
    ] + [long_item[:43], long_item[:44]]
    texts = [
        " ".join([generate_text(rng, 20), *passage, generate_text(rng, 20)])
        for passage in passages
    ]
    texts += [" ".join(long_item[:39]), " ".join(long_item[:40])]
    # The shortest item sets the minimum window width; the third item makes it fit within half of either other item.
    items = benchmark(
        spark,
        enumerate([" ".join(short_item), " ".join(long_item), generate_text(rng, 20)]),
    )
    flagged_df = flag_contaminated(documents(spark, enumerate(texts)), items)
    assert_rows_equal(
        explode_quotes(flagged_df), [(1, 1, 0.8), (3, 1, 0.8), (5, 1, 0.8)]
    )


def test_downweights_boilerplate_shared_across_items(spark):
    boilerplate = "which of the following is true"
    items = [
        (1, f"{boilerplate} of cats"),
        (2, f"{boilerplate} about dogs"),
        (3, f"{boilerplate} of cats"),
    ]
    flagged_df = flag_contaminated(
        documents(spark, [(0, f"{boilerplate} of mice")]),
        benchmark(spark, items),
        MatchConfig(threshold=0.5),
    )
    shared_weight = 1 / (1 + math.log(2))
    assert_rows_equal(
        explode_quotes(flagged_df),
        [(0, 1, (2 * shared_weight + 1) / (2 * shared_weight + 3))],
    )


def test_handles_edge_case_rows(spark):
    items = benchmark(
        spark,
        [(1, None), (2, ""), (3, "?!"), (None, "Two words"), (5, "solo"), (5, "solo")],
    )
    clean_rows = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, "two other words"),
        (None, "solos"),
    ]
    rows = [
        *clean_rows,
        (3, "solo"),
        (None, "two, words"),
        (None, "two, words"),
        (4, f"{generate_text(random.Random(4), 100_000)} solo"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS contaminated")
    flagged_df = flag_contaminated(docs, items)
    assert_rows_equal(
        flagged_df.select("doc_id", "text", "contaminated"),
        [(*row, row not in clean_rows) for row in rows],
    )
    assert_columns_preserved(flagged_df)
    assert_rows_equal(remove_contaminated(docs, items.limit(0)), collect_rows(docs))
    assert flag_contaminated(docs.limit(0), items).isEmpty()


def test_contamination_flags_match_brute_force_on_sample_data(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    docs, items = (
        collect_rows(queries.read_table(spark, sf_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc_id,)
        for doc_id, *_ in find_expected_quotes([row[:2] for row in docs], items)
    }
    assert_rows_equal(
        queries.benchmark_contamination(spark, sf_dir)
        .filter("contaminated")
        .select("doc_id"),
        expected,
    )
