"""Test that sequence packing preserves token IDs exactly and wastes little capacity."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickmart.llm import queries
from clickmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    tokenize_pieces,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for offset, sequence_id, length in sorted(
        collect_rows(packed_df.select("offset", "sequence_id", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_packed_sequences_preserve_document_token_ids(spark, tokenizer_path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    edge_case_text = (
        "It's ΟΔΟΣ\xa0é \N{COMBINING ACUTE ACCENT}<|endoftext|>!\x1c 💄\r\n"
    )
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        edge_case_text,
        generate_text(rng, 9_000),
    ]
    rows = [
        *enumerate(
            [*texts, *(generate_text(rng, rng.randrange(40)) for _ in range(60))]
        ),
        (None, "no id"),
        (1, ""),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), tokenizer_path, 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert count_gapless_sequences(packed_df, 64) == len(sequences)


def test_multilevel_packing_reclaims_capacity_wasted_by_small_partitions(
    spark, without_broadcast
):
    rng = random.Random(2)
    lengths = [min(200, 1 + int(rng.expovariate(1 / 40))) for _ in range(1_500)]
    pieces_df = with_conflicting_columns(
        make_df(spark, zip(lengths), "length bigint")
    ).selectExpr("*", "'old' AS offset")
    packed_df = pack_pieces(pieces_df, 200, task_items=30)
    # Packed independently, the 50 partitions would waste half a sequence each.
    assert (
        count_gapless_sequences(packed_df, 200)
        <= len(best_fit_decreasing(lengths, 200)) + 10
    )
    assert_rows_equal(packed_df.select("length"), zip(lengths))
    assert_columns_preserved(packed_df)


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing([1, 4, 5, 7, 3], 10) == [[3, 4], [2, 1, 0]]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length of 1 to 10"):
        pack_pieces(make_df(spark, [(length,)], "length bigint"), 10)


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert pack_pieces(tokenize_pieces(documents(spark, []))).isEmpty()


def test_sample_manifest_has_correct_checksums_and_near_optimal_sequence_count(
    spark, data_root, tokenizer_dir
):
    data_dir, tokenizer, expected = (
        f"{data_root}/sf0.001",
        Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"),
        [],
    )
    for doc_id, text in collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in enumerate(pieces)
        ]
    manifest_df = queries.packed_documents(spark, data_dir)
    assert_rows_equal(manifest_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(manifest_df, 2048)
        <= sum(row[3] for row in expected) // 2048 + 2
    )
