"""Test incremental token counts against fully re-encoding the edited text. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, expr, lit, replace
from tokenizers import Tokenizer

from clickmart.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from clickmart.workspace import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_columns_preserved, documents, generate_text
from tests.rows import make_df

TEXT_FRAGMENTS = [
    *"   \n\t\xa0\x1c'Σe\N{COMBINING ACUTE ACCENT}!💄",
    "'s",
    "word",
    "ing",
    "12",
    "<|endoftext|>",
]


def test_stored_token_trees_give_exact_counts_across_two_edit_batches(
    spark, tokenizer_path
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def make_random_text(*sizes: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice(sizes)))

    def count_expected_tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    texts = [make_random_text(0, 1, 70, 600) for _ in range(200)]
    docs_df = materialize(
        count_tokens(documents(spark, enumerate(texts)), tokenizer_path)
    )
    for _ in range(2):
        edit_rows, expected = [], []
        for doc_id, text in enumerate(texts):
            edits = []
            for _ in range(rng.randrange(12)):
                start = rng.randrange(len(text) + 3)
                length = rng.choice([0, 1, 1, 2, 300])
                replacement = make_random_text(0, 1, 1, 2, 300)
                text = text[:start] + replacement + text[start + length :]
                edits.append((start, length, replacement))
            edit_rows.append((doc_id, edits))
            expected.append(
                (
                    doc_id,
                    text,
                    count_expected_tokens(texts[doc_id]),
                    count_expected_tokens(text),
                )
            )
            texts[doc_id] = text
        pending_df = docs_df.join(
            make_df(spark, edit_rows, f"doc_id bigint, edits {EDITS_SCHEMA}"), "doc_id"
        )
        docs_df = materialize(
            apply_edits(
                pending_df, col("edits"), col("token_tree"), tokenizer_path
            ).drop("edits")
        )
        assert_rows_equal(
            docs_df.select("doc_id", "text", "n_tokens_before", "n_tokens"), expected
        )


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokenizer_dir):
    docs_df = materialize(
        count_tokens(documents(spark, [(0, generate_text(random.Random(2), 150_000))]))
    )
    edited_df = apply_edits(
        docs_df, expr("array((500000, 3, 'new words'))"), col("token_tree")
    )
    assert 0 < edited_df.select("n_chars_reencoded").first()[0] < 300


def test_handles_nulls_out_of_range_edits_and_stale_trees(spark, tokenizer_dir):
    docs_df = documents(
        spark, [(0, None), (1, ""), (None, "a b"), (None, "a b")]
    ).selectExpr("*", "'old' AS n_tokens")
    counted_df = materialize(count_tokens(docs_df))
    assert_rows_equal(
        counted_df.select("text", "n_tokens"),
        [(None, 0), ("", 0), ("a b", 2), ("a b", 2)],
    )
    edits = expr(
        "array(NULL, (NULL, 1, 'skipped'), (-5, NULL, 'x '), (99, 9, ' y'), (0, -1, NULL))"
    )
    stale_df = counted_df.withColumn("text", replace("text", lit("a b"), lit("the")))
    edited_df = apply_edits(stale_df, edits, col("token_tree"))
    assert_rows_equal(
        edited_df.select("text", "n_tokens_before", "n_tokens"),
        [("x  y", 0, 2), ("x the y", 1, 3)] * 2,
    )
    assert_columns_preserved(edited_df)
    assert_rows_equal(
        apply_edits(docs_df.filter("doc_id = 0"), lit(None)).select("text"), [(None,)]
    )
    assert count_tokens(docs_df.limit(0)).isEmpty()
