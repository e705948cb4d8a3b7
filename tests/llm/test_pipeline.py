"""Test the document-to-sequence pipeline on synthetic documents, with a case injected for each stage."""

from __future__ import annotations

import random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from clickmart.workspace import materialize
from tests.compare import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, tokenizer_dir):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 20)
    repeated_text = "\n".join(generate_text(rng, 8) for _ in range(40))
    clean_rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    clean_rows += [
        (60, repeated_text, None),
        (None, generate_text(rng, 30_000), None),
        (61, f"{generate_text(rng, 60)}\n{repeated_text}", "ka"),
    ]
    injected_rows = [
        (70, None, "ka"),
        (71, "", None),
        (72, "1 2 3", "ka"),
        (73, f"{clean_rows[0][1]} kana", "ka"),
        clean_rows[1],
    ]
    injected_rows += [
        (
            74,
            f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}",
            "ka",
        )
    ]
    make_df(spark, [(0, benchmark_text)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = make_df(spark, clean_rows + injected_rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df = with_conflicting_columns(docs_df).withColumns(
        {name: lit(0) for name in ("score", "n_lines_removed", "kept")}
    )

    for (_, stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, [{70, 71, 72}, set(), {73}, {74}]
    ):
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        assert {
            doc_id
            for (doc_id,) in collect_rows(
                docs_df.select("doc_id").subtract(output_df.select("doc_id"))
            )
        } == expected_removed_ids
        docs_df = output_df
    assert_columns_preserved(docs_df)
    char_counts = dict(
        collect_rows(
            docs_df.filter("n_chars = length(text)").select("doc_id", "n_chars")
        )
    )
    assert (
        docs_df.count() == len(char_counts) == len(clean_rows)
        and char_counts[61] < len(repeated_text) / 2 < char_counts[60]
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert {
        doc_id for (doc_id,) in collect_rows(packed_df.select("doc_id"))
    } == char_counts.keys()


def run_dedup_stages(spark, data_dir, texts: list[str]) -> dict[int, str]:
    """Run line and document deduplication and return the remaining texts, keyed by index in ``texts``."""
    docs_df = documents(spark, enumerate(texts))
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs_df = materialize(stage(spark, docs_df, str(data_dir)))
    return dict(collect_rows(docs_df.select("doc_id", "text")))


def test_removes_exact_and_near_duplicates_of_multiline_documents(spark, tmp_path):
    rng = random.Random(2)
    originals = [
        "\n".join(generate_text(rng, 100) for _ in range(n_lines))
        for n_lines in range(2, 14)
    ]
    near_duplicates = [
        "\n".join(replace_random_words(rng, line, 1) for line in text.split("\n"))
        for text in originals
    ]
    assert run_dedup_stages(
        spark, tmp_path, originals * 3 + near_duplicates * 2
    ) == dict(enumerate(originals))


def test_near_duplicate_with_one_edit_keeps_only_the_edited_chunk(spark, tmp_path):
    rng = random.Random(3)
    originals = ["\n".join(generate_text(rng, 20) for _ in range(60)) for _ in range(8)]
    near_duplicates = [f"{text} kana" for text in originals]
    deduplicated = run_dedup_stages(spark, tmp_path, originals + near_duplicates)
    assert [deduplicated[doc_id] for doc_id in range(len(originals))] == originals
    for doc_id, text in enumerate(near_duplicates, len(originals)):
        assert (
            text.endswith(f"\n{deduplicated[doc_id]}")
            and len(deduplicated[doc_id]) < len(text) / 3
        )


def test_empty_tables_pass_through_all_stages(spark, tmp_path, tokenizer_dir):
    for name, schema in [
        ("documents", DOCUMENT_SCHEMA),
        ("benchmark", "item_id bigint, text string"),
    ]:
        make_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
