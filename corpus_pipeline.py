"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All stages but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from clickmart.llm.decontamination import remove_contaminated
from clickmart.llm.language import fit_language_model, filter_by_language
from clickmart.llm.line_chunks import remove_repeated_chunks
from clickmart.llm.minhash import remove_near_duplicates
from clickmart.llm.packing import pack_pieces, tokenize_pieces
from clickmart.llm.queries import is_held_out, read_table
from clickmart.workspace import materialize, temporary_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a known language."""
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents left empty as a result, and update ``n_chars`` if present."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    has_removed_lines = col("n_lines_removed") > 0
    row = col("row")
    updated_row = row.withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", when(has_removed_lines, length("text")).otherwise(row["n_chars"])
        )
    return (
        deduped_df.filter(~has_removed_lines | (col("text") != ""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus all documents with no words or a null id."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Documents with null or empty text are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids, sequence and offset in that sequence. Null text is treated as empty."""
    return pack_pieces(tokenize_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus") as temp_dir:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))
