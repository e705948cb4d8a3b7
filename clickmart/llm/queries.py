"""Queries that run each operator over a full Parquet table in a data directory and report a result per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from clickmart.llm.decontamination import flag_contaminated
from clickmart.llm.embeddings import find_near_duplicate_vectors
from clickmart.llm.language import fit_language_model, identify_languages
from clickmart.llm.line_chunks import remove_repeated_chunks
from clickmart.llm.minhash import MinHashConfig, find_near_duplicate_groups
from clickmart.llm.packing import pack_pieces, tokenize_pieces
from clickmart.llm.sharding import shard_table
from clickmart.llm.substrings import remove_repeated_substrings

# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language model training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shuffle documents into shards with equal row counts and return a manifest of positions, sizes and checksums."""
    return shard_table(spark, f"{data_dir}/documents.parquet", shards).select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    deduped = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "text", "n_chunks_removed", "n_lines_removed")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the training sequence manifest, with the position and checksum of every document piece."""
    pieces = tokenize_pieces(read_table(spark, data_dir, "documents"), tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and the canonical vector of its group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its near-duplicate group, using two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by long repeated substrings, with a checksum of the remaining bytes."""
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matching benchmark items and best match."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = get("quotes", 0)
    return flagged.select(
        "doc_id",
        "contaminated",
        size("quotes").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        zeroifnull(best_match["similarity"]).alias("similarity"),
    )
