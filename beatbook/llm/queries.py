"""Queries that apply the operators to the tables in a warehouse directory. Each takes ``(spark, warehouse)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, octet_length, sha2, size

from beatbook.core.ranking import with_global_row_number
from beatbook.llm import (
    fingerprints,
    languages,
    minhash,
    mixing,
    packing,
    repeats,
    search,
    tokens,
)
from beatbook.llm.documents import load, utf8

SEQUENCE_LENGTH = 2048
END_ID = 0
CONTEXT_LIMIT = 4096


def near_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign each document to a near-duplicate group using five-word shingles and Jaccard similarity >= 0.75."""
    return minhash.find_near_duplicate_groups(load(spark, warehouse, "documents"))


def edit_distance_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group documents connected by edits to at most 5% of their characters, using a banded search."""
    return fingerprints.group_by_edit_distance(load(spark, warehouse, "documents"))


def nearest_embeddings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, using 8-bit quantisation."""
    embeddings_df = load(spark, warehouse, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", search.quantise_vector("embedding", 256).alias("vector")
    )
    queries_df = vectors_df.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.top_k(queries_df, vectors_df, 5)


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each document's sampled word count for a corpus-sized mixture, capped at three epochs per source."""
    doc_sizes_df = mixing.compute_document_sizes(load(spark, warehouse, "documents"))
    targets_df = compute_cyclic_targets(doc_sizes_df)
    return mixing.compute_sampled_amounts(
        doc_sizes_df, targets_df, mixing.build_mixture(doc_sizes_df, targets_df)
    )


def packed_sequences(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return the position of each piece."""
    return packing.pack_pieces(
        tokenize_with_checksums(load(spark, warehouse, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def token_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 4,096-token context limit."""
    counts_df = load(spark, warehouse, "documents").select(
        "doc_id",
        octet_length(utf8()).cast("bigint").alias("n_bytes"),
        tokens.token_count(
            spark, "text", tokens.tokenizer_path("piece_bpe_32k.model")
        ).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def repeated_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    deduplicated_df = repeats.compute_deduplicated_bytes(
        load(spark, warehouse, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% holdout set."""
    docs_df = load(spark, warehouse, "documents")
    model = languages.fit(docs_df.filter(~held_out()))
    predictions_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), model.identify(spark).alias("found")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def compute_cyclic_targets(doc_sizes_df: DataFrame) -> DataFrame:
    """Compute mixture targets with source weights cycling 1, 2, 3, 1, ... in code-point order, nulls last."""
    ranked_df = with_global_row_number(
        mixing.compute_source_sizes(doc_sizes_df), [asc_nulls_last("source")], "place"
    )
    return mixing.with_targets(ranked_df.withColumn("weight", col("place") % 3 + 1))


def tokenize_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Tokenize ``docs_df`` into pieces, each with its token ``ids`` and their CRC32 checksum, ``ids_crc32``."""
    pieces_df = tokens.tokenize_into_pieces(
        docs_df, tokens.tokenizer_path("byte_bpe_50k.json"), SEQUENCE_LENGTH, END_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))
