"""Batch jobs that run the operators on Parquet tables. Jobs never overwrite data, so ``output`` must not exist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.core.folders import join_path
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
from beatbook.llm.chat import layouts, template
from beatbook.llm.documents import read
from beatbook.llm.pages import extraction


def train_extraction(
    spark: SparkSession, pages: str, output: str, max_pages: int = 1000
) -> None:
    """Train and save a content extraction model from rows of ``html`` labelled with their main ``text``."""
    extraction.save_model(spark, extraction.fit(read(spark, pages), max_pages), output)


def extract_pages(
    spark: SparkSession, pages: str, model: str, output: str
) -> DataFrame:
    """Extract the main content of each page.

    Reads ``page_id``, ``url`` and ``html``, and writes ``doc_id``, ``url``, ``text`` and ``n_chars``.
    """
    extracted_df = extraction.extract_main_content(
        read(spark, pages), extraction.load_model(spark, model)
    )
    return _write_and_reload(
        extracted_df.withColumnRenamed("page_id", "doc_id"), output
    )


def train_languages(
    spark: SparkSession, documents: str, output: str, texts_per_language: int = 1000
) -> None:
    """Train and save a language identification model from rows of ``text`` and ``lang``."""
    languages.save_model(
        spark, languages.fit(read(spark, documents), texts_per_language), output
    )


def keep_languages(
    spark: SparkSession, documents: str, model: str, output: str, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that pass the ``min_score`` threshold for one of a saved model's languages."""
    filtered_df = languages.filter_by_language_score(
        read(spark, documents), languages.load_model(spark, model), min_score
    )
    return _write_and_reload(filtered_df, output)


def drop_near_duplicates(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.75
) -> DataFrame:
    """Keep one document per near-duplicate group, using a Jaccard similarity ``threshold`` on five-word shingles."""
    return _write_and_reload(
        minhash.drop_near_duplicates(
            read(spark, documents), minhash.MinHashSettings(threshold=threshold)
        ),
        output,
    )


def group_by_edits(
    spark: SparkSession,
    documents: str,
    output: str,
    max_share: float = fingerprints.MAX_EDIT_RATIO,
) -> DataFrame:
    """Assign each document a ``group_id`` by transitively linking texts within an edit ratio of ``max_share``."""
    return _write_and_reload(
        fingerprints.group_by_edit_distance(read(spark, documents), max_share), output
    )


def remove_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = repeats.MIN_LENGTH,
) -> DataFrame:
    """Remove duplicated substrings of at least ``min_length`` bytes from the documents."""
    return _write_and_reload(
        repeats.remove_repeats(read(spark, documents), min_length), output
    )


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Downsample or upsample documents so that each source's share of words matches ``weights``.

    The ``weights`` table has ``source`` and ``weight`` columns. Weights are summed per source, and
    sources without a weight are excluded. Writes the mixed ``documents`` and per-source ``targets``.
    """
    docs = read(spark, documents)
    sizes_df = mixing.compute_document_sizes(docs)
    weights_df = (
        spark.read.parquet(weights)
        .groupBy(col("source").alias("weighed"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources_df = mixing.compute_source_sizes(sizes_df).join(
        weights_df, col("source").eqNullSafe(col("weighed")), "left"
    )
    targets_df = _write_and_reload(
        mixing.with_targets(sources_df, share, max_epochs), join_path(output, "targets")
    )
    return _write_and_reload(
        mixing.select_mixture_documents(
            docs, sizes_df, mixing.build_mixture(sizes_df, targets_df)
        ),
        join_path(output, "documents"),
    )


def count_tokens(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> DataFrame:
    """Write ``doc_id`` and ``n_tokens`` for each document, using a SentencePiece .model or tokenizers .json file."""
    n_tokens = tokens.token_count(spark, "text", tokenizer).alias("n_tokens")
    return _write_and_reload(read(spark, documents).select("doc_id", n_tokens), output)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    length: int = 2048,
) -> DataFrame:
    """Write packed training sequences of at most ``length`` tokens, with their token ``ids`` and document positions."""
    chunks_df = tokens.tokenize_into_pieces(
        read(spark, documents), tokenizer, length, end_id
    )
    return _write_and_reload(
        packing.assemble_sequences(packing.pack_pieces(chunks_df, length)), output
    )


def format_chats(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Render rows of ``conv_id`` and ``record`` as ``formatted`` text and ``loss_spans`` (null if no layout matches)."""
    return _write_and_reload(
        template.format_conversations(
            layouts.normalize_conversations(read(spark, records))
        ),
        output,
    )


def find_nearest(
    spark: SparkSession,
    queries: str,
    embeddings: str,
    output: str,
    top: int = 5,
    scale: int = 256,
) -> DataFrame:
    """Rank each query's ``top`` embeddings by inner product. Both tables have ``vec_id`` and ``embedding``."""
    vector = search.quantise_vector("embedding", scale).alias("vector")
    queries_df = read(spark, queries).select(col("vec_id").alias("query_id"), vector)
    return _write_and_reload(
        search.top_k(queries_df, read(spark, embeddings).select("vec_id", vector), top),
        output,
    )


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.schema(df.schema).parquet(output)
