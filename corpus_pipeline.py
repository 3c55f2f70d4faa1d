"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, without
truncating texts. All but the last preserve the columns of ``docs``, including extra columns of any
name. Empty input produces empty output. Each stage's result is materialized as Parquet, so losing
an executor requires recomputing at most the current stage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.folders import create_scratch_dir, scratch_scope
from beatbook.llm import languages, minhash, mixing, packing, queries, repeats
from beatbook.llm.documents import load, set_default_arrow_batch_size, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not confidently match any language learned from the labelled documents.

    Null texts and texts without letters are dropped, and the result is empty if no document has a label.
    The filter uses only the text, so duplicate rows and rows with nulls in other columns are retained.
    """
    set_default_arrow_batch_size(spark)
    return languages.filter_by_language_score(
        docs, languages.fit(docs.filter(~queries.held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest id (nulls last).

    Texts without words never match other documents, but rows with the same id and text are still deduplicated.
    """
    return minhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 200 bytes, and drop documents that become empty.

    Null and shorter texts are unchanged. Repeated rows count as duplicates regardless of their ids.
    """
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to three times) so each source has its target share of words.

    Texts without words are dropped. Null is treated as its own source, and duplicate rows count separately.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.select_mixture_documents(
        docs,
        doc_sizes,
        mixing.build_mixture(doc_sizes, queries.compute_cyclic_targets(doc_sizes)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece a position in a 2,048-token sequence.

    Pieces keep their token ``ids``, so :func:`beatbook.llm.packing.assemble_sequences` needs only this result.
    A null or empty text produces only the end token. Duplicate rows are packed once per occurrence.
    """
    return packing.pack_pieces(
        queries.tokenize_with_checksums(docs), queries.SEQUENCE_LENGTH
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, sf_dir, [stage for _, stage in STAGES])


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Run ``stages`` and return the final output. Each intermediate table is deleted once the next is written."""
    if not stages:
        return load(spark, sf_dir, "documents")
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        return materialize(
            stages[-1](spark, _run_stages(spark, sf_dir, stages[:-1]), sf_dir),
            output_dir,
        )
