"""Tests for the named queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from beatbook.llm import definitions, packing, queries
from beatbook.llm.documents import load, materialize
from beatbook.llm.tokens import tokenizer_path
from tests.helpers import assert_results_equal, to_sorted_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    are_near,
    collect_multiset,
    remove_spans,
    find_repeated_spans,
    shingles,
    component_min_ids,
)


@pytest.fixture(scope="module")
def sample(small_warehouse) -> pa.Table:
    return pq.read_table(f"{small_warehouse}/documents.parquet")


@pytest.fixture(scope="module")
def docs(sample) -> list[dict]:
    """Return the sample and edge-case documents, with extra columns added."""
    edge_cases = [
        dict.fromkeys(sample.schema.names) | {"doc_id": 9000 + n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        row | dict.fromkeys(CLASHING_NAMES, "extra")
        for row in sample.sort_by("doc_id").to_pylist() + edge_cases
    ]


@pytest.fixture(scope="module")
def corpus(docs, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    return str(corpus_dir)


def run_reference_sql(statement: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return connection.sql(statement).to_arrow_table()


def expected_canonical_ids(docs) -> list[int]:
    return component_min_ids(
        [doc["doc_id"] for doc in docs],
        [shingles(doc["text"]) for doc in docs],
        are_near,
    )


def word_count(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_pieces(docs) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = Counter()
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            pieces[
                doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return pieces


def test_near_duplicates(spark, corpus, docs):
    pairs = zip(docs, expected_canonical_ids(docs), strict=True)
    expected = [
        (
            doc["doc_id"],
            len(shingles(doc["text"])),
            canonical_id,
            canonical_id == doc["doc_id"],
        )
        for doc, canonical_id in pairs
    ]
    assert to_sorted_rows(queries.near_duplicates(spark, corpus)) == expected


def test_nearest_embeddings(spark, small_warehouse):
    expected = run_reference_sql(
        definitions.NEAREST_EMBEDDINGS, small_warehouse, "embeddings"
    )
    assert_results_equal(queries.nearest_embeddings(spark, small_warehouse), expected)


def test_source_mix(spark, corpus, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += word_count(doc["text"])
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    for source in sorted(sources, key=lambda source: sizes[source] / weights[source]):
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        targets[source] = min(3 * sizes[source], words_per_weight * weights.pop(source))

    result = to_sorted_rows(queries.source_mix(spark, corpus))
    sampled_by_source = Counter()
    for doc, (doc_id, size, source_size, target, sampled_words, source) in zip(
        docs, result, strict=True
    ):
        assert (doc_id, size, source_size) == (
            doc["doc_id"],
            word_count(doc["text"]),
            sizes[doc["source"]],
        )
        assert target == pytest.approx(targets[source]) and sampled_words <= 3 * size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_packed_sequences(spark, corpus, docs):
    pieces = to_sorted_rows(queries.packed_sequences(spark, corpus))
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(docs)
    assert (
        len({piece[5] for piece in pieces})
        <= sum(piece[3] for piece in pieces) / 2048 + 2
    )


def test_token_counts(spark, corpus, docs):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    counts = [
        (
            doc["doc_id"],
            len((doc["text"] or "").encode()),
            len(tokenizer.encode(doc["text"] or "")),
        )
        for doc in docs
    ]
    assert to_sorted_rows(queries.token_counts(spark, corpus)) == [
        (*row, row[2] > 4096) for row in counts
    ]


def test_repeated_passages(spark, corpus, docs):
    texts = [(doc["text"] or "").encode() for doc in docs]
    expected = []
    for doc, text, spans in zip(
        docs, texts, find_repeated_spans(texts, 200), strict=True
    ):
        cleaned_text = remove_spans(text, spans)
        expected.append(
            (
                doc["doc_id"],
                len(text),
                len(text) - len(cleaned_text),
                len(spans),
                hashlib.sha256(cleaned_text).hexdigest(),
            )
        )
    assert to_sorted_rows(queries.repeated_passages(spark, corpus)) == expected


def test_document_languages_ignores_held_out_labels(spark, docs, tmp_path):
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "secret"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    result = to_sorted_rows(queries.document_languages(spark, str(tmp_path)))
    predictions = {
        doc_id: lang for doc_id, is_held_out, lang, _ in result if is_held_out
    }
    assert len(result) == len(docs) and predictions.keys() == held_out.keys()
    assert (
        np.mean(
            [predictions[doc_id] == lang for doc_id, lang in held_out.items() if lang]
        )
        >= 0.97
    )


def test_each_pipeline_stage_produces_expected_output(spark, corpus, docs):
    df, outputs = load(spark, corpus, "documents"), []
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, corpus))
        outputs.append(df.toArrow().sort_by("doc_id").to_pylist())
    filtered, deduplicated, cleaned, mixed, packed = outputs

    docs_with_letters = [
        doc for doc in docs if re.search(r"[^\W\d_]", doc["text"] or "")
    ]
    assert all(doc in docs_with_letters for doc in filtered) and all(
        doc in filtered for doc in docs_with_letters if doc["lang"]
    )
    canonical_ids = set(expected_canonical_ids(filtered))
    assert (
        deduplicated
        == [doc for doc in filtered if doc["doc_id"] in canonical_ids]
        != filtered
    )

    texts = [doc["text"].encode() for doc in deduplicated]
    expected_texts = [
        remove_spans(*pair).decode(errors="ignore")
        for pair in zip(texts, find_repeated_spans(texts, 200), strict=True)
    ]
    assert (
        [doc["text"] for doc in cleaned]
        == [text for text in expected_texts if text.strip()]
        != [*map(bytes.decode, texts)]
    )

    word_counts = defaultdict(Counter)
    for phase, rows in (("before", cleaned), ("after", mixed)):
        for doc in rows:
            word_counts[phase][doc["source"]] += word_count(doc["text"])
    assert (
        all(doc in cleaned for doc in mixed)
        and 1 < max(Counter(doc["doc_id"] for doc in mixed).values()) <= 3
    )
    words_by_weight = [
        sum(
            map(
                word_counts["after"].__getitem__,
                sorted(filter(None, word_counts["before"]))[n::3],
            )
        )
        for n in range(3)
    ]
    assert (
        words_by_weight[1] > 1.5 * words_by_weight[0]
        and words_by_weight[2] > 2 * words_by_weight[0]
    )

    assert Counter(
        piece[:5] for piece in to_sorted_rows(df.drop("ids"))
    ) == expected_pieces(mixed)
    assert all(zlib.crc32(piece["ids"]) == piece["ids_crc32"] for piece in packed)
    assert collect_multiset(corpus_pipeline.run(spark, corpus)) == collect_multiset(df)


def test_last_stage_produces_training_sequences_in_isolation(spark):
    texts = ["the longer one of two short texts", "and the other"]
    _, last_stage = corpus_pipeline.STAGES[-1]
    packed_df = last_stage(
        spark, spark.createDataFrame(pa.table({"doc_id": [0, 1], "text": texts})), ""
    )
    (sequence,) = packing.assemble_sequences(packed_df).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first_ids, second_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *first_ids,
        0,
        *second_ids,
        0,
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_duplicate_and_all_null_rows(spark, sample, stage):
    rows = sample[:20].to_pylist()
    table = pa.Table.from_pylist(
        [*rows, rows[0], rows[1] | {"doc_id": None}, {}, {}], sample.schema
    )
    ids = {
        row.doc_id for row in stage(spark, spark.createDataFrame(table), "").collect()
    }
    assert len(ids) >= 10 and ids <= {None, *table["doc_id"].to_pylist()}


def test_empty_corpus_produces_no_sequences(spark, sample, tmp_path):
    pq.write_table(sample[:0], tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
