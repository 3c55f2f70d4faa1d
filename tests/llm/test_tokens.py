"""Check token counts and IDs against the tokenizer libraries' output for unsplit texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from beatbook.llm.tokens import token_count, tokenize_into_pieces, tokenizer_path
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

# Fragments that are likely to be tokenized incorrectly next to a split boundary.
FRAGMENTS = [
    *"      \n\t\r\x0b\x1c\x85\xa0   　▁\x00\x7f﻿",
    *"the A 's 'll ' 12 . ... é ā да 漢 \U0001f600 ́ <s> </s> <unk> <|endoftext|>".split(),
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3000)
    ]
    return with_edge_case_rows(
        [
            generate_text(60, 0),
            generate_text(20_000, 1),
            generate_text(9, 2),
            " " * 3000 + "a",
            *fuzzed_texts,
        ]
    )


def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize("batch_bytes", [257, 1 << 20])
def test_token_counts_match_whole_text_encoding(spark, rows, name, batch_bytes):
    counts_df = make_documents_df(spark, rows).select(
        "text", token_count(spark, "text", tokenizer_path(name), batch_bytes)
    )
    encode = whole_text_encoder(name)
    assert collect_multiset(counts_df) == Counter(
        (text, len(encode(text or ""))) for _, text in rows
    )


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_concatenated_pieces_match_whole_text_encoding(spark, rows, name):
    texts = [text for _, text in rows]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, list(enumerate(texts))),
        tokenizer_path(name),
        max_length=16,
        end_id=7,
    )
    token_ids_by_doc = defaultdict(list)
    piece_counts = Counter()
    for doc_id, piece_index, start, length, packed_ids in sorted(pieces_df.collect()):
        assert (piece_index, start, 4 * length) == (
            piece_counts[doc_id],
            len(token_ids_by_doc[doc_id]),
            len(packed_ids),
        )
        assert length == 16 or piece_index == 0 and 0 < length < 16
        token_ids_by_doc[doc_id] += np.frombuffer(packed_ids, "<u4").tolist()
        piece_counts[doc_id] += 1
    encode = whole_text_encoder(name)
    assert token_ids_by_doc == {
        doc_id: [*encode(text or ""), 7] for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (1, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    docs_df = make_documents_df(spark, rows)
    path = tokenizer_path("byte_bpe_50k.json")
    assert collect_multiset(
        docs_df.select("doc_id", token_count(spark, "text", path))
    ) == Counter((i, 0) for i, _ in rows)
    assert collect_multiset(tokenize_into_pieces(docs_df, path, 8, 0)) == Counter(
        (i, 0, 0, 1, bytes(4)) for i, _ in rows
    )


def test_unsupported_tokenizer_format_raises(spark):
    with pytest.raises(ValueError, match="must be a"):
        token_count(spark, "text", "vocabulary.txt")
