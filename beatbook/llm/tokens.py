"""Batched tokenization and token counting with Arrow UDFs.

Texts are split at safe boundaries, which the tokenizer never merges across, and the parts are grouped
into batches of equal byte size, so a long text can span many batches. Parts are deduplicated within
each batch before encoding, which is several times faster than encoding whole texts and produces the
same tokens.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from beatbook.llm.arrays import (
    rebatch_by_bytes,
    split_at_offsets,
    flatten_to_bytes,
    lengths_to_offsets,
    positions_within_runs,
)
from beatbook.llm.documents import utf8

BATCH_BYTES = 16 << 20
PARTS_PER_CALL = 1024
ID_TYPE = np.dtype("<u4")

SPACE = ord(" ")
WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# UTF-8 lead bytes of non-ASCII whitespace and of SentencePiece's word boundary marker.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(
    spark: SparkSession,
    text: str | Column,
    tokenizer: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Count the tokens in each text, without BOS/EOS tokens, truncation or padding.

    ``tokenizer`` is a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file. Special tokens
    in the text get that library's default handling. Null and empty texts have 0 tokens, and a text with
    no safe boundary is encoded unsplit, regardless of length. Rows are independent, and the Python
    worker returns only the counts.
    """
    load_codec = _broadcast_tokenizer(spark, tokenizer)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec()
        for texts in batches:
            token_counts = np.zeros(len(texts), np.int64)
            for _, _, batch_token_counts in _encode_batches(texts, codec, batch_bytes):
                token_counts += batch_token_counts
            yield pa.array(token_counts)

    return count_tokens(utf8(make_valid_utf8(text)))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only a document's first piece may be shorter. A null or empty text yields just the EOS token.
    Every row is encoded, even if its id is null or duplicated; other columns are ignored.
    """
    load_codec = _broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec()
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            id_chunks = [np.empty(0, ID_TYPE)]
            token_counts = np.zeros(len(batch), np.int64)
            for encoded_parts, part_indices, batch_token_counts in _encode_batches(
                batch["text"], codec, BATCH_BYTES
            ):
                id_chunks.append(encoded_parts.take(part_indices).flatten().to_numpy())
                token_counts += batch_token_counts
            token_ids = np.insert(
                np.concatenate(id_chunks), np.cumsum(token_counts), end_id
            )
            yield _pieces(batch["doc_id"], token_ids, token_counts + 1, max_length)

    texts = docs.select(
        col("doc_id").cast("bigint"), utf8(make_valid_utf8("text")).alias("text")
    )
    return texts.mapInArrow(
        encode_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = positions_within_runs(piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    packed_ids = split_at_offsets(
        token_ids, lengths_to_offsets(ends - starts) * ID_TYPE.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


@dataclass(frozen=True)
class _Codec:
    """Tokenizer adapter. Texts must be prefixed with ``lead`` and, if ``separable``, may be encoded in parts.

    ``encode`` returns the concatenated token ids and the token count of each input.
    """

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    lead: bytes
    separable: bool


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], _Codec]:
    """Return a function that loads the tokenizer in a task. The file is broadcast, so executors need no copy."""
    loaders = {".model": _sentencepiece_codec, ".json": _tokenizers_codec}
    if Path(path).suffix not in loaders:
        raise ValueError(f"a tokenizer must be a .model or .json file, not {path}")
    loader = loaders[Path(path).suffix]
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: loader(content.value)


def _sentencepiece_codec(content: bytes) -> _Codec:
    """Build a SentencePiece codec. Each part's leading space is stripped because the model prepends its own."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    vocabulary = "\n".join(model.id_to_piece(list(range(model.get_piece_size()))))
    has_cross_word_tokens = re.search(f"[^{WORD_MARK}\n]{WORD_MARK}", vocabulary)
    separable = not has_cross_word_tokens and model.encode("a b") == model.encode(
        "a"
    ) + model.encode("b")

    def encode(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            model.encode([part[1:] for part in _to_string_list(parts)], num_threads=1)
        )

    return _Codec(encode, b" ", separable)


def _tokenizers_codec(content: bytes) -> _Codec:
    """Build a Hugging Face codec. Only plain byte-level tokenizers are known to split at every safe boundary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    separable = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in added["content"] or added["lstrip"] or added["rstrip"]
            for added in config["added_tokens"]
        )
    )

    def encode_each(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            [
                encoding.ids
                for encoding in model.encode_batch_fast(
                    _to_string_list(texts), add_special_tokens=False
                )
            ]
        )

    if not separable:
        return _Codec(encode_each, b"", False)

    # Byte-level tokens represent each byte as one character.
    length_by_id = {
        token_id: len(token) for token, token_id in model.get_vocab().items()
    }
    length_by_id |= {
        added["id"]: len(added["content"].encode()) for added in config["added_tokens"]
    }
    token_byte_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )

    def encode_joined(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate parts at safe boundaries and encode them, since call overhead exceeds the cost of a word."""
        data, offsets = flatten_to_bytes(parts)
        starts = offsets[:-1]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        is_joinable = (
            (starts > 0)
            & (np.diff(offsets) > 1)
            & (data[starts] == SPACE)
            & _begins_word(second_bytes)
        )
        token_ids, _ = encode_each(
            split_at_offsets(data, np.append(starts[~is_joinable], len(data)))
        )
        return token_ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_byte_lengths[token_ids]), offsets)
        )

    return _Codec(encode_joined, b"", True)


def _to_string_list(parts: pa.Array) -> list[str]:
    return parts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


def _encode_batches(
    texts: pa.Array, codec: _Codec, batch_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Yield each batch's token ids per distinct part, dictionary indices of its parts, and token counts per text."""
    if codec.lead:
        texts = pc.binary_join_element_wise(
            pa.scalar(codec.lead, texts.type), texts, pa.scalar(b"", texts.type)
        )
    data, text_offsets = flatten_to_bytes(texts)
    bytes_consumed = 0
    for low, high in pairwise(
        np.linspace(0, len(data), -(-len(data) // batch_bytes) + 1, dtype=np.int64)
    ):
        split_offsets = np.concatenate(
            [
                [bytes_consumed],
                _find_split_offsets(data, text_offsets, low, high, codec.separable),
            ]
        )
        parts = split_at_offsets(data, split_offsets).dictionary_encode()
        part_chunks = (
            parts.dictionary[start:][:PARTS_PER_CALL]
            for start in range(0, len(parts.dictionary), PARTS_PER_CALL)
        )
        token_ids, lengths = map(
            np.concatenate,
            zip(_flatten_ids([]), *map(codec.encode, part_chunks), strict=True),
        )
        text_boundaries = np.searchsorted(
            split_offsets, text_offsets.clip(bytes_consumed, split_offsets[-1])
        )
        token_counts = np.diff(
            lengths_to_offsets(lengths[parts.indices.to_numpy()])[text_boundaries]
        )
        yield pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), token_ids
        ), parts.indices, token_counts
        bytes_consumed = split_offsets[-1]


def _find_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, low: int, high: int, separable: bool
) -> np.ndarray:
    """Return the offsets in ``(low, high]`` of text ends and, if ``separable``, single spaces between a text's words."""
    is_split = np.zeros(high - low + 1, bool)
    if separable:
        window = data[low : high + 2]
        prev_bytes, next_bytes = window[:-2], window[2:]
        ends_word = (prev_bytes > SPACE) & (prev_bytes != WORD_MARK.encode()[-1])
        is_split[1 : 1 + len(next_bytes)] = (
            ends_word & (window[1:-1] == SPACE) & _begins_word(next_bytes)
        )
        is_split[
            text_offsets[(text_offsets > low) & (text_offsets <= high + 1)] - low - 1
        ] = False
    is_split[text_offsets[(text_offsets > low) & (text_offsets <= high)] - low] = True
    return np.flatnonzero(is_split) + low


def _begins_word(first_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed not to start a whitespace character."""
    is_word_start = first_bytes > SPACE
    for lead_byte in MULTIBYTE_SPACE_LEAD_BYTES:
        is_word_start &= first_bytes != lead_byte
    return is_word_start
