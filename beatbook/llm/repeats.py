"""Exact substring deduplication of a corpus, using a suffix array sharded by content.

A window is the substring of ``min_length`` bytes at a given offset. Its anchor (a minimizer) is the
minimum hash of the shorter substrings inside it, so equal windows have equal anchors at any position.
Adjacent windows usually share an anchor and are grouped into one segment.

1. The first pass emits segment anchors and hashes, not text. An anchor that occurs once has no duplicate.
2. Identical segments are reduced to two representatives, so even a very common passage is sorted only twice.
3. The representatives are sharded by anchor. Each task builds its shard's suffix array by two-stage
   sorting; a window is repeated if it shares a ``min_length``-byte prefix with an adjacent suffix.
4. A skewed anchor, with too many distinct segments for one task (e.g. at the edge of a common passage),
   is split: its segments are processed recursively with longer anchors.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lag,
    lead,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from beatbook.core.folders import create_scratch_dir, scratch_scope
from beatbook.core.frames import with_expensive_columns
from beatbook.core.joins import lookup_join, salted_join
from beatbook.llm.arrays import (
    flatten_to_bytes,
    list_array,
    generate_hash_multipliers,
    positions_within_runs,
    slice_by_bytes,
)
from beatbook.llm.documents import (
    document_key,
    repartition_round_robin,
    join_one_row_per_key,
    materialize,
    materialize_with_row_ids,
    utf8,
    join_by_document_key,
    to_keyed_documents,
)
from beatbook.llm.suffixes import compute_lcp_array, build_suffix_array

MIN_LENGTH = 200
SEGMENTS_PER_SHARD = 8192
WINDOWS_PER_STEP = 1 << 15
BYTES_PER_STEP = 4 << 20
SLACK_SHRINKAGE = 8

_BYTE_HASHES = generate_hash_multipliers(256, seed=4)
_MULTIPLIERS = generate_hash_multipliers(64, seed=5)


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return a materialized DataFrame of each affected document's ``key`` and maximal repeated ``spans``.

    A byte is repeated if it lies in a substring of ``min_length`` bytes that also occurs elsewhere, in
    the same document or another. Occurrences may overlap, and all are reported. A span is a struct of
    byte offsets, ``start`` (inclusive) and ``end`` (exclusive). ``segments_per_shard`` only affects task size.
    """
    texts = docs.select(document_key(), utf8().alias("text"))
    output_dir = create_scratch_dir(docs.sparkSession)
    with scratch_scope():
        repeats = _find_repeated_windows(
            texts, min_length, 2 * min_length // 3, segments_per_shard, min_length
        )
        spans = transform(
            "runs",
            lambda run: struct(
                run["first"].alias("start"), (run["last"] + min_length).alias("end")
            ),
        )
        return materialize(repeats.select("key", spans.alias("spans")), output_dir)


def compute_deduplicated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``spans`` (see :func:`find_repeated_spans`) and ``kept`` bytes.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Duplicate rows count as
    repeats of each other, rows with null or duplicate ids are evaluated on their own text, and other columns
    are ignored.
    """
    repeated_spans = find_repeated_spans(docs, min_length, segments_per_shard)
    joined = join_by_document_key(
        docs.select(document_key(), utf8().alias("text")), repeated_spans, "left"
    )
    spans = coalesce("spans", array())
    return joined.select(
        "key.doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        _bytes_outside_spans(col("text"), spans, whole_characters=False).alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated spans from ``text`` and drop rows that become blank as a result.

    A character partially covered by a span is removed entirely. ``n_chars``, if present, is recomputed
    for modified texts. All other rows and columns are unchanged, including null and already blank texts.
    """
    joined = join_by_document_key(
        to_keyed_documents(docs), find_repeated_spans(docs, min_length), "left"
    )
    has_repeats = col("spans").isNotNull()
    remaining_bytes = _bytes_outside_spans(
        utf8("doc.text"), col("spans"), whole_characters=True
    )
    joined = with_expensive_columns(
        joined, {"rest": when(has_repeats, remaining_bytes.cast("string"))}
    )
    deduplicated_doc = col("doc").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        deduplicated_doc = deduplicated_doc.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    filtered = joined.filter(~has_repeats | col("rest").rlike(r"\S"))
    return filtered.select(
        inline(array(when(has_repeats, deduplicated_doc).otherwise(col("doc"))))
    )


def segment_by_anchor(
    text: bytes, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows by anchor and return each segment's start offset, window count and anchor.

    Anchors are hashes of substrings ``slack`` bytes shorter than a window. Periodic text is split even
    though its anchor never changes: no segment exceeds ``slack + 1`` windows, and the anchor of a
    repeated window always appears in at least two segments.
    """
    data = np.frombuffer(text, np.uint8)
    num_windows = len(text) - length + 1
    start_chunks = [np.empty(0, np.intp)]
    anchor_chunks = [np.empty(0, np.uint64)]
    for offset in range(0, num_windows, WINDOWS_PER_STEP):
        hashes = _BYTE_HASHES.take(
            data[offset : offset + WINDOWS_PER_STEP + length - 1]
        )
        hashes = _rolling_reduce(
            hashes,
            length - slack,
            lambda left, right, level: left * _MULTIPLIERS[level] + right,
        )
        minimizers = _rolling_reduce(
            hashes, slack + 1, lambda left, right, _: np.minimum(left, right)
        )
        splits = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        # If the anchor is unchanged after its substring leaves the window, that substring occurs again.
        recurrences = (
            np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:]) + 1
        )
        if len(recurrences):
            splits = np.union1d(
                splits,
                recurrences[
                    np.searchsorted(
                        recurrences, splits[splits < recurrences[-1]], "right"
                    )
                ],
            )
        start_chunks.append(splits + offset)
        anchor_chunks.append(minimizers[splits])
    starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchor_chunks)
    window_counts = np.append(starts[1:], num_windows) - starts
    if (window_counts > slack + 1).any():
        num_parts = -(-window_counts // (slack + 1))
        starts = np.repeat(starts, num_parts) + positions_within_runs(num_parts) * (
            slack + 1
        )
        anchors = np.repeat(anchors, num_parts)
        window_counts = np.append(starts[1:], num_windows) - starts
    return starts, window_counts, anchors


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling; the last two halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width.bit_length())
        current_width += step
    return values


def _find_repeated_windows(
    texts: DataFrame, length: int, slack: int, segments_per_shard: int, gap: int
) -> DataFrame:
    """Return the ``runs`` of repeated windows (``first`` to ``last``) per ``key``, merging runs within ``gap``."""
    segment_lists = _list_segments(texts, length, slack)
    segments = segment_lists.select(
        "row", inline(arrays_zip("first", "windows", "anchor", "content"))
    )
    anchor_counts = (
        segment_lists.select(explode("anchor").alias("anchor"))
        .groupBy("anchor")
        .agg(F.count("*").alias("crowd"))
    )
    anchor_counts = materialize(anchor_counts.filter(col("crowd") > 1))
    segments = materialize(
        salted_join(segments, anchor_counts, ["anchor"], "crowd").filter(
            col("crowd").isNotNull()
        )
    )

    representatives = _get_segment_representatives(
        texts, segment_lists, segments, length, segments_per_shard
    )
    repeats = _search_shards(
        representatives.filter(~col("crowded")), length, segments_per_shard
    )
    skewed_segments = representatives.filter("crowded").select(
        struct("anchor", "content", "spare").alias("key"), "text"
    )
    if not skewed_segments.isEmpty():
        skewed_repeats = _find_repeated_windows(
            skewed_segments, length, slack // SLACK_SHRINKAGE, segments_per_shard, gap=1
        )
        repeats = repeats.union(
            skewed_repeats.filter(~col("key.spare")).select(
                "key.anchor", "key.content", "runs"
            )
        )

    runs = salted_join(
        segments, materialize(repeats), ["anchor", "content"]
    ).withColumn("run", explode("runs"))
    runs = runs.select(
        "row",
        *(
            (col("first") + col(f"run.{bound}")).alias(bound)
            for bound in ("first", "last")
        ),
    )
    return (
        _merge_runs(runs, gap)
        .join(segment_lists.select("row", "key"), "row")
        .select("key", "runs")
        .dropDuplicates(["key"])
    )


def _list_segments(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Materialize one row per text with its ``row`` id, ``key`` and parallel arrays of segment metadata."""

    def segment_and_hash(text: bytes) -> tuple[np.ndarray, ...]:
        starts, window_counts, anchors = segment_by_anchor(text, length, slack)
        bounds = zip(
            starts.tolist(), (starts + window_counts + length - 1).tolist(), strict=True
        )
        content_hashes = np.array(
            [xxhash.xxh3_64_intdigest(text[start:end]) for start, end in bounds],
            np.uint64,
        )
        # With zero slack, each segment is one window anchored by its content hash, so no anchor can be skewed.
        return (
            starts,
            window_counts,
            anchors if slack else content_hashes,
            content_hashes,
        )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BYTES_PER_STEP):
                metadata = zip(
                    *map(segment_and_hash, batch["text"][row_slice].to_pylist()),
                    strict=True,
                )
                columns = map(
                    list_array, metadata, (np.int32, np.int32, np.int64, np.int64)
                )
                yield pa.record_batch(
                    [batch["key"][row_slice], *columns],
                    ["key", "first", "windows", "anchor", "content"],
                )

    metadata_schema = "first array<int>, windows array<int>, anchor array<bigint>, content array<bigint>"
    key_type = texts.schema["key"].dataType.simpleString()
    return materialize_with_row_ids(
        texts.mapInArrow(segment_batches, f"key {key_type}, {metadata_schema}")
    )


def _get_segment_representatives(
    texts: DataFrame,
    segment_lists: DataFrame,
    segments: DataFrame,
    length: int,
    segments_per_shard: int,
) -> DataFrame:
    """Return the ``text`` of each distinct segment's first occurrence and, if it repeats, its last (``spare``)."""
    location = struct("row", "first", "windows")
    distinct_segments = segments.groupBy("anchor", "content").agg(
        F.min(location).alias("one"), F.max(location).alias("other")
    )
    skew_candidates = (
        segments.filter(col("crowd") > segments_per_shard)
        .select("anchor", "content")
        .distinct()
    )
    skewed_anchors = (
        skew_candidates.groupBy("anchor")
        .agg((F.count("*") > segments_per_shard).alias("crowded"))
        .filter("crowded")
    )

    representatives = distinct_segments.select(
        "anchor", "content", posexplode(array_distinct(array("one", "other")))
    )
    segment_spec = struct(
        "anchor", "content", (col("pos") > 0).alias("spare"), "col.first", "col.windows"
    )
    segment_specs = representatives.groupBy("col.row").agg(
        collect_list(segment_spec).alias("orders")
    )
    segment_specs = segment_specs.join(segment_lists.select("row", "key"), "row")
    segment_specs = segment_specs.groupBy("key").agg(
        flatten(collect_list("orders")).alias("orders")
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BYTES_PER_STEP):
                doc_texts, spec_lists = (
                    batch["text"][row_slice].to_pylist(),
                    batch["orders"][row_slice],
                )
                doc_indices = np.repeat(
                    np.arange(len(doc_texts)), spec_lists.value_lengths().to_numpy()
                )
                specs = pa.RecordBatch.from_struct_array(
                    spec_lists.flatten()
                ).append_column("owner", pa.array(doc_indices))
                # Sort by text position so that overlapping segments compress well.
                specs = specs.sort_by([("owner", "ascending"), ("first", "ascending")])
                bounds = zip(
                    *(
                        specs[name].to_numpy().tolist()
                        for name in ("owner", "first", "windows")
                    ),
                    strict=True,
                )
                segment_texts = [
                    doc_texts[doc_index][start : start + count + length - 1]
                    for doc_index, start, count in bounds
                ]
                yield specs.select(["anchor", "content", "spare"]).append_column(
                    "text", pa.array(segment_texts, pa.binary())
                )

    texts_with_specs = join_one_row_per_key(texts, segment_specs, segment_lists).select(
        "text", "orders"
    )
    extracted = texts_with_specs.mapInArrow(
        extract_segments, "anchor bigint, content bigint, spare boolean, text binary"
    )
    return materialize(
        lookup_join(extracted, materialize(skewed_anchors), ["anchor"]).fillna(
            False, "crowded"
        )
    )


def _search_shards(
    representatives: DataFrame, length: int, segments_per_shard: int
) -> DataFrame:
    """Return the ``runs`` of repeated windows in each distinct segment, omitting segments with none."""

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(shard["text"].combine_chunks())
        window_counts = np.diff(offsets) - length + 1
        suffix_array = build_suffix_array(
            data,
            np.repeat(offsets[:-1], window_counts)
            + positions_within_runs(window_counts),
            length,
        )
        matches_next = compute_lcp_array(data, suffix_array, length) == length
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
            suffix_array[1:][matches_next]
        ] = True

        starts = np.flatnonzero(is_repeated)
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        run_starts = np.flatnonzero(np.diff(starts + segment_indices, prepend=-2) > 1)
        run_ends, segment_indices = (
            np.append(run_starts, len(starts))[1:] - 1,
            segment_indices[run_starts],
        )
        run_bounds = [
            (starts[indices] - offsets[segment_indices]).astype(np.int32)
            for indices in (run_starts, run_ends)
        ]
        runs = pa.ListArray.from_arrays(
            np.searchsorted(segment_indices, np.arange(len(shard) + 1)).astype(
                np.int32
            ),
            pa.StructArray.from_arrays(run_bounds, ["first", "last"]),
        )
        return shard.select(["anchor", "content", "spare"]).append_column("runs", runs)

    num_shards = max(1, -(-representatives.count() // segments_per_shard))
    sharded = repartition_round_robin(
        representatives.withColumn("shard", pmod(xxhash64("anchor"), num_shards)),
        "shard",
    ).groupBy("shard")
    schema = "anchor bigint, content bigint, spare boolean, runs array<struct<first: int, last: int>>"
    return (
        sharded.applyInArrow(search_shard, schema)
        .filter(~col("spare") & (size("runs") > 0))
        .drop("spare")
    )


def _merge_runs(runs: DataFrame, gap: int) -> DataFrame:
    """Collect each row's disjoint runs into an array, merging runs that start within ``gap`` of the previous one."""
    window_spec = Window.partitionBy("row").orderBy("first")
    first = col("first")
    last = col("last")
    bounds = runs.select(
        "row",
        when(first - lag(last).over(window_spec) <= gap, None)
        .otherwise(first)
        .alias("first"),
        when(lead(first).over(window_spec) - last <= gap, None)
        .otherwise(last)
        .alias("last"),
    )
    bounds_by_row = bounds.groupBy("row").agg(
        *(sort_array(collect_list(bound)).alias(bound) for bound in ("first", "last"))
    )
    return bounds_by_row.select("row", arrays_zip("first", "last").alias("runs"))


def _bytes_outside_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``; ``whole_characters`` also drops partially covered characters."""

    def extract_uncovered_parts(data: Column) -> Column:
        def align_to_char_boundary(
            offset: Column, step: int, max_steps: int = 3
        ) -> Column:
            if not (whole_characters and max_steps):
                return offset
            is_continuation_byte = substring(data, offset + 1, 1).between(
                b"\x80", b"\xbf"
            )
            return when(
                is_continuation_byte,
                align_to_char_boundary(offset + step, step, max_steps - 1),
            ).otherwise(offset)

        starts = transform(
            array_prepend(spans["end"], 0),
            lambda offset: align_to_char_boundary(offset, 1),
        )
        ends = transform(
            array_append(spans["start"], octet_length(data)),
            lambda offset: align_to_char_boundary(offset, -1),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Pass the text as a lambda argument so it is read once per row instead of once per span.
    return array_join(transform(array(text), extract_uncovered_parts)[0], "").cast(
        "binary"
    )
