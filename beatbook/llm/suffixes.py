"""In-memory suffix array construction by two-stage sorting, run within a single task.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999), with the
suffix types of Ko and Aluru (2003). Only S-type suffixes (those smaller than their successors) are
sorted by comparison. L-type suffixes with the same first byte sort in the same order as their
successors, so one scan over the first-byte buckets induces their order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SUFFIXES_PER_STEP = 4096


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least ``depth`` bytes long."""
    # The padding contains one ascending pair, so every suffix is followed by an S-type suffix to induce from.
    text = np.concatenate([data, np.array([0, 1], np.uint8), np.zeros(depth, np.uint8)])
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    is_requested = np.zeros(len(is_s_type), bool)
    is_requested[starts] = True

    # Skip sorting S-type suffixes that are not needed to order any requested suffix.
    s_suffixes = np.flatnonzero(is_s_type)
    required_s_suffixes = s_suffixes[
        np.diff(np.cumsum(is_requested)[s_suffixes], prepend=0) > 0
    ]
    s_buckets = [[] for _ in range(256)]
    l_buckets = [[] for _ in range(256)]
    _bucket_by_first_byte(text, required_s_suffixes, s_buckets)

    prefixes = sliding_window_view(text, depth)
    sorted_chunks = [np.empty(0, np.intp)]

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        _bucket_by_first_byte(text, predecessors[~is_s_type[predecessors]], l_buckets)

    for byte in range(256):
        # L-type suffixes sort first in a bucket. Runs of this byte add more during the scan.
        while pending := l_buckets[byte]:
            l_buckets[byte] = []
            emit_and_induce(np.concatenate(pending))
        for suffixes in s_buckets[byte]:
            emit_and_induce(
                suffixes[
                    np.argsort(
                        prefixes[suffixes].view(f"V{depth}").ravel(), kind="stable"
                    )
                ]
            )
    suffix_array = np.concatenate(sorted_chunks)
    return suffix_array[is_requested[suffix_array]]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth`` bytes."""
    lcp_chunks = [np.empty(0, np.intp)]
    for start in range(0, len(suffix_array) - 1, SUFFIXES_PER_STEP):
        prefixes = sliding_window_view(data, depth)[
            suffix_array[start : start + SUFFIXES_PER_STEP + 1]
        ]
        is_mismatch = np.ones((len(prefixes) - 1, depth + 1), bool)
        np.not_equal(prefixes[:-1], prefixes[1:], out=is_mismatch[:, :depth])
        lcp_chunks.append(is_mismatch.argmax(axis=1))
    return np.concatenate(lcp_chunks)


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray, buckets: list[list[np.ndarray]]
) -> None:
    """Append ``suffixes`` to their first-byte buckets, preserving order."""
    first_bytes = text[suffixes]
    grouped = suffixes[np.argsort(first_bytes, kind="stable")]
    counts = np.bincount(first_bytes)
    ends = np.cumsum(counts)
    for byte in np.flatnonzero(counts).tolist():
        buckets[byte].append(grouped[ends[byte] - counts[byte] : ends[byte]])
