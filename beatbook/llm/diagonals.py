"""Vectorized bounded edit distance checks between one query text and many candidates.

Uses Ukkonen's algorithm (1985): for 0, 1, 2, ... edits, track the furthest position reached on each
diagonal of the distance matrix. Runs of matching characters are skipped in bulk, so the cost scales
with the square of the edit limit rather than with text length.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from beatbook.llm.arrays import lengths_to_offsets

DIAGONALS_PER_PASS = 1 << 15
WINDOW = 128
# Most diagonals have only short chance matches, so start with a short window when many are active.
SHORT_WINDOW = 8
MANY_DIAGONALS = 64

# End-of-text sentinels. Neither is a valid code point, so a match cannot extend past the end of a text.
END_OF_ONE, END_OF_OTHER = -1, -2


def batch_within_edit_distance(
    query: str, candidates: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the ``candidates`` whose Levenshtein distance to ``query`` is within their limit."""
    within_limit = (
        abs(np.array([len(candidate) for candidate in candidates]) - len(query))
        <= limits
    )
    candidate_indices = np.flatnonzero(within_limit)
    batch_size = max(DIAGONALS_PER_PASS // (2 * int(limits.max(initial=0)) + 1), 1)
    for start in range(0, len(candidate_indices), batch_size):
        batch = candidate_indices[start : start + batch_size]
        within_limit[batch] = _run_diagonal_search(
            query, [candidates[index] for index in batch], limits[batch]
        )
    return within_limit


def _run_diagonal_search(
    query: str, candidates: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Run Ukkonen's algorithm on a batch of candidates.

    The state arrays have one row per diagonal and one column per candidate. ``frontier`` holds positions in ``query``.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    max_edits = int(limits.max())
    query_arrays = _build_padded_windows([query], END_OF_ONE)
    candidate_arrays = _build_padded_windows(candidates, END_OF_OTHER)
    main_diagonal = max_edits + 1
    shifts = np.arange(-max_edits - 1, max_edits + 2)[:, None]
    offsets = lengths_to_offsets(lengths + WINDOW)[:-1] + shifts
    ends = np.minimum(len(query), lengths - shifts)
    frontier = np.full(ends.shape, -max_edits - 2)
    frontier[main_diagonal] = -1

    target_diagonals = main_diagonal + lengths - len(query)
    min_diagonal = int((target_diagonals - limits).min())
    max_diagonal = int((target_diagonals + limits).max())
    target_cells = target_diagonals * len(candidates) + np.arange(len(candidates))
    within_limit = np.zeros(len(candidates), bool)
    for edits in range(max_edits + 1):
        # Prune diagonals that cannot reach a target diagonal with the remaining edits.
        low = max(main_diagonal - edits, min_diagonal + edits)
        high = min(main_diagonal + edits, max_diagonal - edits) + 1
        next_frontier = np.maximum(frontier[low:high], frontier[low + 1 : high + 1])
        next_frontier += 1
        np.maximum(next_frontier, frontier[low - 1 : high - 1], out=next_frontier)
        np.minimum(next_frontier, ends[low:high], out=frontier[low:high])
        _extend_matches(
            query_arrays,
            candidate_arrays,
            frontier[low:high].ravel(),
            offsets[low:high].ravel(),
        )
        within_limit |= (frontier.take(target_cells) == len(query)) & (edits <= limits)
        if within_limit.all():
            break
    return within_limit


def _build_padded_windows(
    texts: Sequence[str], sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of ``texts``, each padded with ``WINDOW`` sentinels, and a sliding window view of them."""
    padding = np.full(WINDOW, sentinel, "<i4").tobytes()
    code_points = np.frombuffer(
        padding.join([*(text.encode("utf-32-le") for text in texts), b""]), "<i4"
    )
    return code_points, sliding_window_view(code_points, WINDOW)


def _extend_matches(
    query_arrays: Sequence[np.ndarray],
    candidate_arrays: Sequence[np.ndarray],
    positions: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Advance ``positions`` in place while the query matches the candidates at ``positions + offsets``."""
    (query_chars, query_windows), (candidate_chars, candidate_windows) = (
        query_arrays,
        candidate_arrays,
    )
    active = np.flatnonzero(
        query_chars.take(positions, mode="clip")
        == candidate_chars.take(positions + offsets, mode="clip")
    )
    width = SHORT_WINDOW if len(active) > MANY_DIAGONALS else WINDOW
    while len(active):
        starts = positions[active]
        # The first characters always match, so 0 means the whole window matches.
        # The next window starts at this window's last character.
        steps = (
            query_windows[starts, :width]
            != candidate_windows[starts + offsets[active], :width]
        ).argmax(axis=1)
        positions[active] = starts + steps
        active = active[steps == 0]
        positions[active] += width - 1
        width = WINDOW
