"""Document fingerprints by a randomised embedding of edit distance into Hamming distance.

Chakraborty, Goldenberg and Koucký (2016): a walk reads a text from the left. At each step it writes
the character under it, and a coin that depends on the step and that character decides whether it
moves on. All texts share the coins, so two walks that an insertion has put out of step drift until
they meet again, and then agree for good. Few edits thus leave most of the written characters equal.

A fingerprint samples what several such walks write, over the whole text. As in Zhang and Zhang's
EmbedJoin (2017), bands of these samples propose candidates, and the true edit distance verifies them.

Walks over a whole text bear only a few edits: after k of them they are out of step for some k² steps.
So short walks also set out from anchors, places that the text's own content chooses. Whether two of
those agree depends on the share of edited characters, and not on the length of the text.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    sequence,
    size,
    substring,
    zip_with,
)

from beatbook.llm.arrays import generate_hash_multipliers, lengths_to_offsets
from beatbook.llm.diagonals import batch_within_edit_distance
from beatbook.llm.documents import utf8
from beatbook.llm.linking import (
    BLOCK_BYTES,
    TextProfile,
    SimilaritySpec,
    find_similarity_groups,
)

NUM_WALKS = 8
SAMPLES_PER_WALK = 32
NUM_SAMPLES = NUM_WALKS * SAMPLES_PER_WALK
SAMPLES_PER_BAND = 8

MAX_EDIT_RATIO = 0.05
# Sized for MAX_SHARE. An anchor is as many symbols as make one 64-bit number.
NUM_ANCHORS = 96
ANCHOR_LENGTH = 8
SHORT_WALK = 64
STEPS_PER_SAMPLE = 4
LENGTH_BUCKET_RATIO = 1.3

PAIR_BINS = 1021
COARSE_BINS = 256
RESYNC_MATCH_LENGTH = 12
# Up to so many candidates of a text are compared with it one by one, and more of them side by side.
FEW_CANDIDATES = 2
# What the verifier holds for a text: its counts of letter pairs.
BYTES_PER_TEXT = 4096

# The coins repeat after this many steps, far more than similar texts drift apart.
PERIOD = 2048
ALPHABET_SIZE = 256
STRIDE = 128
CHARACTERS_PER_PASS = 2 << 20


def fingerprints(*texts: str | Column, seed: int = 0) -> Column:
    """An array with the 256-byte fingerprint of each of ``texts``. A task walks equal texts of a batch once.

    Equal texts have equal fingerprints. Null counts as empty, and the empty text's is all zeros, which
    agrees nowhere with any other.
    """

    @arrow_udf("array<binary>")
    def embed(*columns: pa.Array) -> pa.Array:
        numbers = {}
        rows = [
            [numbers.setdefault(text.as_py(), len(numbers)) for text in row]
            for row in zip(*columns, strict=True)
        ]
        prints = [
            samples.tobytes()
            for samples in RandomWalks(seed).fingerprints(list(numbers))
        ]
        return pa.array(
            [[prints[number] for number in row] for row in rows], pa.list_(pa.binary())
        )

    return embed(*map(utf8, texts))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree. Unrelated prose agrees in under a tenth by chance."""

    def agreeing(first: Column, second: Column) -> Column:
        places = sequence(lit(1), lit(NUM_SAMPLES))
        return size(
            F.filter(
                places,
                lambda place: substring(first, place, 1) == substring(second, place, 1),
            )
        )

    # A lambda may not refer to a Python function's result, so the fingerprints come in as its arguments.
    return zip_with(array(one), array(other), agreeing)[0] / NUM_SAMPLES


def group_by_edit_distance(
    docs: DataFrame,
    max_share: float = MAX_EDIT_RATIO,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each row: ``doc_id``, ``n_chars`` and ``group_id``, the smallest id that links lead to.

    Two texts are linked if they share a band and edits of code points, at most ``max_share`` of the
    longer text, turn one into the other. No link is false; a true one is missed if no band agrees,
    which is rare up to the default share and ever likelier beyond it. Null and empty texts are linked
    with nothing. Repeated rows each get their answer, a null id is never the smallest, and other
    columns are ignored.
    """
    if not 0 <= max_share < 1:
        raise ValueError(f"max_share must be at least 0 and below 1, not {max_share}")

    def profiles(texts: Sequence[bytes]) -> Iterator[TextProfile]:
        for text, buckets in zip(texts, RandomWalks(seed).bands(texts), strict=True):
            yield TextProfile(
                len(text.decode(errors="replace")),
                xxhash.xxh3_128_digest(text) if text else None,
                buckets,
            )

    similarity = SimilaritySpec(
        profiles,
        partial(_build_verifier, max_share=max_share),
        bytes_per_text=BYTES_PER_TEXT,
    )
    groups = find_similarity_groups(docs, similarity, block_bytes)
    return groups.select(
        "key.doc_id",
        col("size").alias("n_chars"),
        col("first.doc_id").alias("group_id"),
    )


def _build_verifier(
    texts: Sequence[bytes], max_share: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """The exact test for links among ``texts``. Ever costlier lower bounds come before the distance itself."""
    decoded = [text.decode(errors="replace") for text in texts]
    lengths = np.array([len(text) for text in decoded])

    @cache
    def letter_pairs() -> tuple[np.ndarray, np.ndarray]:
        """Coarse and fine counts. Merging and clipping them only shrinks differences, whose sum then fits 16 bits."""
        fine = np.array([_bigram_histogram(text) for text in texts], np.int32)
        coarse = np.add.reduceat(
            fine, np.arange(COARSE_BINS) * PAIR_BINS // COARSE_BINS, axis=1
        )
        return np.minimum(coarse, (2**15 - 1) // COARSE_BINS).astype(np.int16), fine

    @cache
    def pieces(number: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of a text's pieces: of those that lie end to end, and of those at every place."""
        words = np.ndarray(
            lengths[number] - 7, "<u8", text_to_symbols(texts[number]), strides=1
        )
        hashes = (
            _splitmix_hash(
                _splitmix_hash(words[: 8 - RESYNC_MATCH_LENGTH])
                + words[RESYNC_MATCH_LENGTH - 8 :]
            )
            >> 32
        ).astype(np.uint32)
        return np.sort(hashes[::RESYNC_MATCH_LENGTH]), np.sort(hashes)

    def shares_pieces(one: int, other: int, limit: int) -> bool:
        """Each piece that the other text lacks takes an edit of its own."""
        if min(lengths[one], lengths[other]) < RESYNC_MATCH_LENGTH:
            return True
        wanted, present = pieces(one)[0], pieces(other)[1]
        return (
            np.count_nonzero(
                present.take(present.searchsorted(wanted), mode="clip") != wanted
            )
            <= limit
        )

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        limits = (max_share * np.maximum(lengths, lengths[one])).astype(int)
        others = others[abs(lengths[others] - lengths[one]) <= limits[others]]
        # An edit takes away at most two letter pairs and brings at most two, which rules out most texts cheaply.
        for counts in letter_pairs() if len(others) else ():
            others = others[
                abs(counts[others] - counts[one]).sum(axis=1, dtype=counts.dtype)
                <= 4 * limits[others]
            ]
        others = others[
            [shares_pieces(one, other, limits[other]) for other in others.tolist()]
        ]
        if len(others) <= FEW_CANDIDATES:
            return others[
                [
                    is_within_edit_distance(
                        decoded[one], decoded[other], int(limits[other])
                    )
                    for other in others
                ]
            ]
        return others[
            batch_within_edit_distance(
                decoded[one], [decoded[other] for other in others], limits[others]
            )
        ]

    return linked


class RandomWalks:
    """The coins and the sampled steps that all texts share."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.coins = random.integers(
            2, size=(ALPHABET_SIZE, NUM_WALKS, PERIOD), dtype=bool
        )
        self.coins[..., -1] = True

        # For a walk that reaches a symbol at some step, the step at which it reaches the next one.
        heads = np.where(self.coins, np.arange(PERIOD, dtype=np.uint16), PERIOD)
        onward = (
            np.minimum.accumulate(heads[..., ::-1], axis=2)[..., ::-1] + 1
        ) % PERIOD
        self.origins = np.arange(NUM_WALKS, dtype=np.uint16)[:, None] * PERIOD
        self.onward = (onward + self.origins).ravel()

        # A sample takes the last of its rising steps that the walk reaches. That step is uniform over a
        # walk of any length, and mostly the same for similar lengths (Lamping and Veach's jump hash).
        steps = [np.zeros((NUM_WALKS, SAMPLES_PER_WALK))]
        while steps[-1].min() < 2**40:
            steps.append(
                np.floor((steps[-1] + 1) / (1 - random.random(steps[0].shape))).clip(
                    max=2**40
                )
            )
        self.steps = np.stack(steps, axis=2).astype(np.int64)

    def fingerprints(self, texts: Sequence[bytes]) -> np.ndarray:
        """One row of samples for each UTF-8 text. Texts of similar length are walked side by side."""
        prints = np.zeros((len(texts), NUM_SAMPLES), np.uint8)
        sizes = np.array([len(text) for text in texts], np.int64)
        order = np.argsort(-sizes)[: np.count_nonzero(sizes)]
        passes = lengths_to_offsets(sizes[order] + STRIDE)[:-1] // CHARACTERS_PER_PASS
        for number in np.unique(passes):
            together = sorted(
                ((text_to_symbols(texts[n]), n) for n in order[passes == number]),
                key=lambda x: -len(x[0]),
            )
            symbols, rows = zip(*together, strict=True)
            prints[list(rows)] = self._sampled(symbols)
        return prints

    def bands(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """The buckets of each UTF-8 text: the bands of its fingerprint, and one for each short walk."""
        weighted = self.fingerprints(texts) * generate_hash_multipliers(
            NUM_SAMPLES, seed=6
        )
        whole = weighted.reshape(len(texts), -1, SAMPLES_PER_BAND).sum(axis=2)
        together = CHARACTERS_PER_PASS // (NUM_ANCHORS * SHORT_WALK)
        for first in range(0, len(texts), together):
            short = self._short_bands(
                [text_to_symbols(text) for text in texts[first : first + together]]
            )
            yield from map(np.union1d, whole[first : first + together], short)

    def _short_bands(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each anchor of each text, a hash of it, of the text's rough length and of the walk that follows it."""
        # A text is read as a ring, so that a walk from its end tells as much as any other.
        rings = [
            np.resize(text, len(text) + ANCHOR_LENGTH + SHORT_WALK) for text in texts
        ]
        anchors, places = zip(
            *map(_select_anchors, rings, map(len, texts)), strict=True
        )
        counts = [len(found) for found in places]
        starts = lengths_to_offsets([len(ring) for ring in rings])[:-1] + ANCHOR_LENGTH
        symbols = np.concatenate(rings)
        anchors = np.concatenate(anchors)
        places = np.concatenate(places) + np.repeat(starts, counts)

        # Each anchor has its own coins and its own borders between lengths, so that bands fail independently.
        draws = _splitmix_hash(anchors)
        origins = (draws % (NUM_WALKS * PERIOD - SHORT_WALK)).astype(np.int64)
        shifts = draws / 2.0**64
        classes = np.floor(
            np.log(np.repeat([len(text) for text in texts], counts))
            / np.log(LENGTH_BUCKET_RATIO)
            + shifts
        )
        # A walk reads at most about a quarter of a text, or else one edit would be in the way of all.
        durations = LENGTH_BUCKET_RATIO ** (classes - shifts) / 2

        weights = generate_hash_multipliers(SHORT_WALK + 1, seed=7)
        bands = anchors + classes.astype(np.uint64) * weights[-1]
        for step in range(SHORT_WALK):
            written = symbols[places]
            if step % STEPS_PER_SAMPLE == 0:
                bands += written * (step < durations) * weights[step]
            places += self.coins.reshape(ALPHABET_SIZE, -1)[written, origins + step]
        return np.split(bands, lengths_to_offsets(counts)[1:-1])

    def _sampled(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """The samples of non-empty texts, which come longest first."""
        lengths = np.array([len(text) for text in texts])
        strides = -(-lengths // STRIDE)
        starts = lengths_to_offsets(strides)[:-1] * STRIDE
        symbols = np.zeros(strides.sum() * STRIDE, np.uint8)
        for start, text in zip(starts.tolist(), texts, strict=True):
            symbols[start : start + len(text)] = text

        samples = []
        arrival = np.zeros(len(symbols) + 1, np.int64)
        for stays, walk_steps in zip(
            self._stays(symbols.reshape(-1, STRIDE), strides), self.steps, strict=True
        ):
            np.cumsum(stays.ravel(), dtype=np.int64, out=arrival[1:])
            duration = arrival[starts + lengths] - arrival[starts]
            steps = np.column_stack(
                [rising[np.searchsorted(rising, duration) - 1] for rising in walk_steps]
            )
            samples.append(
                symbols[
                    np.searchsorted(arrival, arrival[starts, None] + steps, "right") - 1
                ]
            )
        return np.hstack(samples)

    def _stays(self, symbols: np.ndarray, strides: np.ndarray) -> np.ndarray:
        """How many steps each walk stays on each character, for texts of so many rows of ``symbols``."""
        stays = np.empty((NUM_WALKS, *symbols.shape), np.uint8)
        first_rows = lengths_to_offsets(strides)[:-1]
        state = np.repeat(self.origins, len(strides), axis=1)
        for stride in range(strides[0]):
            rows = first_rows[strides > stride] + stride
            tables = np.ascontiguousarray(symbols[rows].T, np.intp) * (
                NUM_WALKS * PERIOD
            )
            states = np.empty((STRIDE + 1, NUM_WALKS, len(rows)), np.uint16)
            states[0] = state[:, : len(rows)]
            for table, before, after in zip(tables, states, states[1:], strict=False):
                self.onward.take(table + before, out=after, mode="clip")
            stays[:, rows] = (
                (np.diff(states, axis=0) & (PERIOD - 1))
                .astype(np.uint8)
                .transpose(1, 2, 0)
            )
            state = states[-1]
        return stays


def text_to_symbols(text: bytes) -> np.ndarray:
    """The code points of a text, folded into the numbers from 1 to 255."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    return (code_points % (ALPHABET_SIZE - 1) + 1).astype(np.uint8)


def is_within_edit_distance(one: str, other: str, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and substitutions turn ``one`` into ``other``.

    Myers's method (1999): a column of the distance table is two integers, whose bits tell where it rises
    and falls. Each stretch of columns keeps only the rows that ``limit`` edits can pass through. Distances
    never fall along a diagonal, so the one that ends in the last cell tells early when to give up.
    """
    goal = len(one) - len(other)
    if abs(goal) > limit:
        return False
    if _greedy_edit_upper_bound(one, other, limit) <= limit:
        return True
    spare = (limit - abs(goal)) // 2
    stretch = max(limit, STRIDE)
    top = bottom = at_top = rises = falls = 0

    def distance_at(row: int) -> int:
        above = (1 << (row - top)) - 1
        return at_top + (rises & above).bit_count() - (falls & above).bit_count()

    for start in range(0, len(other), stretch):
        end = min(start + stretch, len(other))
        first = max(start + min(goal, 0) - spare, 0)
        last = min(end + max(goal, 0) + spare, len(one))
        at_top, rows = distance_at(first), (1 << (last - first)) - 1
        rises, falls = (rises | (-1 << (bottom - top))) >> (
            first - top
        ) & rows, falls >> (first - top)
        top, bottom = first, last

        matches = defaultdict(int)
        for row, letter in enumerate(one[top:bottom]):
            matches[letter] |= 1 << row
        for letter in other[start:end]:
            match = matches[letter]
            level = ((((match & rises) + rises) ^ rises) | match | falls) & rows
            gains = (falls | (rows ^ (level | rises))) << 1 | 1
            losses = (rises & level) << 1
            rises, falls = (losses | (rows ^ (level | gains))) & rows, gains & level
        at_top += end - start
        if distance_at(end + goal) > limit:
            return False
    return True


def _greedy_edit_upper_bound(one: str, other: str, limit: int) -> int:
    """Edits that suffice, counted until they pass ``limit``: after each difference, skip to a common piece."""
    edits = place = shift = 0
    while edits <= limit:
        place = _find_first_mismatch(one, other, place, shift)
        for onward in range(
            place,
            min(
                place + limit + RESYNC_MATCH_LENGTH, len(one) - RESYNC_MATCH_LENGTH + 1
            ),
            4,
        ):
            found = other.find(
                one[onward : onward + RESYNC_MATCH_LENGTH],
                place + shift,
                2 * onward - place + shift + 3 * RESYNC_MATCH_LENGTH,
            )
            if found >= 0:
                break
        else:
            return edits + max(len(one), len(other) - shift) - place
        while (
            onward > place
            and found > place + shift
            and one[onward - 1] == other[found - 1]
        ):
            onward, found = onward - 1, found - 1
        edits += max(onward, found - shift) - place
        place, shift = onward, found - onward
    return edits


def _find_first_mismatch(one: str, other: str, place: int, shift: int) -> int:
    """The first place from ``place`` on at which ``one`` ends or differs from ``other`` moved by ``shift``."""
    step = 1
    while step:
        part = one[place : place + step]
        if len(part) == step and other.startswith(part, place + shift):
            place, step = place + step, 2 * step
        else:
            step //= 2
    return place


def _select_anchors(ring: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the strings that begin at a ring's first ``length`` places, those of least hash: hash and first place."""
    hashes = _splitmix_hash(np.ndarray(length, "<u8", ring, strides=1))
    ranked = np.sort(hashes >> 32 << 32 | np.arange(length, dtype=np.uint64))
    is_first = np.ones(length, bool)
    is_first[1:] = (ranked[1:] ^ ranked[:-1]) >= 2**32
    places = (ranked[is_first][:NUM_ANCHORS] % 2**32).astype(np.int64)
    return hashes[places], places


def _splitmix_hash(numbers: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number, with the multipliers of SplitMix64."""
    numbers = numbers * np.uint64(0xBF58476D1CE4E5B9)
    return (numbers ^ numbers >> 32) * np.uint64(0x94D049BB133111EB)


def _bigram_histogram(text: bytes) -> np.ndarray:
    """How many pairs of neighbouring characters fall into each bin."""
    symbols = text_to_symbols(text).astype(np.uint16)
    return np.bincount(
        (symbols[:-1] * 185 + symbols[1:] * 5) % PAIR_BINS, minlength=PAIR_BINS
    )
