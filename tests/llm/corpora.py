"""Small synthetic corpora and naive reference implementations for computing expected results."""

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beatbook.core.frames import create_local_df

# Column names that the operators use internally or in their output.
CLASHING_NAMES = "key doc row node size first hash rank spans found rest copies repeated vector score turns offset group".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34",
    "ÉCOLE école\xa0École",
    "a\x00b \U0001f600 漢字",
]
EDGE_CASE_TEXTS += ["x" * 5000, "ab " * 3000]


def generate_text(num_words: int, seed: object) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(1, (seed, index))
    return " ".join(words)


def make_documents_df(
    spark, rows: Sequence[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit(name) for name in CLASHING_NAMES if name not in df.columns}
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Assign ids to ``texts`` and the edge-case texts, then append a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(70, "same id")),
        (None, texts[2]),
        (None, generate_text(70, "no id")),
        (None, None),
    ]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def shingles(text: str | None) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def are_near(one: frozenset, other: frozenset) -> bool:
    return bool(one) and 100 * len(one & other) >= 75 * len(one | other)


def component_min_ids(
    ids: Sequence[int | None], items: Sequence, has_edge: Callable
) -> list[int | None]:
    """Return the smallest id in each item's connected component, by comparing all pairs."""
    components = [{i} for i in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if components[i] is not components[j] and has_edge(items[i], items[j]):
            components[i] |= components[j]
            for node in components[j]:
                components[node] = components[i]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def find_repeated_spans(
    texts: Sequence[bytes], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by duplicated windows, by counting all windows."""
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    spans = []
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                covered[start : start + window_size] = b"\1" * window_size
        spans.append([match.span() for match in re.finditer(b"\1+", covered)])
    return spans


def remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text
