"""Normalize prompt, instruction and message records into canonical turns using schema fingerprints.

A record's nested field paths, such as ``messages[].role``, are hashed into a fingerprint, and the
fingerprint selects a :class:`Layout`. Layouts are declarative field mappings, so supporting a
new dataset only requires a new layout entry.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType

from beatbook.core.frames import with_expensive_columns

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """Field mapping for a single turn with a fixed ``role``.

    Non-empty texts at ``paths`` are joined with blank lines. No turn is emitted if all paths are missing.
    """

    role: str
    paths: tuple[str, ...]

    def read(self, record: Column) -> Column:
        texts = [_extract_text(record, path) for path in self.paths]
        joined = concat_ws("\n\n", *(nullif(text, lit("")) for text in texts))
        return when(
            coalesce(*texts).isNotNull(), array(_build_turn(lit(self.role), joined))
        ).otherwise(array())


@dataclass(frozen=True)
class Turns:
    """Field mapping that emits one turn per element of the array at ``path``.

    Each turn uses the first non-null field in ``texts`` and the ``role`` field, optionally mapped by ``renamed``.
    """

    path: str
    role: str
    texts: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def read(self, record: Column) -> Column:
        def parse_turn(item: Column) -> Column:
            role = _extract_text(item, self.role)
            if self.renamed:
                role = coalesce(try_element_at(_literal_map(self.renamed), role), role)
            return _build_turn(
                role, coalesce(*(_extract_text(item, path) for path in self.texts))
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record schema, defined by the ``parts`` that produce its turns and its ``optional`` field paths."""

    name: str
    parts: tuple[Turn | Turns, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {*self.optional, *chain.from_iterable(part.paths for part in self.parts)}

    def fingerprints(self) -> Iterator[str]:
        """Yield a schema fingerprint for each subset of the optional paths."""
        for count in range(len(self.optional) + 1):
            for missing in combinations(self.optional, count):
                yield compute_schema_fingerprint(self.paths - set(missing))


_SYSTEM = Turn("system", ("system",))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_CONTENT_PATHS = ("content", "content[].text")


def _build_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (_SYSTEM, Turn("user", prompt_paths), Turn("assistant", (response_path,))),
        ("system", *prompt_paths[1:]),
    )


LAYOUTS = (
    Layout("turns", (Turns("turns", "role", ("text",)),), ("turns[].text",)),
    Layout(
        "messages",
        (_SYSTEM, Turns("messages", "role", _CONTENT_PATHS)),
        ("system", "prompt", "messages[].content", "messages[].content[].text"),
    ),
    Layout(
        "from_value",
        (_SYSTEM, Turns("conversations", "from", ("value",), _ROLE_ALIASES)),
        ("system",),
    ),
    Layout(
        "dialog",
        (Turns("dialog.utterances", "speaker.role", ("text",), _ROLE_ALIASES),),
    ),
    _build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
)


def normalize_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``paths``, ``fingerprint``, ``layout`` and canonical ``turns`` for each record.

    The ``record`` column may be a JSON string, variant or struct; other columns are ignored. Null
    fields are treated as missing, and fields not defined by any layout are excluded from the fingerprint.
    Within an array, a missing role or text becomes an empty string. Null, malformed and unmatched
    records are retained with null ``layout`` and ``turns``; their ``paths`` show which fields a new
    layout must cover. If two layouts share a fingerprint, the first takes precedence.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_names = {
        fingerprint: layout.name
        for layout in reversed(layouts)
        for fingerprint in layout.fingerprints()
    }

    input_df = records.select("conv_id", "record")
    parse = {StringType: try_parse_json, VariantType: col}.get(
        type(input_df.schema["record"].dataType)
    )
    parsed_df = with_expensive_columns(
        input_df, {"record": (parse or to_variant_object)("record")}
    )
    paths_df = with_expensive_columns(
        parsed_df, {"paths": field_paths(col("record"), depth)}
    )
    fingerprint = sha2(
        array_join(array_intersect("paths", lit(known_paths)), "\n"), 256
    )
    layout_df = with_expensive_columns(paths_df, {"fingerprint": fingerprint})
    layout_df = layout_df.withColumn(
        "layout", try_element_at(_literal_map(layout_names), col("fingerprint"))
    )

    def extract_turns(layout: Layout) -> Column:
        return when(
            col("layout") == layout.name,
            concat(*(part.read(col("record")) for part in layout.parts)),
        )

    turns = coalesce(*map(extract_turns, layouts)).cast(TURNS_TYPE)
    return with_expensive_columns(layout_df, {"turns": turns}).select(
        "conv_id", "paths", "fingerprint", "layout", "turns"
    )


def records_from_rows(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``record`` per conversation.

    Turns are sorted by ``turn`` (nulls last), with ties broken by role and text. A null role or text
    becomes an empty string, duplicate rows are preserved, and all rows with a null id form one
    conversation. Each conversation is a single training example and must fit in one row.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_rows = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", role, text))
    )
    turns = transform(sorted_rows, lambda row: _build_turn(row["role"], row["text"]))
    return turns_df.groupBy("conv_id").agg(struct(turns.alias("turns")).alias("record"))


def field_paths(record: Column, depth: int) -> Column:
    """Return the sorted paths of a variant's non-null values, up to ``depth`` levels of objects and arrays."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        items = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: build_node(
                    concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(
                items,
                lambda item: build_node(concat_ws("", parent["path"], lit("[]")), item),
            ),
            array(parent),
        )

    nodes = array(build_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    non_null_leaves = F.filter(
        nodes, lambda leaf: leaf["path"].isNotNull() & ~is_variant_null(leaf["value"])
    )
    return sort_array(array_distinct(non_null_leaves["path"]))


def compute_schema_fingerprint(paths: Iterable[str]) -> str:
    """Return the fingerprint of records whose known field paths are exactly ``paths``."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _extract_text(value: Column, path: str) -> Column:
    """Return the text at ``path``, or null if it is an array. Paths through an array concatenate its texts."""
    prefix, array_marker, subpath = path.partition("[].")
    items = try_variant_get(value, f"$.{prefix}", "array<variant>")
    if array_marker:
        return array_join(
            transform(items, lambda item: _extract_text(item, subpath)), ""
        )
    return when(items.isNull(), try_variant_get(value, f"$.{prefix}", "string"))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _literal_map(entries: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items())))
