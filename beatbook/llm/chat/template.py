"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    concat,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    split_part,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from beatbook.core.frames import with_expensive_columns

CHUNK_CHARS = 512


@dataclass(frozen=True)
class Template:
    """Chat template that renders each turn as ``begin``, role, ``separator``, text, ``end``.

    These markers and the ``reserved`` strings are control tokens, which must not appear unescaped in
    a role or text. Escaping inserts a backslash after the token's first character. Tokens that already
    look escaped are escaped again, so the operation is reversible. All other text is unchanged.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        forbidden_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or forbidden_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and must not overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\+") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = replace(rendered_turn, lit(self.begin))
            role, text = (
                split_part(body, lit(self.separator), lit(part)) for part in (1, 2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by the loss spans."""

        def extract_spans(chunks: Column) -> Column:
            def extract_span(span: Column) -> Column:
                first_chunk = floor(span["start"] / CHUNK_CHARS).cast("int")
                offset = span["start"] % CHUNK_CHARS
                span_chunks = F.slice(
                    chunks,
                    first_chunk + 1,
                    ceil((offset + span["length"]) / CHUNK_CHARS).cast("int"),
                )
                return self.unescape(
                    substring(array_join(span_chunks, ""), offset + 1, span["length"])
                )

            return transform(spans, extract_span)

        # Indexing by code point scans from the start of the string, so chunk the text to keep span lookups cheap.
        chunks = regexp_extract_all(formatted, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
        return array_join(transform(array(chunks), extract_spans)[0], "")

    def _openings(self, backslash_pattern: str) -> str:
        """Build a regex matching a control token's first character when ``backslash_pattern`` precedes the rest."""
        patterns = (
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    conversations: DataFrame,
    template: Template = Template(),
    target_role: str = "assistant",
    learn_end: bool = False,
) -> DataFrame:
    """Render each row's ``turns`` and return ``conv_id``, the ``formatted`` text and its ``loss_spans``.

    Each span holds the zero-based ``start`` and ``length``, in code points, of one ``target_role`` text.
    If ``learn_end`` is set, it also covers the end marker. Empty ``turns`` produce an empty string, and
    null ``turns`` produce nulls. A null role or text is treated as empty. Rows are processed
    independently, and other columns are ignored.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
        )
        header = concat(lit(template.begin), role, lit(template.separator))
        body = concat(text, lit(template.end))
        return struct(
            header.alias("head"), body.alias("body"), turn["role"].alias("role")
        )

    def build_loss_span(part: Column, end_offset: Column) -> Column:
        length = F.length(part["body"]) - (0 if learn_end else len(template.end))
        span = struct(
            (end_offset - F.length(part["body"])).alias("start"), length.alias("length")
        )
        return when(part["role"] == target_role, span)

    parts_df = with_expensive_columns(
        conversations.select("conv_id", "turns"),
        {"parts": transform("turns", render_turn)},
    )
    end_offsets = _prefix_sums(
        transform("parts", lambda part: F.length(part["head"]) + F.length(part["body"]))
    )
    return parts_df.select(
        "conv_id",
        array_join(
            transform("parts", lambda part: concat(part["head"], part["body"])), ""
        ).alias("formatted"),
        array_compact(zip_with("parts", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan, doubling the offset at each step."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    return aggregate(
        sequence(lit(0), floor(log2(array_size(values) + 1))), values, scan_step
    )
