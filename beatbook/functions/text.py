"""Text normalization shared by all reports and models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    trim,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# Fast path: most text is Latin-1 without double quotes or unusual whitespace, and matching is cheaper than replacing.
PLAIN_TEXT = r"\A[ !#-~\xa1-\xff]*+\z"


def tidy(text: Column) -> Column:
    """Normalize ``text`` to title case, removing double quotes and extra whitespace. Empty results become null.

    Only whitespace starts a new word ("PAPERS/SEALS" becomes "Papers/seals"), and "of" is
    lowercased unless it is the last word. Normalization is idempotent.
    """
    collapsed = regexp_replace(replace(text, lit('"')), WHITE_SPACE + "+", " ")
    trimmed = trim(
        when(text.rlike(PLAIN_TEXT) & ~text.contains("  "), text).otherwise(collapsed)
    )
    return nullif(replace(initcap(trimmed), lit("Of "), lit("of ")), lit(""))


def has_text(text: Column) -> Column:
    """Check whether ``text`` would be non-empty after normalization. Much cheaper than calling :func:`tidy`."""
    return text.rlike(f'[^"{WHITE_SPACE}]')


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


def word_set(text: Column) -> Column:
    """Tokenize ``text`` into a sorted array of distinct, lowercase alphabetic tokens."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))
    )
