"""Parse and format the numeric dataset: one encoded "hour, day, district, address, label" line per incident."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, get, size, split, when

from beatbook.core.frames import with_expensive_columns
from beatbook.functions.features import CODE_COLUMNS, FEATURE_CODES
from beatbook.sources.quarantine import ACCEPTED

MALFORMED = ("bad_fields", "bad_number")

RECORD_PATTERN = r"\A *+\d{1,9}+ *+(?:, *+\d{1,9}+ *+){4}\z"


def parse_numeric(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and its five codes, which are valid only for accepted lines."""
    line = col("line")
    fields = split(line, ",")
    outcome = (
        when(line.rlike(RECORD_PATTERN), ACCEPTED)
        .when(size(fields) != len(CODE_COLUMNS), "bad_fields")
        .otherwise("bad_number")
    )
    codes = [
        get("fields", index).try_cast("bigint").alias(name)
        for index, name in enumerate(CODE_COLUMNS.values())
    ]
    return with_expensive_columns(lines, {"fields": fields, "outcome": outcome}).select(
        *lines.columns, "outcome", *codes
    )


def format_numeric_line() -> Column:
    """Format an encoded record as "hour, day, district, address, label"."""
    return concat_ws(", ", *CODE_COLUMNS.values())


def format_label_first_line() -> Column:
    """Format an encoded record as "label: hour day district address"."""
    return concat_ws(": ", "label", concat_ws(" ", *FEATURE_CODES))
