"""Parser for incident CSV exports: one record per line, nine fields, and a header in each file.

Spark's CSV reader silently repairs malformed quoting and does not report why it rejected a line, so
fields are extracted with a regex instead. Every line is assigned exactly one outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from beatbook.core.frames import with_expensive_columns
from beatbook.functions.text import is_blank
from beatbook.sources.quarantine import ACCEPTED, SKIPPED_OUTCOMES, HEADER
from beatbook.sources.tables import INCIDENT_FIELDS, TEXT_FIELDS

MALFORMED_REASONS = ("bad_fields", "bad_ts", "bad_number")

# Matches one field and its trailing comma. Matching stops at the first field with malformed quoting.
FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
COORDINATE_PATTERN = r"\A(?:[+-]?\d++(?:\.\d++)?)?\z"


def parse_exports(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and its nine typed fields, which are valid only for accepted lines.

    Text fields are left for downstream operators to normalize as needed. Without a ``line_no`` column,
    every line is parsed as data and :func:`~beatbook.sources.quarantine.land` identifies the headers later.
    """
    line, fields = col("line"), col("fields")
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    split_df = with_expensive_columns(
        lines,
        {"fields": when(line.contains('"'), regex_fields).otherwise(split(line, ","))},
    )
    raw_values = {
        name: _unquote(get(fields, index)) for index, name in enumerate(INCIDENT_FIELDS)
    }
    parsed_df = with_expensive_columns(
        split_df,
        {
            "ts": when(
                raw_values["ts"].rlike(TIMESTAMP_PATTERN),
                raw_values["ts"].try_cast("timestamp_ntz"),
            )
        },
    )

    is_well_formed = (size(fields) == len(INCIDENT_FIELDS)) & (
        array_join(fields, ",") == line
    )
    outcome = (
        when(col("line_no") == 1 if "line_no" in lines.columns else lit(False), HEADER)
        .when(is_blank(line), "blanks")
        .when(~is_well_formed, "bad_fields")
        .when(col("ts").isNull(), "bad_ts")
        .when(
            ~raw_values["x"].rlike(COORDINATE_PATTERN)
            | ~raw_values["y"].rlike(COORDINATE_PATTERN),
            "bad_number",
        )
        .otherwise(ACCEPTED)
    )
    return with_expensive_columns(parsed_df, {"outcome": outcome}).select(
        *lines.columns,
        "outcome",
        "ts",
        *(raw_values[name].alias(name) for name in TEXT_FIELDS),
        *(raw_values[axis].try_cast("double").alias(axis) for axis in ("x", "y")),
    )


def audit_exports(lines: DataFrame) -> DataFrame:
    """Count the lines of each file in a line table, in ``total`` and by outcome."""
    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in (*SKIPPED_OUTCOMES, *MALFORMED_REASONS, ACCEPTED)
    ]
    return (
        parse_exports(lines)
        .groupBy("file_name")
        .agg(count("*").alias("total"), *outcome_counts)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
