"""Tests for text normalization and line ingestion. Sample lines are synthetic, and many are deliberately malformed."""

import gzip
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from beatbook.core.frames import create_local_df, stage_to_disk
from beatbook.core.session import configured
from beatbook.functions.text import has_text, tidy, word_set
from beatbook.sources.exports import parse_exports
from beatbook.sources.lines import number_lines, read_lines
from beatbook.sources.numeric import parse_numeric
from beatbook.sources.tables import TEXT_FIELDS
from tests.awkward import HEADER, csv_line
from tests.helpers import make_df, to_sorted_rows

EXPECTED_NORMALIZED_TEXT = {
    "FALSE PAPERS/SEALS": "False Papers/seals",
    "41ST AV": "41st Av",
    "O'FARRELL BREAK-IN": "O'farrell Break-in",
    "OF NETS": "of Nets",
    "END OF": "End Of",
    "END OF \t": "End Of",
    "of of of": "of of Of",
    "ROOF OFF OF, X": "Roof Off Of, X",
    'A "QUOTED", DESC': "A Quoted, Desc",
    'A " " B': "A B",
    " CRÊPE  éTAL\r\nØRN\u0085": "Crêpe Étal Ørn",
    "CAFÉ ZERO\u200bWIDTH": "Café Zero\u200bwidth",
    "NONE": "None",
    '" "': None,
    "": None,
    None: None,
}

VALID_LINE_TEMPLATE = "2021-03-14 02:30:00,THEFT,{},Sunday,NORTH,NONE,A ST,-33.5,41"
EXPECTED_PARSE_OUTCOMES = {
    VALID_LINE_TEMPLATE.format("PLAIN"): "accepted",
    VALID_LINE_TEMPLATE.format('"A, ""B"", C"'): "accepted",
    VALID_LINE_TEMPLATE.format('"NO COMMA"'): "accepted",
    VALID_LINE_TEMPLATE.format('6" NAIL'): "accepted",
    VALID_LINE_TEMPLATE.format('"ENDS IN\\"'): "accepted",
    VALID_LINE_TEMPLATE.format('"' + 'LONG, ""TEXT"" ' * 20_000 + '"'): "accepted",
    '"2021-03-14 02:30:00",,,,,,,"+1.50",""': "accepted",
    "": "blanks",
    " \t ": "blanks",
    VALID_LINE_TEMPLATE.format("A, B"): "bad_fields",
    VALID_LINE_TEMPLATE.format(' "A, B"'): "bad_fields",
    VALID_LINE_TEMPLATE.format('"OPEN'): "bad_fields",
    VALID_LINE_TEMPLATE.format('"CLOSED" EARLY'): "bad_fields",
    VALID_LINE_TEMPLATE.format("PLAIN") + ',"': "bad_fields",
    "a,b": "bad_fields",
    HEADER: "bad_ts",
    ",,,,,,,,": "bad_ts",
    "2021-02-29 02:30:00,,,,,,,,": "bad_ts",
    "2021-03-14 24:00:00,,,,,,,,": "bad_ts",
    "2021-03-14 23:59:60,,,,,,,,": "bad_ts",
    "2021-3-14 02:30:00,,,,,,,,": "bad_ts",
    "2021-03-14T02:30:00,,,,,,,,": "bad_ts",
    "2021-03-14 02:30:00.5,,,,,,,NaN,": "bad_ts",
    "2021-03-14 02:30:00,,,,,,,NaN,": "bad_number",
    "2021-03-14 02:30:00,,,,,,,,1e3": "bad_number",
    "2021-03-14 02:30:00,,,,,,,, 1": "bad_number",
    "2021-03-14 02:30:00,,,,,,,,1\n": "bad_number",
}


def apply(spark, column_func, texts):
    df = create_local_df(spark, enumerate(texts), "place int, text string")
    return [
        value
        for _, value in to_sorted_rows(df.select("place", column_func(col("text"))))
    ]


def parse_lines(spark, lines):
    rows = [
        {"line_id": i, "line_no": i + 2, "line": line} for i, line in enumerate(lines)
    ]
    return sorted(
        parse_exports(make_df(spark, "incident_lines", rows)).collect(),
        key=lambda row: row.line_id,
    )


def test_normalization_matches_expected_text(spark):
    assert apply(spark, tidy, EXPECTED_NORMALIZED_TEXT) == list(
        EXPECTED_NORMALIZED_TEXT.values()
    )
    assert apply(spark, tidy, EXPECTED_NORMALIZED_TEXT.values()) == list(
        EXPECTED_NORMALIZED_TEXT.values()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('oOfFéÉñØя1/,"  \t\n ', max_size=12), min_size=60, max_size=60))
def test_normalization_matches_python_reference(spark, texts):
    title_cased = [
        " ".join(word.capitalize() for word in text.replace('"', "").split())
        for text in texts
    ]
    expected = [re.sub(r"(?<!\S)Of(?= )", "of", text) or None for text in title_cased]
    assert apply(spark, tidy, texts) == expected
    assert apply(spark, has_text, texts) == [text is not None for text in expected]


def test_normalization_uses_unicode_title_case_and_is_idempotent(spark):
    title_cased = ["\u01c5ep", "Sse", "Fin"]
    assert (
        apply(spark, tidy, ["\u01c6ep", "\xdfe", "\ufb01n"])
        == title_cased
        == apply(spark, tidy, title_cased)
    )


def test_word_set_splits_on_non_letters(spark):
    assert apply(spark, word_set, ["CRÊPE-stall, crêpe 2nd_of", "42"]) == [
        ["crêpe", "nd", "of", "stall"],
        [],
    ]


def test_parse_exports_assigns_expected_outcomes(spark):
    assert [row.outcome for row in parse_lines(spark, EXPECTED_PARSE_OUTCOMES)] == list(
        EXPECTED_PARSE_OUTCOMES.values()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ ', max_size=5), min_size=6, max_size=6),
        min_size=20,
        max_size=20,
    )
)
def test_quoted_fields_round_trip(spark, records):
    ts = datetime(2021, 3, 14, 2, 30)
    rows = parse_lines(
        spark,
        [
            csv_line({"ts": ts, **dict(zip(TEXT_FIELDS, texts)), "x": -1.25})
            for texts in records
        ],
    )
    assert [[row[name] for name in TEXT_FIELDS] for row in rows] == records
    assert {(row.outcome, row.ts, row.x, row.y) for row in rows} == {
        ("accepted", ts, -1.25, None)
    }


def test_parse_numeric_handles_valid_and_malformed_lines(spark):
    lines = [
        " 19 ,01,  7, 6065, 9 ",
        "",
        "1, 2, 3, 4",
        "1, 2, 3, 4, x",
        "1, 2, 3, 4, 1234567890",
    ]
    lines_df = make_df(
        spark,
        "encoded_lines",
        [{"line_id": i, "line": line} for i, line in enumerate(lines)],
    )
    rows = to_sorted_rows(parse_numeric(lines_df).drop("line"))
    assert rows[0] == (0, "accepted", 19, 1, 7, 6065, 9)
    assert [row[1] for row in rows[1:]] == [
        "bad_fields",
        "bad_fields",
        "bad_number",
        "bad_number",
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_numbering_is_independent_of_file_splits(spark, tmp_path, split_bytes):
    variable_length_lines = [f"a{i}" * (i % 7) for i in range(200)]
    files = {
        "a.csv": variable_length_lines,
        "b c.csv": ["b", "", "c"],
        "d.csv.gz": ["d"],
    }
    for name, lines in files.items():
        content = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        rows = to_sorted_rows(
            number_lines(
                stage_to_disk(read_lines(spark, str(tmp_path), "incident_lines"))
            )
        )

    assert [row[0] for row in rows] == list(range(1, 205))
    assert [row[2:] for row in rows] == [
        entry for lines in files.values() for entry in enumerate(lines, 1)
    ]
    assert len({row[1] for row in rows}) == 3
