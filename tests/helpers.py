"""Test helpers for building small tables, reading job output and comparing results."""

import json
import math
import uuid
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatbook.core.folders import write_file
from beatbook.plans.sql import build_statement, load_statements
from beatbook.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using a warehouse table's schema. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_warehouse(directory, **tables):
    """Write every warehouse table as Parquet. Tables not given in ``tables`` are empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(directory, table_name),
        )
    return str(directory)


def query_warehouse(warehouse, query):
    """Run a DuckDB query against a warehouse. The query may use the library's views."""
    return _run_duckdb(warehouse, build_statement(query))


def run_reference_query(warehouse, query_name):
    """Run the named query's reference SQL in DuckDB."""
    return _run_duckdb(warehouse, load_statements()[query_name])


def _run_duckdb(warehouse, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(table_path(warehouse, table_name))
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result):
    """Convert a DataFrame or Arrow table to tuples, with a sort order that tolerates floating-point noise."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    exact_mask = [not pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row):
        float_keys = [
            repr(value and round(value, 7) or 0)
            for value, is_exact in zip(row, exact_mask)
            if not is_exact
        ]
        return [
            (value is not None, value)
            for value, is_exact in zip(row, exact_mask)
            if is_exact
        ], float_keys

    return sorted(rows, key=sort_key)


def assert_results_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point noise."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _column_types(table):
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def read_report_lines(*path_segments):
    """Read the lines of a text report from its part files."""
    part_files = sorted(Path(*path_segments).glob("part-*"))
    return "".join(part_file.read_text() for part_file in part_files).split("\n")[:-1]


def summary(*path_segments):
    return json.loads(Path(*path_segments, "summary.json").read_text())


def get_file_mtimes(directory):
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages.extend(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )


@contextmanager
def crash_before_commit(location_part):
    """Simulate a crash after a matching table version's rows are written but before they are committed."""

    def failing_write(spark, location, text=""):
        if location_part not in location:
            return write_file(spark, location, text)
        if text:
            write_file(spark, location, text[: len(text) // 2])
        raise RuntimeError("stopped")

    with ExitStack() as patches, pytest.raises(Exception, match="stopped"):
        for module in ("sources.versioned", "sources.keyed", "jobs.saved_models"):
            patches.enter_context(patch(f"beatbook.{module}.write_file", failing_write))
        yield
