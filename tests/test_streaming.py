"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatbook.sources.keyed import KeyedTable
from beatbook.sources.tables import table_path
from beatbook.streaming import counts, ingest, models
from beatbook.streaming.runner import STATE_SETTINGS
from tests.awkward import HEADER
from tests.helpers import crash_before_commit, to_sorted_rows

STATE_PARTITIONS = 3

# Maps each reference query to its streaming job and input tables; "*" marks the input that arrives incrementally.
STREAMS = {
    "stream_csv_ingest": (ingest.stream_ingest, "*incident_lines"),
    "stream_hour_bin_counts": (counts.stream_hour_bins, "*incident_feed"),
    "stream_top_addresses": (counts.stream_top_points, "*incident_feed"),
    "stream_resolution_counts": (counts.stream_resolutions, "*incident_feed"),
    "stream_model_error_monitor": (counts.stream_model_errors, "*prediction_log"),
    "stream_rule_confidence": (models.stream_rules, "incidents", "*incident_feed"),
    "stream_score_incidents": (
        models.stream_scores,
        "*incident_feed",
        "encoded_lines",
        "code_book",
    ),
    "stream_gaussian_refit": (models.stream_refit, "*encoded_lines"),
}


def with_crash_before_commit(job):
    """Return a copy of ``job`` that fails after saving a micro-batch but before Spark commits it."""

    def save_then_fail(batch, version):
        job.save(batch, version)
        raise RuntimeError("stopped")

    return replace(job, save=save_then_fail)


def test_running_stream_ingests_new_csv_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    record = "2024-01-01 10:00:00,THEFT,,,,,,,"
    input_dir.mkdir()
    job = ingest.stream_ingest(spark, str(input_dir), output)
    query = job.start(every="100 milliseconds", state_partitions=STATE_PARTITIONS)
    try:
        for name, lines in {
            "a.csv": [HEADER, record, "", record],
            "b.csv": [HEADER, "broken", record],
        }.items():
            (tmp_path / name).write_text("\n".join(lines))
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [(Path(row[0]).name, *row[1:3]) for row in to_sorted_rows(job.read())] == [
        ("a.csv", 2, 0),
        ("b.csv", 1, 1),
    ]
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(
        "line_id", "line_no", "line", "reason"
    )
    assert to_sorted_rows(quarantined_df) == [(6, 2, "broken", "bad_fields")]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/incidents").select("line_id")
    ) == [(2,), (4,), (7,)]


def test_malformed_numeric_lines_are_traceable_across_restarts(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("a.txt", "b.txt"):
        (input_dir / name).write_text("1, 2, 3, 4, 5\nbroken\n")
        with crash_before_commit("quarantine/"):
            models.stream_refit(spark, str(input_dir), output).catch_up(
                STATE_PARTITIONS
            )
        model = models.stream_refit(spark, str(input_dir), output).catch_up(
            STATE_PARTITIONS
        )
    quarantined = to_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").select(
            "line_id", "file_name", "line_no"
        )
    )
    assert [
        (line_id, Path(name).name, line_no) for line_id, name, line_no in quarantined
    ] == [
        (2, "a.txt", 2),
        (4, "b.txt", 2),
    ]
    assert model.first().records == 2


def test_state_store_uses_requested_partition_count(spark, awkward_warehouse, output):
    counts.stream_hour_bins(
        spark, table_path(awkward_warehouse, "incident_feed"), output
    ).catch_up(state_partitions=2)
    assert {path.name for path in Path(output).glob("checkpoint/state/0/[0-9]*")} == {
        "0",
        "1",
    }


def test_refit_counts_malformed_lines_and_restores_session_config(
    spark, awkward_warehouse, output
):
    models.stream_refit(
        spark, table_path(awkward_warehouse, "encoded_lines"), output
    ).catch_up(STATE_PARTITIONS)
    counts_df = KeyedTable(
        spark, f"{output}/quarantine_counts", "reason string, count bigint", ["reason"]
    ).read()
    assert to_sorted_rows(counts_df) == [("bad_fields", 4), ("bad_number", 7)]
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )
