"""Tests for persisted tables under duplicate, out-of-order and interrupted batches."""

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from beatbook.core import folders
from beatbook.core.frames import create_local_df
from beatbook.jobs import upkeep
from beatbook.operators.feed import IDS_PER_RANGE, IncidentStateTable
from beatbook.sources.keyed import KeyedTable, Partitioning
from beatbook.sources.tables import table_path
from tests.helpers import (
    assert_results_equal,
    crash_before_commit,
    run_reference_query,
    get_file_mtimes,
    to_sorted_rows,
    write_warehouse,
)

FEED_JOBS = [
    (upkeep.merge_feed, "merge_feed_into_incidents"),
    (upkeep.refresh_counts, "refresh_frequency_reports"),
    (upkeep.refresh_rules, "refresh_association_rules"),
]


def make_feed_message(number, incident_id, kind="amend", **fields):
    return {
        "message_id": number,
        "incident_id": incident_id,
        "kind": kind,
        "sent_at": datetime(2025, 1, 1),
        **fields,
    }


def get_input_paths(warehouse):
    return table_path(warehouse, "incidents"), table_path(warehouse, "incident_feed")


def test_keyed_table_upserts_match_reference_dict_with_bounded_storage(spark, output):
    schema = "name bigint, n bigint"
    rng = random.Random(0)

    def open_table(partitioning=Partitioning()):
        return KeyedTable(spark, output, schema, ["name"], col("n") > 0, partitioning)

    assert to_sorted_rows(open_table().read()) == [] and not open_table().is_loaded()
    expected = dict.fromkeys([None, *range(99)], 1)
    open_table(Partitioning(parts=2)).load(
        create_local_df(spark, expected.items(), schema)
    )
    for version in range(1, 31):
        keys = rng.sample([None, *range(99)], rng.choice([0, 1, 3, 3, 20]))
        updates = {key: rng.randrange(4) for key in keys}
        if version % 10 == 0:
            with crash_before_commit("manifest"):
                open_table().upsert(
                    create_local_df(
                        spark, [(key, 99) for key in range(version * 3)], schema
                    )
                )
        open_table().upsert(create_local_df(spark, updates.items(), schema))
        expected = {key: n for key, n in (expected | updates).items() if n}
        assert dict(to_sorted_rows(open_table().read())) == expected
        assert dict(to_sorted_rows(open_table().latest_changes())) == updates

    table = open_table()
    stale_df = create_local_df(spark, [(1, 99)], schema)
    with pytest.raises(ValueError, match="at version 30"):
        table.upsert(stale_df, version=2)
    table.upsert(stale_df, version=30)
    table.load(stale_df)
    assert dict(to_sorted_rows(table.read())) == expected
    assert spark.read.parquet(f"{output}/rows").count() <= 3 * 100


@pytest.mark.parametrize(
    "job, table", [(upkeep.merge_feed, "rows"), (upkeep.refresh_counts, "states/rows")]
)
def test_small_batch_reads_and_writes_only_affected_partition(
    spark, tmp_path, empty_warehouse, output, job, table
):
    incidents = [
        {"incident_id": range_index * IDS_PER_RANGE + n, "category": "THEFT"}
        for range_index in range(3)
        for n in range(50)
    ]
    job(
        spark,
        *get_input_paths(write_warehouse(tmp_path / "first", incidents=incidents)),
        output,
    )
    other_partition_files = {
        path: path.read_bytes()
        for path in Path(output, table).glob("part=[02]/*/*.parquet")
    }
    for path in other_partition_files:
        path.write_bytes(b"made unreadable for the test")
    mtimes_before = get_file_mtimes(Path(output, table))

    batch_warehouse = write_warehouse(
        tmp_path / "second",
        incident_feed=[make_feed_message(1, IDS_PER_RANGE, category="BRAWL")],
    )
    job(spark, *get_input_paths(batch_warehouse), output)
    written_files = get_file_mtimes(Path(output, table)).items() - mtimes_before.items()
    assert {
        path.parts[-3:-1] for path, _ in written_files if path.suffix == ".parquet"
    } == {("part=1", "slot=2")}

    for path, content in other_partition_files.items():
        path.write_bytes(content)
    result_rows = to_sorted_rows(job(spark, *get_input_paths(empty_warehouse), output))
    assert (
        other_partition_files
        and sum(bool({"BRAWL", "Brawl"} & set(row)) for row in result_rows) == 1
    )


def test_refresh_rules_adds_rules_for_new_items_and_expires_rules_after_voids(
    spark, tmp_path, output
):
    theft_fields, brawl_fields = (
        {"category": category, "pd_district": "NORTH", "resolution": "NONE"}
        for category in ("THEFT", "BRAWL")
    )
    incidents = [
        {
            "incident_id": n,
            **(theft_fields if n < 2 else brawl_fields if n == 2 else {}),
        }
        for n in range(100)
    ]
    messages = [
        make_feed_message(1, 0, "void"),
        make_feed_message(2, 7, **brawl_fields),
    ]
    warehouse = write_warehouse(
        tmp_path / "in", incidents=incidents, incident_feed=messages
    )
    result_df = upkeep.refresh_rules(spark, *get_input_paths(warehouse), output)
    assert result_df.count() == 6
    assert to_sorted_rows(
        result_df.filter(col("antecedent") == lit(["None", "North"])).drop("antecedent")
    ) == [
        ("Brawl", None, None, None, 2, 2 / 3, pytest.approx(2 / 3 - 2 / 99)),
        ("Theft", 2, 2 / 3, pytest.approx(2 / 3 - 2 / 100), None, None, None),
    ]


@pytest.mark.parametrize("job, name", FEED_JOBS)
def test_feed_jobs_handle_out_of_order_and_duplicate_batches(
    spark, awkward_warehouse, tmp_path, output, job, name
):
    incidents_path = table_path(awkward_warehouse, "incidents")
    feed_path = table_path(awkward_warehouse, "incident_feed")
    input_mtimes = get_file_mtimes(awkward_warehouse)
    messages = pq.read_table(feed_path).sort_by([("sent_at", "descending")])
    for offset in range(0, len(messages), 160):
        pq.write_table(messages.slice(offset, 160), tmp_path / f"{offset}.parquet")
        result_df = job(
            spark, incidents_path, str(tmp_path / f"{offset}.parquet"), output
        )
    assert_results_equal(result_df, run_reference_query(awkward_warehouse, name))
    assert_results_equal(
        job(spark, incidents_path, feed_path, output),
        run_reference_query(awkward_warehouse, name),
    )
    assert get_file_mtimes(awkward_warehouse) == input_mtimes


def test_interrupted_merge_preserves_previous_table_version(
    spark, awkward_warehouse, output
):
    incidents_path = table_path(awkward_warehouse, "incidents")
    feed_path = table_path(awkward_warehouse, "incident_feed")
    with crash_before_commit("manifest-0"):
        upkeep.merge_feed(spark, incidents_path, feed_path, output)
    assert list(Path(output).glob("rows/*/slot=[12]/part-*"))
    assert_results_equal(
        IncidentStateTable(spark, output).incidents().drop("message_id"),
        pq.read_table(incidents_path),
    )
    assert_results_equal(
        upkeep.merge_feed(spark, incidents_path, feed_path, output),
        run_reference_query(awkward_warehouse, FEED_JOBS[0][1]),
    )


def test_merged_incidents_can_be_exported_for_other_jobs(
    spark, awkward_warehouse, tmp_path, output
):
    input_paths = table_path(awkward_warehouse, "incidents"), table_path(
        awkward_warehouse, "incident_feed"
    )
    upkeep.merge_feed(spark, *input_paths, output, export=str(tmp_path))
    exported_df = spark.read.parquet(str(tmp_path / "incidents"))
    assert_results_equal(
        exported_df, run_reference_query(awkward_warehouse, "merge_feed_into_incidents")
    )


def test_refresh_counts_applies_messages_committed_before_crash(
    spark, awkward_warehouse, empty_warehouse, output
):
    incidents_path = table_path(awkward_warehouse, "incidents")
    with crash_before_commit("counts/manifest-0"):
        upkeep.refresh_counts(
            spark,
            incidents_path,
            table_path(awkward_warehouse, "incident_feed"),
            output,
        )
    result_df = upkeep.refresh_counts(
        spark, incidents_path, table_path(empty_warehouse, "incident_feed"), output
    )
    assert_results_equal(
        result_df, run_reference_query(awkward_warehouse, "refresh_frequency_reports")
    )


def test_scratch_dirs_are_created_in_checkpoint_dir_and_removed_on_scope_exit(spark):
    checkpoint_dir = Path(folders.get_checkpoint_dir(spark).removeprefix("file:"))
    unscoped_dir = Path(folders.create_scratch_dir(spark).removeprefix("file:"))
    with folders.scratch_scope():
        scoped_dir = Path(folders.create_scratch_dir(spark).removeprefix("file:"))
        assert scoped_dir.is_dir() and scoped_dir.parent == checkpoint_dir
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(session)
