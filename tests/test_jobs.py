"""Test batch job outputs and reruns, using CSV files and line tables as input."""

from datetime import datetime
from pathlib import Path

import pytest

from beatbook import cli
from beatbook.jobs import describe, encoding, study
from beatbook.jobs.match_reports import report_matches
from beatbook.plans import ingest
from beatbook.sources.quarantine import quarantine_invalid_rows
from beatbook.sources.tables import table_path
from tests.awkward import HEADER, csv_line
from tests.helpers import (
    query_warehouse,
    assert_results_equal,
    run_reference_query,
    get_file_mtimes,
    read_report_lines,
    to_sorted_rows,
    summary,
)


@pytest.fixture(scope="module")
def export_files(tmp_path_factory, awkward_warehouse):
    """Write the edge-case incident_lines table as CSV files and return their directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    lines_by_file = query_warehouse(
        awkward_warehouse,
        "SELECT file_name, list(line ORDER BY line_no) FROM incident_lines GROUP BY ALL",
    )
    for file_name, lines in to_sorted_rows(lines_by_file):
        (export_dir / file_name).write_text("\n".join(lines) + "\n")
    return str(export_dir)


@pytest.fixture
def four_incidents(tmp_path):
    brawl = {
        "ts": datetime(2024, 1, 1, 22),
        "category": "BRAWL",
        "resolution": "DETAINED, CHARGED",
    }
    theft = {
        "ts": datetime(2024, 1, 1, 1),
        "category": "THEFT",
        "day_of_week": "Sunday",
    }
    location = {"address": "A ST", "x": 1}
    incidents = [
        brawl,
        brawl,
        {**brawl, **location, "y": 3, "resolution": None},
        {**theft, **location, "y": 2},
    ]
    csv_path = tmp_path / "four.csv"
    csv_path.write_text("\n".join([HEADER, *map(csv_line, incidents)]))
    return str(csv_path)


def test_ingest_accounts_for_every_input_line(
    spark, export_files, awkward_warehouse, output
):
    ingested_df = describe.ingest(spark, export_files, output)
    assert_results_equal(
        ingested_df.drop("line_id"),
        run_reference_query(awkward_warehouse, "ingest_incident_csv").drop("line_id"),
    )

    outcome_counts = dict(
        to_sorted_rows(
            query_warehouse(
                awkward_warehouse,
                "SELECT outcome, count(*) FROM export_lines GROUP BY ALL",
            )
        )
    )
    assert summary(output)["lines"] == {
        "total": sum(outcome_counts.values()),
        **outcome_counts,
    }
    invalid_lines = query_warehouse(
        awkward_warehouse,
        "SELECT file_name, line_no, line, outcome FROM export_lines WHERE outcome LIKE 'bad%'",
    )
    quarantined_rows = to_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").drop("line_id")
    )
    assert [
        (Path(file_name).name, *rest) for file_name, *rest in quarantined_rows
    ] == to_sorted_rows(invalid_lines)


@pytest.mark.parametrize(
    "outcomes, expected",
    [
        ([], {"total": 0, "accepted": 0, "bad": 0}),
        (["bad"], {"total": 3, "accepted": 0, "bad": 3}),
        (["accepted"], {"total": 3, "accepted": 3, "bad": 0}),
        (
            ["headers", "bad", "blanks", "accepted"],
            {"total": 12, "accepted": 3, "bad": 3, "blanks": 3, "headers": 3},
        ),
    ],
)
def test_quarantine_preserves_null_and_duplicate_rows(
    spark, output, outcomes, expected
):
    lines = [(None, None), (1, ""), (1, "")]
    input_rows = [(*line, outcome) for line in lines for outcome in outcomes]
    input_df = spark.createDataFrame(
        input_rows, "line_id bigint, line string, outcome string"
    )
    accepted_df, counts = quarantine_invalid_rows(
        input_df, ["line_id", "line"], output, ["bad"]
    )

    assert list(counts.items()) == list(expected.items())
    assert to_sorted_rows(accepted_df) == (lines if "accepted" in outcomes else [])
    assert to_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        row for row in input_rows if "bad" in row
    ]


def test_frequency_reports_overwrite_previous_reports_and_preserve_other_files(
    spark, export_files, four_incidents, output
):
    entries = to_sorted_rows(describe.report_frequencies(spark, export_files, output))
    for report_name in {report for report, *_ in entries}:
        expected = [
            f"{entry}: {count}"
            for report, _, entry, count in entries
            if report == report_name
        ]
        assert read_report_lines(output, "reports", f"report={report_name}") == expected
    Path(output, "notes.txt").write_text("mine")

    describe.report_frequencies(spark, four_incidents, output)
    assert read_report_lines(output, "reports", "report=categories") == [
        "Brawl: 3",
        "Theft: 1",
    ]
    assert read_report_lines(output, "reports", "report=days")[-2:] == [
        "Saturday: 0",
        "Sunday: 1",
    ]
    assert read_report_lines(output, "reports", "report=addresses") == [
        "A St: 1",
        "A St: 1",
    ]
    assert read_report_lines(output, "reports", "report=hours_3") == [
        "0~3: 1",
        "21~24: 3",
    ]
    assert read_report_lines(output, "reports", "report=districts") == []
    assert to_sorted_rows(spark.read.parquet(f"{output}/address_points")) == [
        ("A St", 1, 2, 1),
        ("A St", 1, 3, 1),
    ]
    assert Path(output, "notes.txt").read_text() == "mine"


def test_association_rule_reports(spark, four_incidents, output):
    describe.report_rules(spark, four_incidents, output, min_support=0.5)
    assert read_report_lines(output, "confidence_report") == [
        "{22, Brawl, Detained, Charged}: 2",
        "",
        "conf({Brawl, Detained, Charged}=>{22})=1.0",
        "conf({22, Detained, Charged}=>{Brawl})=1.0",
        "conf({22, Brawl}=>{Detained, Charged})=0.6667",
    ]
    assert read_report_lines(output, "interest_report") == [
        "interest({Brawl, Detained, Charged}=>{22})=0.25",
        "interest({22, Detained, Charged}=>{Brawl})=0.25",
        "interest({22, Brawl}=>{Detained, Charged})=0.1667",
    ]


def test_encode_decode_round_trip(spark, awkward_warehouse, tmp_path, output):
    encoded_rows = to_sorted_rows(
        encoding.encode_exports(
            spark, table_path(awkward_warehouse, "incident_lines"), output
        )
    )
    assert read_report_lines(output, "dataset") == [
        "{1}, {2}, {3}, {4}, {5}".format(*row) for row in encoded_rows
    ]
    assert read_report_lines(output, "dataset_label_first") == [
        "{5}: {1} {2} {3} {4}".format(*row) for row in encoded_rows
    ]

    decoded_df = encoding.decode_dataset(
        spark, f"{output}/dataset", f"{output}/dictionaries", str(tmp_path / "back")
    )
    columns_sql = "line_id, hour, day_of_week, pd_district, address, category"
    records = to_sorted_rows(
        query_warehouse(awkward_warehouse, f"SELECT {columns_sql} FROM export_records")
    )
    assert [row[1:] for row in to_sorted_rows(decoded_df)] == [
        row[1:] for row in records if None not in row
    ]
    incomplete_df = (
        spark.read.parquet(f"{output}/quarantine")
        .where("reason = 'incomplete'")
        .select("line_id")
    )
    assert to_sorted_rows(incomplete_df) == [row[:1] for row in records if None in row]


def test_every_incident_is_encoded_or_rejected(spark, awkward_warehouse, output):
    input_paths = table_path(awkward_warehouse, "incidents"), table_path(
        awkward_warehouse, "code_book"
    )
    encoded_df = encoding.encode_incidents(spark, *input_paths, output).select(
        "incident_id"
    )
    rejected_df = spark.read.parquet(f"{output}/quarantine")
    source_ids = query_warehouse(awkward_warehouse, "SELECT incident_id FROM incidents")
    assert_results_equal(
        encoded_df.union(rejected_df.select("incident_id")), source_ids
    )
    reason_counts = dict(to_sorted_rows(rejected_df.groupBy("reason").count()))
    assert summary(output)["incidents"] == {
        "total": 520,
        "accepted": encoded_df.count(),
        **reason_counts,
    }


def test_splits_report_their_sizes(spark, awkward_warehouse, output):
    encoding.split_exactly(spark, table_path(awkward_warehouse, "incidents"), output)
    assert summary(output) == {"total": 520, "training": 364, "held_out": 156}
    split_df = encoding.split_at_random(
        spark, table_path(awkward_warehouse, "incidents"), output
    )
    assert summary(output)["held_out"] == split_df.where("held_out").count()


def test_writes_one_match_report_per_model(spark, small_warehouse, output):
    input_paths = table_path(small_warehouse, "prediction_log"), table_path(
        small_warehouse, "code_book"
    )
    matches = (
        report_matches(spark, *input_paths, output).toPandas().sort_values("case_id")
    )
    for model, cases in matches.groupby("model_name"):
        header, error_rate_line, *case_lines = read_report_lines(
            output, "reports", f"model_name={model}"
        )
        assert (header, case_lines) == (
            "True Label,  Predicted Label",
            list(cases.report_line),
        )
        assert float(error_rate_line.removeprefix("Test Rate = ")) == pytest.approx(
            1 - cases.matched.mean()
        )


def test_study_resumes_after_a_crash(
    spark, awkward_warehouse, tmp_path, output, monkeypatch
):
    exports_path = table_path(awkward_warehouse, "incident_lines")

    def fail_after_partial_write(parsed, output_dir):
        Path(output_dir, "dataset").mkdir(parents=True)
        Path(output_dir, "dataset", "part-99999.txt").write_text("9, 9, 9, 9, 9\n")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(study, "write_dataset", fail_after_partial_write)
        study.run_study(spark, exports_path, output)
    completed_stage_mtimes = {
        stage: get_file_mtimes(Path(output, stage))
        for stage in ("ingest", "reports", "rules")
    }

    resumed_rows = study.run_study(spark, exports_path, output).collect()
    assert [row.attempt for row in resumed_rows] == [1, 1, 1, 2, 2]
    assert completed_stage_mtimes == {
        stage: get_file_mtimes(Path(output, stage)) for stage in completed_stage_mtimes
    }

    output_mtimes = get_file_mtimes(output)
    assert (
        study.run_study(spark, exports_path, output).collect() == resumed_rows
        and get_file_mtimes(output) == output_mtimes
    )

    with pytest.raises(ValueError, match="other exports"):
        study.run_study(spark, str(tmp_path), output)

    clean_run_output = str(tmp_path / "unbroken")
    study.run_study(spark, exports_path, clean_run_output)
    assert read_report_lines(output, "encode", "dataset") == read_report_lines(
        clean_run_output, "encode", "dataset"
    )
    for table in (
        "ingest/incidents",
        "reports/entries",
        "rules/rules",
        "classify/predictions",
    ):
        assert_results_equal(
            spark.read.parquet(f"{output}/{table}"),
            spark.read.parquet(f"{clean_run_output}/{table}"),
        )


def test_study_stage_row_counts_match_standalone_jobs(spark, small_warehouse):
    jobs = ["ingest_incident_csv", "frequency_reports_job", "association_rules_job"] + [
        "encode_dataset_job"
    ] * 2
    row_counts = [run_reference_query(small_warehouse, job).num_rows for job in jobs]
    expected = zip(
        ["ingest", "reports", "rules", "encode", "classify"],
        row_counts,
        [1, 1, 1, 2, 2],
    )
    assert to_sorted_rows(ingest.resumable_study_run(spark, small_warehouse)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in cli.JOBS | cli.STREAMS)]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: beatbook" in capsys.readouterr().out
