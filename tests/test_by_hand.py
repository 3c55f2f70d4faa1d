"""Check queries against hand-computed results to catch bugs shared by a query and its reference SQL."""

from datetime import date, datetime, timedelta
from math import log2

import pytest
from pytest import approx

from beatbook.core.joins import BROADCAST_SETTING
from beatbook.core.session import configured
from beatbook.plans.catalog import queries
from tests.helpers import to_sorted_rows, write_warehouse

ID_COLUMNS = {
    "incidents": "incident_id",
    "unlabeled_incidents": "report_id",
    "prediction_log": "case_id",
}


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables. Row IDs default to the zero-based row index."""

    def run_query(query_name, **tables):
        tables_with_ids = {
            table: [{ID_COLUMNS[table]: i, **row} for i, row in enumerate(rows)]
            for table, rows in tables.items()
        }
        return to_sorted_rows(
            queries()[query_name](
                spark,
                write_warehouse(tmp_path_factory.mktemp("by_hand"), **tables_with_ids),
            )
        )

    return run_query


def make_incident(address, category=None, year=None, **fields):
    return {
        "address": address,
        "category": category,
        "ts": year and datetime(year, 1, 1),
        **fields,
    }


def test_categorical_naive_bayes(answer):
    # Category A has 3 incidents, 2 with an address; B has 2. Labeled rows cover two distinct addresses.
    incidents = [
        make_incident("X", "A"),
        make_incident("x ", "a"),
        make_incident(None, "A"),
        make_incident("X", "B"),
        make_incident("Y", "B"),
        make_incident("Z", None),
    ]
    scores_x = (3 * 3 / 4, 2 * 2 / 4)
    scores_y = (3 * 1 / 4, 2 * 2 / 4)
    assert answer(
        "categorical_naive_bayes",
        incidents=incidents,
        unlabeled_incidents=[
            make_incident("X"),
            make_incident("Y"),
            make_incident("Z"),
        ],
    ) == [
        (0, "A", approx(scores_x[0] / sum(scores_x))),
        (1, "B", approx(scores_y[1] / sum(scores_y))),
        (2, "A", approx(3 / 5)),
    ]


def test_feature_split_gain(answer):
    rows = [
        ("W", "A", "N"),
        ("X", "A", "N"),
        ("Y", "B", "N"),
        ("Z", "B", "S"),
        ("V", None, "E"),
    ]
    incidents = [
        make_incident(address, category, 2020, pd_district=district)
        for address, category, district in rows
    ]
    north_entropy = log2(3) - 2 / 3
    assert answer("feature_split_gain", incidents=incidents) == [
        ("address", 4, 4, approx(0.5), approx(1)),
        ("day", 0, 0, None, None),
        (
            "district",
            4,
            2,
            approx(1 / 2 - 3 / 4 * 4 / 9),
            approx(1 - 3 / 4 * north_entropy),
        ),
        *((feature, 4, 1, 0, 0) for feature in ("hour", "month", "year")),
    ]


def test_feature_drift(answer):
    incidents = [
        make_incident("X", year=2020, pd_district="N"),
        make_incident("X"),
        make_incident("X"),
        make_incident("Y"),
        make_incident(None, day_of_week="Monday"),
    ]
    reports = [
        make_incident("x", year=2025, pd_district="S"),
        make_incident("Z"),
        make_incident("Z"),
        make_incident("W"),
    ]
    assert answer(
        "feature_drift", incidents=incidents, unlabeled_incidents=reports
    ) == [
        ("address", 2, 3, approx((2 / 4 + 1 / 4 + 2 / 4 + 1 / 4) / 2)),
        ("day", 0, 0, None),
        ("district", 1, 1, approx(1)),
        ("hour", 0, 0, approx(0)),
    ]


def test_yearly_baselines_do_not_leak_future_data(answer):
    # After 2020, the citywide baseline predicts B and the baseline for address X predicts A by tie-break.
    # After 2021, the citywide baseline predicts A.
    past_incidents = [
        make_incident("X", "A", 2020),
        make_incident("X", "B", 2020),
        make_incident("Y", "B", 2020),
    ]
    past_incidents += [
        make_incident("X", "A", 2021),
        make_incident("X", "A", 2021),
        make_incident("Y", "A", 2021),
        make_incident(None, "B", 2021),
    ]
    future_incidents = [
        make_incident("New", "A", 2023),
        *[make_incident("X", "B", 2023)] * 9,
    ]
    assert answer("yearly_baseline_backtest", incidents=past_incidents) == [
        (2021, 4, 1, 3)
    ]
    assert answer(
        "yearly_baseline_backtest", incidents=past_incidents + future_incidents
    ) == [(2021, 4, 1, 3), (2023, 10, 1, 1)]


def test_rule_based_category(answer):
    north = {"pd_district": "NORTH"}
    incidents = [
        make_incident("X", "A"),
        make_incident("X", "A"),
        make_incident("X", "B", **north),
        make_incident("Y", "C", **north),
        make_incident("X", None),
    ]
    reports = [
        make_incident("X"),
        make_incident("X", **north),
        make_incident(None, **north),
        make_incident("NORTH"),
        make_incident(None),
    ]
    assert answer(
        "rule_based_category", incidents=incidents, unlabeled_incidents=reports
    ) == [
        (0, "A", approx(2 / 3), 2),
        (1, "B", 1, 1),
        (2, "B", 0.5, 1),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_daily_district_spikes(answer):
    daily_counts_by_district = {
        "On": {0: 28, 28: 3},
        "Under": {0: 29, 28: 3},
        "Quiet": {0: 50, 29: 3},
        "Early": {27: 9},
        "Few": {40: 2},
    }
    incidents = [
        {
            "pd_district": district,
            "ts": datetime(2020, 1, 1, 23) + timedelta(day_offset),
        }
        for district, daily_counts in daily_counts_by_district.items()
        for day_offset, count in daily_counts.items()
        for _ in range(count)
    ]
    assert answer("daily_district_spikes", incidents=incidents) == [
        ("On", date(2020, 1, 29), 3, 28, 3.0),
        ("Quiet", date(2020, 1, 30), 3, 0, None),
    ]


def test_co_reported_categories_ignore_duplicates(answer):
    incidents = [
        make_incident("X", "A", 2020),
        make_incident("X", "B", 2020),
        make_incident("X", "A", 2021),
        make_incident("Y", "C", 2020),
        make_incident(None, "B", 2020),
    ]
    expected = [
        ("A", "B", 1, 0.5, approx(1 / 2 - 1 / 3)),
        ("B", "A", 1, 1.0, approx(1 - 2 / 3)),
    ]
    assert answer("co_reported_categories", incidents=incidents) == expected
    assert (
        answer("co_reported_categories", incidents=incidents + incidents[:1] * 3)
        == expected
    )


@pytest.mark.parametrize("settings", [{}, {BROADCAST_SETTING: "0"}])
def test_co_reported_categories_normalise_text_and_skip_incomplete_rows(
    spark, answer, settings
):
    # Synthetic variations in case, whitespace and quoting.
    complete_rows = [
        make_incident("X", "A", 2020),
        make_incident("x ", ' "a"', 2020),
        make_incident('"X"', "b", 2020),
        make_incident("X", "a", 2021),
    ]
    incomplete_rows = [
        make_incident("Y", None, 2020),
        make_incident("X", '" "', 2020),
        make_incident(" ", "A", 2020),
        make_incident(None, "B", 2020),
        make_incident("X", "C"),
        make_incident(None),
    ]
    incidents = [
        {**row, "incident_id": 0} for row in complete_rows + incomplete_rows
    ] * 2
    with configured(spark, settings):
        assert answer("co_reported_categories", incidents=incidents) == [
            ("A", "B", 1, 0.5, 0),
            ("B", "A", 1, 1, 0),
        ]
        assert answer("co_reported_categories", incidents=incomplete_rows) == []


def test_probability_calibration(answer):
    cases = [
        (1, [0, 1.0]),
        (0, [0.1, 0.9]),
        (1, [0.7, 0.3]),
        (1, [1.0]),
        (1, [0, 1.5]),
        (1, [0, float("nan")]),
    ]
    log_rows = [
        {
            "model_name": "m",
            "label": label,
            "prediction": 1,
            "probabilities": probabilities,
        }
        for label, probabilities in cases
    ]
    log_rows += [{**log_rows[0], "case_id": 0}, {**log_rows[0], "label": None}]
    assert answer("probability_calibration", prediction_log=log_rows) == [
        ("m", 3, 1, 0.3, 1.0),
        ("m", 9, 2, 0.95, 0.5),
    ]


def test_model_pair_comparison_counts_only_cases_predicted_by_both(answer):
    predictions_by_model = {"a": [0, 0, 0, 1, 1, 0, 0], "b": [0, 1, 2, 0, 1, None]}
    log_rows = [
        {"case_id": case_id, "model_name": model, "label": 0, "prediction": prediction}
        for model, predictions in predictions_by_model.items()
        for case_id, prediction in enumerate(predictions)
    ]
    assert answer("model_pair_comparison", prediction_log=log_rows + log_rows[:2]) == [
        ("a", "b", 5, 2, 1, 2, 1, approx(1 / 5))
    ]


def test_address_concentration(answer):
    incidents = [make_incident(address) for address in [*"AAAAABBCDE", None]]
    expected = [(10, 1, 5), (25, 1, 5), (50, 1, 5), (75, 3, 1), (90, 4, 1), (100, 5, 1)]
    assert answer("address_concentration", incidents=incidents) == expected
