"""Categorical incident features, named as in the encoding dictionaries and models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, month, year

from beatbook.functions.clock import format_hour, pad_two_digits

PLACE_FEATURES = ("hour", "day", "district", "address")
CALENDAR_FEATURES = ("hour", "day", "month", "year", "district")

# Maps each feature to its encoded column in the numeric dataset, in schema order.
CODE_COLUMNS = {
    "hour": "hour_code",
    "day": "day_code",
    "district": "district_code",
    "address": "address_code",
    "category": "label",
}
CODED_FEATURES = tuple(CODE_COLUMNS)
FEATURE_CODES = tuple(CODE_COLUMNS[feature] for feature in PLACE_FEATURES)


def feature_columns(features: Iterable[str]) -> list[Column]:
    """Return the requested features of a stored incident as unnormalized string columns."""
    ts = col("ts")
    derived_cols = {
        "hour": format_hour(ts),
        "month": pad_two_digits(month(ts)),
        "year": year(ts).cast("string"),
        "day": col("day_of_week"),
        "district": col("pd_district"),
    }
    return [
        derived_cols[name].alias(name) if name in derived_cols else col(name)
        for name in features
    ]
