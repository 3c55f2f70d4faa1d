"""Literals for nested values, such as the parameters of a fitted model."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert lists and dicts to a single ``data_type`` expression that Catalyst constant-folds into a literal."""
    return from_json(lit(json.dumps(value)), data_type)
