"""Operators that turn raw text into training data for language models. See README.md in this directory.

Every operator accepts full documents of any length and returns an empty result for empty input.
Each function documents how it handles nulls, ties, duplicate rows and extra columns.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
