"""Dictionary encoding of feature values.

A dictionary is a table of ``feature``, ``code`` and ``term``. It is never collected to the driver,
because the number of addresses grows with the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from beatbook.core.joins import lookup_join, estimate_size_bytes
from beatbook.core.ranking import with_global_row_number
from beatbook.functions.features import (
    CODE_COLUMNS,
    CODED_FEATURES,
    PLACE_FEATURES,
    feature_columns,
)
from beatbook.operators.counting import feature_counts, normalize_text_columns

ENTRY_COLUMNS = ("feature", "code", "term")


def feature_values(
    incidents: DataFrame, features: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and ``features`` for each incident, with free text normalized."""
    return normalize_text_columns(
        incidents.select(*passthrough_cols, *feature_columns(features))
    )


def build_dictionaries(counts: DataFrame) -> DataFrame:
    """Assign zero-based codes to each feature's terms in code-point order."""
    entries = with_global_row_number(
        counts.dropna(), ["term"], "code", section="feature"
    )
    return entries.select("feature", "term", "code", "incidents")


class CodeBook:
    """Encodes and decodes rows with lookup joins. Dictionary sizes are estimated once to choose the join strategy."""

    def __init__(self, entries: DataFrame):
        self.entries = entries.select(*ENTRY_COLUMNS)
        coded_entries = self.entries.filter(col("feature").isin(*CODED_FEATURES))
        size_stats = (
            coded_entries.groupBy("feature")
            .agg(count("*"), estimate_size_bytes(coded_entries))
            .collect()
        )
        self._rows = {feature: row_count for feature, row_count, _ in size_stats}
        self._bytes = {feature: size_bytes for feature, _, size_bytes in size_stats}

    def with_codes(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the code of each normalized feature: the lowest if a term has several, null if it has none."""
        for feature in features:
            codes = (
                self._of(feature)
                .groupBy("term")
                .agg(F.min("code"))
                .toDF(feature, CODE_COLUMNS[feature])
            )
            df = lookup_join(df, codes, [feature], self._bytes.get(feature, 0))
        return df

    def encode(
        self, df: DataFrame, features: Sequence[str] = PLACE_FEATURES
    ) -> DataFrame:
        """Like :meth:`with_codes`, but null and unseen values get the dictionary's size as a fallback code."""
        fallback_codes = {
            CODE_COLUMNS[feature]: self._rows.get(feature, 0) for feature in features
        }
        return self.with_codes(df, features).fillna(fallback_codes)

    def decode(
        self, df: DataFrame, code_col: str, output_col: str, feature: str = "category"
    ) -> DataFrame:
        """Add the term for ``code_col`` as ``output_col``, or null if the code is unknown."""
        terms = self._of(feature).select("code", "term").toDF(code_col, output_col)
        return lookup_join(df, terms, [code_col], self._bytes.get(feature, 0))

    def missing_entries(self, incidents: DataFrame) -> DataFrame:
        """Return new entries for unseen values, with codes starting after each feature's highest code."""
        terms = (
            feature_counts(incidents, CODED_FEATURES).dropna().select("feature", "term")
        )
        unseen_terms = terms.join(self.entries, ["feature", "term"], "left_anti")
        coded_entries = self.entries.filter(col("feature").isin(*CODED_FEATURES))
        next_codes = coded_entries.groupBy("feature").agg(
            (F.max("code") + 1).alias("next_code")
        )
        numbered_terms = with_global_row_number(
            unseen_terms, ["term"], "place", section="feature"
        )
        code = coalesce("next_code", lit(0)) + col("place")
        return numbered_terms.join(broadcast(next_codes), "feature", "left").select(
            "feature", code.alias("code"), "term"
        )

    def _of(self, feature: str) -> DataFrame:
        return self.entries.filter(col("feature") == feature)
