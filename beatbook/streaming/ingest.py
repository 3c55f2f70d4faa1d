"""Streaming ingestion of CSV exports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from beatbook.core.folders import join_path
from beatbook.core.frames import repartition_small_scan
from beatbook.operators.counting import normalize_text_columns
from beatbook.sources.exports import MALFORMED_REASONS, parse_exports
from beatbook.sources.lines import stream_lines, with_read_order
from beatbook.sources.quarantine import filter_accepted, land, filter_rejected
from beatbook.sources.tables import INCIDENT_SCHEMA
from beatbook.sources.versioned import AppendOnlyTable
from beatbook.streaming.runner import StreamJob

ORIGIN_SCHEMA = "line_id bigint, file_name string, line_no bigint"


class LineBatchParser:
    """Parses each micro-batch of lines once. For text files, line ids continue from the previous batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        parse: Callable[[DataFrame], DataFrame],
        reasons: Sequence[str],
        has_headers: bool = False,
    ):
        self._totals = AppendOnlyTable(
            spark, join_path(output, "lines_so_far"), "lines bigint"
        )
        self._parse = parse
        self._reasons = reasons
        self._has_headers = has_headers

    def land(self, batch: DataFrame, fields: Sequence[str], version: int) -> DataFrame:
        """Stage a batch and return its ``fields`` and parse outcomes. A replayed batch gets the same ids."""
        offset = (
            self._totals.read_versions([version - 1]).first().lines
            if version > 1
            else 0
        )
        parsed = self._parse(
            repartition_small_scan(batch)
            if "line_id" in batch.columns
            else with_read_order(batch)
        )
        staged = land(
            parsed,
            fields,
            self._reasons,
            has_headers=self._has_headers,
            first_id=offset + 1,
        )
        self._totals.append(staged.agg((count("*") + offset).alias("lines")), version)
        return staged


def stream_ingest(spark: SparkSession, exports: str, output: str) -> StreamJob:
    """Append incoming CSV exports to the ``incidents`` and ``quarantine`` tables.

    The job's result gives the loaded and quarantined line counts and the timestamp range for each file.
    """
    incidents = AppendOnlyTable(
        spark, join_path(output, "incidents"), f"{ORIGIN_SCHEMA}, {INCIDENT_SCHEMA}"
    )
    quarantine = AppendOnlyTable(
        spark,
        join_path(output, "quarantine"),
        f"{ORIGIN_SCHEMA}, line string, reason string",
    )
    parser = LineBatchParser(
        spark, output, parse_exports, MALFORMED_REASONS, has_headers=True
    )

    def save_batch(batch: DataFrame, version: int) -> None:
        parsed = parser.land(batch, incidents.columns, version)
        incidents.append(normalize_text_columns(filter_accepted(parsed)), version)
        quarantine.append(filter_rejected(parsed, MALFORMED_REASONS), version)

    def summarize_files() -> DataFrame:
        lines = incidents.read().unionByName(
            quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            count("ts").alias("loaded"),
            count("reason").alias("quarantined"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    return StreamJob(
        stream_lines(spark, exports, "incident_lines"),
        output,
        save_batch,
        summarize_files,
        stateful=False,
    )
