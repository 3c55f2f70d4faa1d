"""Human-readable reports of predictions from external classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count, count_if, lit, posexplode

from beatbook.core.folders import join_path
from beatbook.core.frames import saved
from beatbook.jobs.intake import read_code_book
from beatbook.operators.evaluation import match_report
from beatbook.sources import reports
from beatbook.sources.tables import read_table


def report_matches(
    spark: SparkSession, prediction_log: str, code_book: str, output: str
) -> DataFrame:
    """Build match reports with category names from logged predictions.

    Writes the ``matches`` table and one text report per model under ``reports``: header, error rate,
    then the cases in order. Large reports are range-partitioned across multiple part files.
    """
    predictions = read_table(spark, prediction_log, "prediction_log")
    matches = saved(
        match_report(predictions, read_code_book(spark, code_book)),
        join_path(output, "matches"),
    )

    error_rate = concat(
        lit(reports.ERROR_RATE_PREFIX),
        (count_if(~col("matched")) / count("*")).cast("string"),
    )
    headers = matches.groupBy("model_name").agg(
        array(lit(reports.PREDICTION_HEADER), error_rate).alias("lines")
    )
    lines = headers.select(
        "model_name",
        lit(0).alias("section"),
        posexplode("lines").alias("position", "line"),
    )
    lines = lines.union(matches.select("model_name", lit(1), "case_id", "report_line"))
    reports.write_reports_by(
        lines.orderBy("model_name", "section", "position"),
        "model_name",
        join_path(output, "reports"),
    )
    return matches
