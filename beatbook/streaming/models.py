"""Streaming jobs for incremental model training, scoring and association rule drift monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from beatbook.core.folders import join_path
from beatbook.functions.features import CODE_COLUMNS, CODED_FEATURES, feature_columns
from beatbook.jobs.intake import read_code_book
from beatbook.jobs.numeric_models import predict_gaussian_categories
from beatbook.models import gaussian
from beatbook.operators.counting import count_by_normalized_keys, normalize_text_columns
from beatbook.operators.feed import new_reports
from beatbook.operators.itemsets import BASKET_FIELDS, MIN_SUPPORT, basket
from beatbook.operators.rules import mine_rules, rule_counts
from beatbook.sources.keyed import KeyedTable
from beatbook.sources.lines import read_lines, stream_lines
from beatbook.sources.numeric import MALFORMED, parse_numeric
from beatbook.sources.quarantine import filter_accepted, filter_rejected
from beatbook.sources.tables import read_table, stream_table
from beatbook.sources.versioned import AppendOnlyTable
from beatbook.streaming.ingest import ORIGIN_SCHEMA, LineBatchParser
from beatbook.streaming.runner import StreamJob

RULE_WATCH_SCHEMA = (
    "antecedent array<string>, consequent string, mined_confidence double, fired bigint, confirmed bigint, "
    "live_confidence double"
)
PREDICTION_SCHEMA = "message_id bigint, incident_id bigint, prediction bigint, predicted string, matched boolean"


def stream_refit(spark: SparkSession, dataset: str, output: str) -> StreamJob:
    """Incrementally update the Gaussian ``model`` from new numeric records, without rereading earlier ones.

    Malformed lines are written to ``quarantine``, with file name and line number if they come from
    text files, and are counted by reason in ``quarantine_counts``.
    """
    model = KeyedTable(
        spark, join_path(output, "model"), gaussian.MODEL_SCHEMA, ["label"]
    )
    lines = stream_lines(spark, dataset, "encoded_lines")
    origin_schema = ORIGIN_SCHEMA if "file_name" in lines.columns else "line_id bigint"
    quarantine = AppendOnlyTable(
        spark,
        join_path(output, "quarantine"),
        f"{origin_schema}, line string, reason string",
    )
    reason_counts = KeyedTable(
        spark,
        join_path(output, "quarantine_counts"),
        "reason string, count bigint",
        ["reason"],
    )
    parser = LineBatchParser(spark, output, parse_numeric, MALFORMED)

    def save_batch(batch: DataFrame, version: int) -> None:
        parsed = parser.land(batch, list(CODE_COLUMNS.values()), version)
        model.upsert(
            gaussian.update_gaussian(model.read(), filter_accepted(parsed)), version
        )
        quarantine.append(filter_rejected(parsed, MALFORMED), version)
        reason_counts.add(
            quarantine.read_versions([version]).groupBy("reason").count(),
            "count",
            version,
        )

    return StreamJob(lines, output, save_batch, model.read, stateful=False)


def stream_scores(
    spark: SparkSession, feed: str, dataset: str, code_book: str, output: str
) -> StreamJob:
    """Append each new report's predicted category to ``predictions``, flagging whether it matches the reported one.

    The Gaussian ``model`` is fitted on the numeric dataset only once, before the stream first starts.
    """
    model = KeyedTable(
        spark, join_path(output, "model"), gaussian.MODEL_SCHEMA, ["label"]
    )
    if not model.is_loaded():
        model.load(
            gaussian.fit_gaussian(
                filter_accepted(
                    parse_numeric(read_lines(spark, dataset, "encoded_lines"))
                )
            )
        )
    code_book_df = read_code_book(spark, code_book)
    predictions = AppendOnlyTable(
        spark, join_path(output, "predictions"), PREDICTION_SCHEMA
    )

    def save_batch(batch: DataFrame, version: int) -> None:
        scored = predict_gaussian_categories(batch, model.read(), code_book_df)
        predictions.append(
            scored.withColumn("matched", col("predicted") == col("category")), version
        )

    reports = new_reports(
        stream_table(spark, feed, "incident_feed"),
        "incident_id",
        *feature_columns(CODED_FEATURES),
    )
    return StreamJob(
        normalize_text_columns(reports), output, save_batch, predictions.read
    )


def stream_rules(
    spark: SparkSession,
    incidents: str,
    feed: str,
    output: str,
    min_support: float = MIN_SUPPORT,
) -> StreamJob:
    """Count how often new reports fire and confirm each association rule in the ``rules`` table.

    The rules are mined from the stored incidents only once, before the stream first starts.
    """
    keys = ["antecedent", "consequent"]
    rules_table = KeyedTable(spark, join_path(output, "rules"), RULE_WATCH_SCHEMA, keys)
    if not rules_table.is_loaded():
        mined_rules = mine_rules(read_table(spark, incidents, "incidents"), min_support)
        zero = lit(0).cast("bigint")
        rules_table.load(
            _with_counts(
                mined_rules.withColumnRenamed("confidence", "mined_confidence"),
                zero,
                zero,
            )
        )

    def save_batch(batch: DataFrame, version: int) -> None:
        current_rules = rules_table.read()
        baskets = count_by_normalized_keys(batch, *BASKET_FIELDS).withColumn(
            "items", basket()
        )
        batch_counts = rule_counts(baskets, current_rules).toDF(
            *keys, "now_fired", "now_confirmed"
        )
        fired = col("fired") + col("now_fired")
        confirmed = col("confirmed") + col("now_confirmed")
        rules_table.upsert(
            _with_counts(batch_counts.join(current_rules, keys), fired, confirmed),
            version,
        )

    reports = new_reports(
        stream_table(spark, feed, "incident_feed"), *feature_columns(BASKET_FIELDS)
    )
    return StreamJob(reports, output, save_batch, rules_table.read)


def _with_counts(rules: DataFrame, fired: Column, confirmed: Column) -> DataFrame:
    metrics = {
        "fired": fired,
        "confirmed": confirmed,
        "live_confidence": try_divide(confirmed, fired),
    }
    return rules.withColumns(metrics)
