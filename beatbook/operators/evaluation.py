"""Classifier evaluation metrics computed from a prediction log.

A log has ``model_name``, ``case_id``, ``label``, ``prediction`` and ``probabilities``. Rows with the
same model and case are duplicates and count once. A row is evaluated (counted in ``judged``) if it
has both a label and a prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from beatbook.functions.measures import (
    PROBABILITY_FLOOR,
    safe_element_at,
    mode_sort_key,
    log_loss,
    sum_where,
)
from beatbook.operators.counting import counted, summed, count_by_normalized_keys
from beatbook.operators.dictionaries import CodeBook
from beatbook.sources.reports import format_match_line

CALIBRATION_BANDS = 10


def error_rates(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, error rate and the majority-class baseline error per model."""
    label_counts = (
        _deduplicate_log(predictions, "label", "prediction")
        .groupBy("model_name", "label")
        .agg(
            count("*").alias("cases"),
            count(_is_correct()).alias("judged"),
            count_if(_is_correct()).alias("correct"),
        )
    )
    num_evaluated = F.sum("judged")
    num_correct = F.sum("correct")
    return label_counts.groupBy("model_name").agg(
        F.sum("cases").alias("cases"),
        num_evaluated.alias("judged"),
        num_correct.alias("correct"),
        try_divide(num_correct, num_evaluated).alias("accuracy"),
        try_divide(num_evaluated - num_correct, num_evaluated).alias("error_rate"),
        try_divide(num_evaluated - F.max("judged"), num_evaluated).alias(
            "baseline_error"
        ),
    )


def log_losses(predictions: DataFrame) -> DataFrame:
    """Compute each model's clipped log loss over labeled rows. A missing probability counts as 0."""
    probability = coalesce(
        safe_element_at(col("probabilities"), col("label")), lit(0.0)
    )
    cases = _deduplicate_log(predictions.dropna(subset="label"), probability.alias("p"))
    loss = log_loss(col("p"))
    return cases.groupBy("model_name").agg(
        count("*").alias("cases"),
        count_if(col("p") < PROBABILITY_FLOOR).alias("floored"),
        F.sum(loss).alias("total_loss"),
        avg(loss).alias("mean_loss"),
    )


def calibration(predictions: DataFrame, num_bins: int = CALIBRATION_BANDS) -> DataFrame:
    """Compute each model's accuracy, binned by the probability of the predicted class."""
    probability = safe_element_at(col("probabilities"), col("prediction"))
    cases = _deduplicate_log(
        _filter_labeled_predictions(predictions),
        probability.alias("p"),
        _is_correct().alias("right"),
    ).filter(col("p").between(0, 1))
    bin_index = least(floor(col("p") * num_bins), lit(num_bins - 1)).cast("int")
    return cases.groupBy("model_name", bin_index.alias("band")).agg(
        count("*").alias("cases"),
        avg("p").alias("mean_probability"),
        (count_if("right") / count("*")).alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame, codebook: CodeBook) -> DataFrame:
    """Count ``cases`` per model, label and prediction, with their ``share`` of the label's total."""
    label_total = F.sum("cases").over(Window.partitionBy("model_name", "label"))
    cells = _confusion_counts(predictions).withColumn(
        "share", col("cases") / label_total
    )
    return _decode_categories(cells, codebook).select(
        "model_name",
        "label",
        "prediction",
        "true_category",
        "predicted_category",
        "cases",
        "share",
    )


def precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model for each class that appears as a label or prediction."""
    cells = _confusion_counts(predictions).withColumn("right", _is_correct())
    unpivoted = cells.unpivot(
        ["model_name", "cases", "right"], ["label", "prediction"], "role", "code"
    )
    is_label = col("role") == "label"
    counts = unpivoted.groupBy("model_name", "code").agg(
        sum_where(is_label, "cases").alias("actual"),
        sum_where(~is_label, "cases").alias("answered"),
        sum_where(is_label & col("right"), "cases").alias("correct"),
    )
    return counts.withColumns(
        {
            "precision_rate": try_divide("correct", "answered"),
            "recall_rate": try_divide("correct", "actual"),
            "f1": 2 * col("correct") / (col("actual") + col("answered")),
        }
    )


def match_report(predictions: DataFrame, codebook: CodeBook) -> DataFrame:
    """Return each evaluated row with its category names (or codes, if unknown) and a formatted report line."""
    cases = with_category_names(
        _deduplicate_log(
            _filter_labeled_predictions(predictions), "label", "prediction"
        ),
        codebook,
    )
    line = format_match_line(
        _is_correct(), col("true_category"), col("predicted_category")
    )
    return cases.select(
        "model_name",
        "case_id",
        _is_correct().alias("matched"),
        "true_category",
        "predicted_category",
        line.alias("report_line"),
    )


def with_category_names(cases: DataFrame, codebook: CodeBook) -> DataFrame:
    """Add ``true_category`` and ``predicted_category``, falling back to the code if it is not in the codebook."""
    return _decode_categories(cases, codebook).withColumns(
        {
            "true_category": coalesce("true_category", col("label").cast("string")),
            "predicted_category": coalesce(
                "predicted_category", col("prediction").cast("string")
            ),
        }
    )


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compare agreement and accuracy for each pair of models on the cases that both predicted.

    A case has at most one prediction per model. Cases are pre-aggregated by pattern (which models
    predicted, agreed and were correct), so pairs are generated per pattern instead of per case.
    """
    prediction_struct = struct("model_name", "prediction", _is_correct().alias("right"))
    cases = (
        _filter_labeled_predictions(predictions)
        .groupBy("case_id")
        .agg(sort_array(collect_set(prediction_struct)).alias("answers"))
    )
    pattern = transform(
        "answers",
        lambda x: x.withField(
            "prediction", array_position(col("answers.prediction"), x["prediction"])
        ),
    )
    pairs = (
        counted(cases, pattern.alias("pattern"))
        .select("*", posexplode("pattern").alias("place", "a"))
        .withColumn("b", explode(F.slice("pattern", col("place") + 2, size("pattern"))))
    )
    a_correct = col("a.right")
    b_correct = col("b.right")
    counts = pairs.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        F.sum("incidents").alias("cases"),
        sum_where(col("a.prediction") == col("b.prediction")).alias("same_answer"),
        sum_where(a_correct & b_correct).alias("both_right"),
        sum_where(a_correct & ~b_correct).alias("only_a"),
        sum_where(b_correct & ~a_correct).alias("only_b"),
    )
    return counts.withColumn(
        "accuracy_gap", (col("only_a") - col("only_b")) / col("cases")
    )


def baseline_backtest(incidents: DataFrame) -> DataFrame:
    """Backtest predicting the most common category of prior years, for each year after the first.

    ``city_correct`` counts correct predictions from citywide history. ``address_correct`` uses the
    history of the incident's address, falling back to the city if there is none. Each location's
    window partition holds one row per year and category, regardless of its incident count.
    """
    city_key = lit("")
    counts = count_by_normalized_keys(
        incidents, "address", year("ts").alias("ts_year"), "category"
    )
    location_counts = (
        counts.withColumn("place", explode(array("address", city_key)))
        .drop("address")
        .dropna()
    )
    history = summed(location_counts, "place", "ts_year", "category").repartition(
        "place"
    )

    # Running totals never decrease, so the minimum sort key over all prior years identifies the current mode.
    running_total = F.sum("incidents").over(
        Window.partitionBy("place", "category").orderBy("ts_year")
    )
    prior_years_window = (
        Window.partitionBy("place")
        .orderBy("ts_year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prediction = F.min(mode_sort_key("category", "so_far")).over(prior_years_window)[
        "value"
    ]
    scored = history.withColumn("so_far", running_total).withColumn(
        "right", prediction == col("category")
    )

    is_city = col("place") == city_key
    is_correct = col("right")
    category_stats = scored.groupBy("ts_year", "category").agg(
        sum_where(is_city).alias("cases"),
        bool_or(when(is_city, is_correct)).alias("city_right"),
        sum_where(~is_city & is_correct.isNotNull()).alias("with_history"),
        sum_where(~is_city & is_correct).alias("right_by_address"),
    )
    fallback_correct = when(
        col("city_right"), col("cases") - col("with_history")
    ).otherwise(0)
    return (
        category_stats.dropna(subset="city_right")
        .groupBy("ts_year")
        .agg(
            F.sum("cases").alias("cases"),
            sum_where(col("city_right"), "cases").alias("city_correct"),
            F.sum(col("right_by_address") + fallback_correct).alias("address_correct"),
        )
    )


def _is_correct() -> Column:
    return col("label") == col("prediction")


def _filter_labeled_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.dropna(subset=["label", "prediction"])


def _deduplicate_log(predictions: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate after selecting the required columns, so the probability arrays are never shuffled."""
    return predictions.select("model_name", "case_id", *columns).distinct()


def _confusion_counts(predictions: DataFrame) -> DataFrame:
    cases = _deduplicate_log(
        _filter_labeled_predictions(predictions), "label", "prediction"
    )
    return cases.groupBy("model_name", "label", "prediction").agg(
        count("*").alias("cases")
    )


def _decode_categories(cases: DataFrame, codebook: CodeBook) -> DataFrame:
    return codebook.decode(
        codebook.decode(cases, "label", "true_category"),
        "prediction",
        "predicted_category",
    )
