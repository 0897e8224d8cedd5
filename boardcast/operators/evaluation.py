"""Forecast evaluation metrics.

Each metric takes a DataFrame of predictions and a ``group_col`` that identifies the model. Delay
metrics read ``risk`` and ``is_late``; the effort metric reads ``effort_days`` and ``actual_days``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions.advice import predicted_late
from boardcast.functions.numbers import zero_if_null
from boardcast.operators.medians import compute_exact_medians
from boardcast.operators.ordering import with_running_totals

CLASS_METRIC_COLUMNS = ("class_precision", "class_recall", "class_f1")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zero_if_null(F.try_divide(numerator, denominator))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 for one class, treating 0/0 as 0."""
    return [
        _safe_divide(tp, tp + fp),
        _safe_divide(tp, tp + fn),
        _safe_divide(2 * tp, 2 * tp + fp + fn),
    ]


def compute_confusion_matrix(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute the confusion matrix counts and the F1 score of the late class."""
    is_late = F.col("is_late") == 1
    is_predicted_late = predicted_late(F.col("risk")) == 1
    counts = predictions.groupBy(group_col).agg(
        F.count_if(~is_late & ~is_predicted_late).alias("tn"),
        F.count_if(~is_late & is_predicted_late).alias("fp"),
        F.count_if(is_late & ~is_predicted_late).alias("fn"),
        F.count_if(is_late & is_predicted_late).alias("tp"),
    )
    _, _, f1 = _class_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.withColumn("f1", f1)


def build_classification_report(predictions: DataFrame, group_col: str) -> DataFrame:
    """Report precision, recall and F1 per class, even if absent, with macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    on_time_metrics = _class_metrics(tn, fn, fp)
    late_metrics = _class_metrics(tp, fp, fn)
    on_time_support, late_support = tn + fp, fn + tp
    total_support = on_time_support + late_support
    macro_avg = [(a + b) / 2 for a, b in zip(on_time_metrics, late_metrics)]
    weighted_avg = [
        (a * on_time_support + b * late_support) / total_support
        for a, b in zip(on_time_metrics, late_metrics)
    ]

    def build_report_row(name: str, metrics: list[Column], support: Column) -> Column:
        metric_cols = (
            metric.alias(column)
            for metric, column in zip(metrics, CLASS_METRIC_COLUMNS)
        )
        return F.struct(
            F.lit(name).alias("line"), *metric_cols, support.alias("support")
        )

    report_rows = F.array(
        build_report_row("on_time", on_time_metrics, on_time_support),
        build_report_row("late", late_metrics, late_support),
        build_report_row("macro", macro_avg, total_support),
        build_report_row("weighted", weighted_avg, total_support),
    )
    accuracy = ((tn + tp) / total_support).alias("accuracy")
    return compute_confusion_matrix(predictions, group_col).select(
        group_col, F.inline(report_rows), accuracy
    )


def compute_risk_distribution(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean, exact median and population standard deviation of the risk scores."""
    moments = predictions.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.avg("risk").alias("mean_risk"),
        F.stddev_pop("risk").alias("std_risk"),
    )
    return moments.join(
        compute_exact_medians(predictions, "risk", group_col), group_col
    ).select(
        group_col,
        "row_count",
        "mean_risk",
        F.col("median").alias("median_risk"),
        "std_risk",
    )


def approximate_risk_quantiles(
    predictions: DataFrame,
    group_col: str,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Approximate risk percentiles in one pass, with a rank error of at most 0.02% of the rows."""
    quantiles = F.percentile_approx("risk", [pct / 100 for pct in percentiles], 5000)
    return (
        predictions.groupBy(group_col)
        .agg(F.count("*").alias("row_count"), quantiles.alias("risk"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(group_col, "row_count", F.inline(F.arrays_zip("pct", "risk")))
        .select(group_col, "pct", "row_count", "risk")
    )


def compute_reliability_curve(
    predictions: DataFrame, group_col: str, num_bins: int = 5
) -> DataFrame:
    """Compare mean predicted risk with the observed late rate in equal-width, right-closed bins."""
    risk_bin = sum(
        (F.col("risk") > edge / num_bins).cast("int") for edge in range(1, num_bins)
    )
    return predictions.groupBy(group_col, risk_bin.alias("risk_bin")).agg(
        F.count("*").alias("row_count"),
        F.avg("risk").alias("mean_risk"),
        F.avg("is_late").alias("observed_rate"),
    )


def compute_ranking_metrics(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score.

    The AUC is the probability that a late task has a higher risk than an on-time task, with ties
    counting as half. It is null unless both classes are present.
    """
    late_count = F.col("late")
    on_time_count = F.col("on_time")
    risk = F.col("risk")
    counts_by_risk = predictions.groupBy(group_col, "risk").agg(
        F.count_if(F.col("is_late") == 1).alias("late"),
        F.count_if(F.col("is_late") == 0).alias("on_time"),
    )
    cumulative_counts = with_running_totals(
        counts_by_risk, {"on_time_so_far": on_time_count}, ["risk"], [group_col]
    )
    u_statistic = F.sum(late_count * (F.col("on_time_so_far") - on_time_count / 2))
    row_count = F.sum(late_count + on_time_count)
    return cumulative_counts.groupBy(group_col).agg(
        row_count.alias("row_count"),
        F.try_divide(
            u_statistic, F.sum(late_count).cast("double") * F.sum(on_time_count)
        ).alias("roc_auc"),
        (
            F.sum(late_count * (1 - risk) ** 2 + on_time_count * risk**2) / row_count
        ).alias("brier_score"),
    )


def effort_error(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean absolute error of the effort estimates, in days."""
    return predictions.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.avg(F.abs(F.col("effort_days") - F.col("actual_days"))).alias("mae_days"),
    )
