"""Classifier metrics for any DataFrame with ``label`` (0 or 1) and ``prob``, grouped by ``keys``.

Rank-based metrics aggregate to one row per distinct score and bucket those rows by score range, so
neither a skewed key nor a heavily tied score is ranked in a single task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    percentile_approx,
    stack,
    struct,
    try_divide,
    zeroifnull,
)

from magnetide.domain import ALERT_THRESHOLD, SWEEP_THRESHOLDS, TARGET_RECALL
from magnetide.functions.columns import clip, safe_divide, preceding_window
from magnetide.functions.risk import should_alert, bucketize
from magnetide.operators.isotonic import fit_isotonic_rates
from magnetide.operators.ordering import QuantileBuckets, with_running_totals
from magnetide.operators.sketches import build_quantile_sketch
from magnetide.session import materialize

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def filter_valid_scores(holdout_scores: DataFrame) -> DataFrame:
    """Return the holdout rows with a label of 0 or 1 and a score between 0 and 1."""
    valid_df = holdout_scores.filter("storm IN (0, 1) AND prob >= 0 AND prob <= 1")
    return valid_df.select("run_name", col("storm").alias("label"), "prob")


def confusion_counts(is_alert: Column) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``. Empty cells are 0."""
    is_storm = col("label") == 1
    conditions = (
        ~is_storm & ~is_alert,
        ~is_storm & is_alert,
        is_storm & ~is_alert,
        is_storm & is_alert,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions, strict=True)
    ]


def precision_and_recall() -> dict[str, Column]:
    """Return ``precision`` and ``recall`` expressions for the storm class, based on each row's confusion counts."""
    _, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    return {"precision": safe_divide(tp, tp + fp), "recall": safe_divide(tp, tp + fn)}


def brier_score() -> Column:
    """Return the ``brier`` aggregate expression: the mean squared error of the probabilities."""
    error = col("prob") - col("label")
    return avg(error * error).alias("brier")


def classify(
    scores: DataFrame,
    threshold: float | None = ALERT_THRESHOLD,
    output_col: str = "predicted",
) -> DataFrame:
    """Add a prediction column: 1 where ``prob`` is at least the threshold, else 0; null if the threshold is None."""
    return scores.withColumn(output_col, should_alert("prob", threshold).cast("int"))


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute the four confusion counts at one threshold."""
    return scores.groupBy(*keys).agg(*confusion_counts(should_alert("prob", threshold)))


def classification_report(
    scores: DataFrame, keys: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    negatives = tn + fp
    positives = fn + tp
    total = tn + fp + fn + tp
    negative_metrics = (
        safe_divide(tn, tn + fn),
        safe_divide(tn, negatives),
        safe_divide(2 * tn, 2 * tn + fp + fn),
    )
    positive_metrics = (
        safe_divide(tp, tp + fp),
        safe_divide(tp, positives),
        safe_divide(2 * tp, 2 * tp + fp + fn),
    )
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    entries = [
        ("0", *negative_metrics, negatives),
        ("1", *positive_metrics, positives),
        ("accuracy", None, None, safe_divide(tn + tp, total), total),
        ("macro avg", *((neg + pos) / 2 for neg, pos in metric_pairs), total),
        (
            "weighted avg",
            *(
                safe_divide(neg * negatives + pos * positives, total)
                for neg, pos in metric_pairs
            ),
            total,
        ),
    ]
    report_rows = stack(
        lit(len(entries)), *(lit(cell) for entry in entries for cell in entry)
    )
    counts = confusion_matrix(scores, keys, threshold)
    return counts.select(
        *keys, report_rows.alias("entry", "precision", "recall", "f1", "support")
    )


def skill_scores(
    scores: DataFrame, keys: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute forecast skill scores: 1 is perfect, 0 is no better than chance, null is undefined.

    Storms are rare, so a model that never alerts already has high accuracy. The true skill statistic and the
    Heidke skill score compare the alerts with random guessing; the Brier skill score compares the
    probabilities with always predicting the base rate.
    """
    tn, fp, fn, tp = (col(name).cast("double") for name in CONFUSION_COLUMNS)
    storm_rate = (fn + tp) / (tn + fp + fn + tp)
    totals = scores.groupBy(*keys).agg(
        *confusion_counts(should_alert("prob", threshold)), brier_score()
    )
    return totals.filter("brier IS NOT NULL").select(
        *keys,
        (try_divide(tp, fn + tp) - try_divide(fp, tn + fp)).alias("true_skill"),
        try_divide(
            2 * (tp * tn - fp * fn), (tp + fn) * (fn + tn) + (tp + fp) * (fp + tn)
        ).alias("heidke_skill"),
        (1 - try_divide("brier", storm_rate * (1 - storm_rate))).alias("brier_skill"),
    )


def threshold_sweep(
    scores: DataFrame,
    keys: Sequence[str] = (),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and recall at each threshold in a single scan."""
    return (
        scores.withColumn(
            "threshold", explode(lit([float(threshold) for threshold in thresholds]))
        )
        .groupBy(*keys, "threshold")
        .agg(*confusion_counts(should_alert("prob", col("threshold"))))
        .withColumn("recall", precision_and_recall()["recall"])
    )


def reliability_table(
    scores: DataFrame, keys: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare predicted probability with the observed storm rate in equal-width probability bins."""
    bin_index = bucketize("prob", [step / bins for step in range(1, bins)], range(bins))
    return scores.groupBy(*keys, bin_index.alias("bin")).agg(
        count("*").alias("row_count"),
        avg("prob").alias("mean_prob"),
        avg("label").alias("storm_rate"),
        brier_score(),
    )


def roc_auc(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as 0.5. The AUC is null if either class is missing."""
    return _compute_auc(_bucket_score_counts(scores, keys), keys)


def approx_roc_auc(
    scores: DataFrame, keys: Sequence[str] = (), points: int = 500
) -> DataFrame:
    """Estimate ROC AUC to within ``1.5 / points`` in a single scan, using per-class quantile sketches."""
    sketch = build_quantile_sketch(
        scores, ["prob"], keys=[*keys, "label"], points=points
    )
    counts = _aggregate_by_score(
        sketch.withColumnRenamed("value", "prob"), keys, col("weight")
    )
    return _compute_auc(counts.withColumn("_bucket", lit(0)), keys).withColumnRenamed(
        "auc", "auc_estimate"
    )


def precision_recall_curve(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision and recall with each distinct score as the ``threshold``."""
    cumulative_df = with_running_totals(
        _bucket_score_counts(scores, keys),
        ["storms", "calms"],
        keys=keys,
        bucket="_bucket",
        order=["prob"],
    )
    counts = cumulative_df.select(
        *keys,
        col("prob").alias("threshold"),
        col("calms_before").alias("tn"),
        (col("calms_total") - col("calms_before")).alias("fp"),
        col("storms_before").alias("fn"),
        (col("storms_total") - col("storms_before")).alias("tp"),
    )
    return counts.withColumns(precision_and_recall())


def tune_threshold(
    scores: DataFrame, keys: Sequence[str] = (), target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Find the highest-precision threshold that meets the target recall (lowest on ties). Omits groups without storms."""
    # Compare as integers so that a recall of exactly 9/10 meets a target of 0.9.
    target = Fraction(str(target_recall))
    tp = col("tp")
    fn = col("fn")
    ranking_key = struct("precision", -col("threshold"))
    return (
        precision_recall_curve(scores, keys)
        .filter((tp > 0) & (tp * target.denominator >= (tp + fn) * target.numerator))
        .groupBy(*keys)
        .agg(
            max_by(
                struct("threshold", "precision", "recall", *CONFUSION_COLUMNS),
                ranking_key,
            ).alias("best")
        )
        .filter("best IS NOT NULL")
        .select(*keys, "best.*")
    )


def approx_recall_threshold(
    scores: DataFrame,
    keys: Sequence[str],
    target_recall: float = TARGET_RECALL,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find a threshold whose recall meets the target and, barring ties, exceeds it by at most ``tolerance``.

    To avoid a sort, it is estimated from a quantile sketch of the storm scores; a second scan computes its exact metrics.
    """
    approx_threshold = percentile_approx(
        "prob", max(1 - target_recall - tolerance / 2, 0.0), round(50 / tolerance)
    )
    thresholds_df = (
        scores.filter("label = 1")
        .groupBy(*keys)
        .agg(count("*").alias("positives"), approx_threshold.alias("threshold"))
    )
    return (
        scores.join(materialize(thresholds_df, "thresholds"), list(keys))
        .filter("prob >= threshold")
        .groupBy(*keys, "positives", "threshold")
        .agg(
            expr("sum(label) / positives AS recall"),
            expr("count_if(label = 0) AS false_alarms"),
        )
    )


def isotonic_calibration(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a non-decreasing isotonic regression and return the ``calibrated`` storm rate for each distinct score."""
    counts = _aggregate_by_score(scores, keys).withColumn(
        "row_count", col("storms") + col("calms")
    )
    fitted_df = fit_isotonic_rates(
        counts,
        QuantileBuckets(scores, "prob"),
        hits="storms",
        trials="row_count",
        keys=keys,
    )
    return fitted_df.select(*keys, "prob", "row_count", col("rate").alias("calibrated"))


def _aggregate_by_score(
    scores: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    label = col("label")
    return scores.groupBy(*keys, "prob").agg(
        F.sum(label * weight).alias("storms"),
        F.sum((1 - label) * weight).alias("calms"),
    )


def _bucket_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the positives and negatives at each distinct score, and assign the score to a quantile bucket."""
    return QuantileBuckets(scores, "prob").assign(
        _aggregate_by_score(scores, keys), "_bucket"
    )


def _compute_auc(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC by counting concordant positive-negative pairs, first within each bucket and then across buckets."""

    def count_concordant_pairs(
        partial_counts: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding_negatives = zeroifnull(
            F.sum("calms").over(preceding_window(group_cols, order_col))
        ).cast("double")
        return (
            partial_counts.withColumn(
                "wins", col("wins") + col("storms") * preceding_negatives
            )
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in ("storms", "calms", "wins")))
        )

    ties_df = counts.withColumn("wins", col("storms") / 2 * col("calms"))
    return count_concordant_pairs(
        count_concordant_pairs(ties_df, [*keys, "_bucket"], "prob"), keys, "_bucket"
    ).select(
        *keys,
        F.round("storms").cast("long").alias("positives"),
        F.round("calms").cast("long").alias("negatives"),
        clip(
            try_divide("wins", col("storms").cast("double") * col("calms")), 0.0, 1.0
        ).alias("auc"),
    )
