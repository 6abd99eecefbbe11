"""Evaluation metrics for each model run in the holdout scores table."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.plans import metrics
from magnetide.queries.inputs import Inputs

RUN_KEYS = ("run_name",)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class at the alert threshold, with accuracy and averages."""
    return metrics.classification_report(Inputs(spark, data_dir).scores(), RUN_KEYS)


def skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true skill statistic and the Heidke and Brier skill scores, which account for class imbalance."""
    return metrics.skill_scores(Inputs(spark, data_dir).scores(), RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(Inputs(spark, data_dir).scores(), RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under the ROC curve, within 0.003, without ranking the scores."""
    return metrics.approx_roc_auc(Inputs(spark, data_dir).scores(), RUN_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and recall at the alert threshold and four nearby thresholds."""
    return metrics.threshold_sweep(Inputs(spark, data_dir).scores(), RUN_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    curve_df = metrics.precision_recall_curve(
        Inputs(spark, data_dir).scores(), RUN_KEYS
    )
    return curve_df.select(*RUN_KEYS, "threshold", "tp", "fp", "precision", "recall")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alert threshold that maximizes precision with at least 90% recall."""
    return metrics.tune_threshold(Inputs(spark, data_dir).scores(), RUN_KEYS)


def approx_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an alert threshold with just over 90% recall without building the full precision-recall curve."""
    return metrics.approx_recall_threshold(Inputs(spark, data_dir).scores(), RUN_KEYS)


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed storm rates, since class balancing distorts calibration."""
    return metrics.reliability_table(Inputs(spark, data_dir).scores(), RUN_KEYS)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from scores to observed storm rates, so that risk bands are calibrated."""
    return metrics.isotonic_calibration(Inputs(spark, data_dir).scores(), RUN_KEYS)
