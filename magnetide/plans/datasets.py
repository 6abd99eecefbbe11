"""Chronological splits of the master table and their summary statistics."""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_divide, when

from magnetide.domain import FEATURES, LABEL, SERIES_KEY, SERIES_HOUR_KEY
from magnetide.functions.columns import clip
from magnetide.operators.ordering import SplitPoint, find_split_points, with_time_index
from magnetide.operators.rows import fill_constant
from magnetide.operators.sketches import build_quantile_sketch
from magnetide.session import create_local_dataframe

TRAIN_SHARE = Fraction(4, 5)


def chronological_split(
    df: DataFrame, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Add ``row_index`` (ordered by time, then series) and ``split``. Exactly the first ``train_share`` is ``train``."""
    train_size_expr = (
        f"row_total * {train_share.numerator} DIV {train_share.denominator}"
    )
    indexed_df = with_time_index(df, tiebreak=SERIES_KEY)
    return indexed_df.selectExpr(
        "*", f"if(row_index < {train_size_expr}, 'train', 'test') AS split"
    ).drop("row_total")


class Timeline:
    """Splits a stored master table using the same ordering as ``chronological_split``.

    Rows are assigned by comparing them with the key at each split point, which avoids indexing or
    shuffling the wide rows.
    """

    def __init__(self, master: DataFrame, train_share: Fraction = TRAIN_SHARE):
        self.master = master
        self.train_share = train_share

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self.master.count()

    def train_size(self, row_count: int) -> int:
        """Return the number of training rows in a dataset of ``row_count`` rows."""
        return int(row_count * self.train_share)

    def cuts(self, *counts: int) -> list[SplitPoint]:
        """Return, for each count, the split point preceded by that many rows."""
        return find_split_points(self.master, counts, tiebreak=SERIES_KEY)

    def split(self) -> DataFrame:
        """Return the table with a ``split`` column of ``train`` or ``test``."""
        (test_start,) = self.cuts(self.train_size(self.size))
        return self.master.withColumn(
            "split", when(test_start.ahead, "train").otherwise("test")
        )

    def split_with_validation(self) -> DataFrame:
        """Like ``split``, but split the training rows again and mark the later ones as ``validation``."""
        train_validation_size = self.train_size(self.size)
        validation_start, test_start = self.cuts(
            self.train_size(train_validation_size), train_validation_size
        )
        split_name = (
            when(validation_start.ahead, "train")
            .when(test_start.ahead, "validation")
            .otherwise("test")
        )
        return self.master.withColumn("split", split_name)


def select_features_and_label(
    master: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the key, the features and the chosen target as ``label``, excluding Kp and the other targets."""
    return master.selectExpr(*SERIES_HOUR_KEY, *features, f"{label} AS label")


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a class-balancing ``weight``: the majority class count divided by the count of the row's class."""
    class_counts = df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    weights = lit(
        [max(class_counts) / count if count else 0.0 for count in class_counts]
    )
    return df.withColumn("weight", weights[col("label")])


def build_training_matrix(split_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the features, label and class weight of the training rows."""
    return with_class_weights(
        select_features_and_label(split_df.filter("split = 'train'"), label)
    )


def dataset_summary(
    split_df: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the size, storm rate and time range for ``all``, ``train`` and ``test``, including empty splits."""
    totals = (
        split_df.selectExpr(
            "explode(array(split, 'all')) AS split",
            *SERIES_HOUR_KEY,
            f"{label} AS label",
        )
        .groupBy("split")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("series_id").alias("series_count"),
            F.sum("label").alias("storm_count"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    split_names_df = create_local_dataframe(
        split_df.sparkSession,
        [{"split": name} for name in ("all", "train", "test")],
        "split string",
    )
    return fill_constant(
        split_names_df.join(totals, "split", "left"),
        ["row_count", "series_count", "storm_count"],
    ).selectExpr(
        "split",
        "row_count",
        "series_count",
        f"{len(features)} AS feature_count",
        "storm_count",
        # Round half up with integer arithmetic to avoid floating-point error on ties.
        "(20000 * storm_count + row_count) DIV nullif(2 * row_count, 0) / 10000 AS storm_rate",
        "first_time",
        "last_time",
    )


def compute_feature_drift(
    split_df: DataFrame, features: Sequence[str] = FEATURES, points: int = 250
) -> DataFrame:
    """Compute each feature's exact train and test means, and its Kolmogorov-Smirnov distance to within ``1.5 / points``."""
    feature_window = Window.partitionBy("measure")

    def sum_for_split(split_name: str, column: str) -> Column:
        return F.sum(when(col("split") == split_name, col(column)).otherwise(0))

    def cdf_for_split(split_name: str) -> Column:
        weight = sum_for_split(split_name, "weight")
        return try_divide(
            weight.over(feature_window.orderBy("value")), weight.over(feature_window)
        )

    def mean_for_split(split_name: str) -> Column:
        return try_divide(
            sum_for_split(split_name, "mass"), sum_for_split(split_name, "weight")
        ).alias(f"{split_name}_mean")

    drift_df = (
        build_quantile_sketch(split_df, features, keys=["split"], points=points)
        .withColumn("distance", F.abs(cdf_for_split("train") - cdf_for_split("test")))
        .groupBy(col("measure").alias("feature"))
        .agg(
            mean_for_split("train"),
            mean_for_split("test"),
            clip(F.max("distance"), 0.0, 1.0).alias("ks_distance"),
        )
    )
    feature_names_df = create_local_dataframe(
        split_df.sparkSession,
        [{"feature": name} for name in features],
        "feature string",
    )
    return feature_names_df.join(drift_df, "feature", "left")
