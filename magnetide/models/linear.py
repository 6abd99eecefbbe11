"""Logistic regression for storm prediction, an interpretable baseline for the boosted trees."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from magnetide.models.scaling import standardized_vector
from magnetide.session import create_local_dataframe

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], penalty: float = 0.005
) -> DataFrame:
    """Minimize the weighted mean log loss plus ``penalty`` times the squared coefficients, to convergence.

    Args:
        train_df: Training data with the feature columns, ``label`` and ``weight``.

    Returns:
        Each feature's coefficient on the standardized scale, and the unpenalized ``intercept``.
        The result is empty unless both classes are present.
    """
    spark = train_df.sparkSession
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return create_local_dataframe(spark, [], _COEFFICIENTS_SCHEMA)
    scaled_df = train_df.select(
        standardized_vector(train_df, features).alias("features"), "label", "weight"
    )
    # Double the penalty because MLlib scales its L2 term by 1/2.
    model = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        weightCol="weight",
        maxIter=1000,
        tol=1e-12,
    ).fit(scaled_df)
    terms = zip(
        [*features, "intercept"],
        [*model.coefficients.toArray().tolist(), model.intercept],
        strict=True,
    )
    return create_local_dataframe(
        spark,
        ({"term": term, "coefficient": value} for term, value in terms),
        _COEFFICIENTS_SCHEMA,
    )
