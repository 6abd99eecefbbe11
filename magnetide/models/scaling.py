"""Feature scaling for MLlib estimators."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, stddev_pop, when


def standardized_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Assemble the columns into a vector, standardized by their mean and population standard deviation in ``df``.

    Constant columns become 0. This differs from MLlib's scaler, which uses the sample standard deviation.
    """
    exploded_df = df.select(
        posexplode(array(*columns).cast("array<double>")).alias("slot", "value")
    )
    stats_df = exploded_df.groupBy("slot").agg(
        avg("value").alias("mean"),
        when(F.min("value") < F.max("value"), stddev_pop("value")).alias("spread"),
    )
    scaled_columns = [lit(0.0)] * len(columns)
    for index, mean, stddev in stats_df.filter("spread > 0").collect():
        scaled_columns[index] = (col(columns[index]) - mean) / stddev
    return array_to_vector(array(*scaled_columns))
