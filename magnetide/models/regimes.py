"""K-means clustering of solar-wind regimes, such as slow and dense or fast and hot."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, lit, log

from magnetide.domain import SERIES_HOUR_KEY
from magnetide.models.scaling import standardized_vector
from magnetide.session import materialize

REGIME_MEASUREMENTS = ("flow_speed", "proton_density", "proton_temp", "b_mag")
_ATTEMPTS = 5


def cluster_wind_regimes(
    readings: DataFrame, num_regimes: int = 4, seed: int = 42
) -> DataFrame:
    """Assign a ``regime``, numbered by ascending mean flow speed, to each hour whose four measurements are positive.

    The measurements span orders of magnitude, so they are log-transformed and standardized first. Fewer regimes
    are returned only if there are too few distinct readings; otherwise a missing cluster raises ``RuntimeError``.
    """
    log_columns = {f"log_{name}": log(name) for name in REGIME_MEASUREMENTS}
    valid_df = readings.filter(
        " AND ".join(f"{name} > 0" for name in REGIME_MEASUREMENTS)
    )
    points_df = materialize(
        valid_df.withColumns(log_columns).select(
            *SERIES_HOUR_KEY, "flow_speed", *log_columns
        ),
        "wind-points",
    )
    num_clusters = points_df.select(*log_columns).distinct().limit(num_regimes).count()
    if num_clusters < 2:
        return points_df.select(*SERIES_HOUR_KEY, lit(0).alias("regime"))

    points_df = points_df.withColumn(
        "features", standardized_vector(points_df, list(log_columns))
    )
    # Random initialization can miss a rare point and leave a cluster empty, so each retry uses more init steps.
    for attempt in range(_ATTEMPTS):
        estimator = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=300,
            tol=2e-3,
        )
        clustered_df = estimator.fit(points_df).transform(points_df)
        mean_speeds = (
            clustered_df.groupBy("prediction").agg(avg("flow_speed")).collect()
        )
        if len(mean_speeds) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"K-means found only {len(mean_speeds)} of {num_clusters} regimes in {_ATTEMPTS} attempts."
        )
    clusters_by_speed = lit(
        [cluster for cluster, _ in sorted(mean_speeds, key=lambda row: row[1])]
    )
    regime = array_position(clusters_by_speed, col("prediction")).cast("int") - 1
    return clustered_df.select(*SERIES_HOUR_KEY, regime.alias("regime"))
