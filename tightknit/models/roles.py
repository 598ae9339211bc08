"""K-means clustering of vertices into structural roles, e.g. leaves, brokers and clique members."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, count, lit, log1p, row_number, stddev_pop

from tightknit.functions.coefficients import lcc_fraction
from tightknit.functions.columns import safe_divide
from tightknit.models.limits import MAX_ITERATIONS, warn_if_unsettled
from tightknit.plans.lookups import balanced_join
from tightknit.plans.scratch import materialize

log = logging.getLogger(__name__)

_POINT_COLUMNS = ["degree", "tc"]
_MAX_KMEANS_ATTEMPTS = 10


def vertex_roles(vertices: DataFrame, num_roles: int = 6, seed: int = 0) -> DataFrame:
    """Add ``role_id`` to a clustering table, based on standardised log degree, log tc and lcc.

    Degree and triangle count determine a vertex's features, so k-means runs on the much smaller
    set of distinct points, each weighted by its vertex count.
    """
    features = [log1p("degree"), log1p("tc"), lcc_fraction()]
    materialized = materialize(vertices)
    # Centring does not affect distances, so scaling by the standard deviation is sufficient.
    stddevs = materialized.agg(*(stddev_pop(feature) for feature in features)).first()
    scaled = array(
        *(
            safe_divide(feature, lit(stddev))
            for feature, stddev in zip(features, stddevs)
        )
    )
    points = materialize(
        materialized.groupBy(*_POINT_COLUMNS).agg(count("*").alias("weight"))
    )
    if points.count() <= num_roles:
        assigned = points.withColumn(
            "role_id", row_number().over(Window.orderBy(*_POINT_COLUMNS)) - 1
        )
    else:
        assigned = _cluster(points, array_to_vector(scaled), num_roles, seed)
    labels = materialize(assigned.select(*_POINT_COLUMNS, "role_id"))
    return balanced_join(materialized, labels, _POINT_COLUMNS).select(
        *vertices.columns, "role_id"
    )


def _cluster(
    points: DataFrame, feature_vector: Column, num_roles: int, seed: int
) -> DataFrame:
    """Run k-means, retrying with a different initialisation if any cluster is empty."""
    features_df = points.withColumn("features", feature_vector)
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_roles,
            weightCol="weight",
            predictionCol="role_id",
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=MAX_ITERATIONS,
        ).fit(features_df)
        warn_if_unsettled("k-means", model.summary.numIter)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_roles:
            break
    else:
        log.warning("a role is still empty after %d starts", _MAX_KMEANS_ATTEMPTS)
    return model.transform(features_df)
