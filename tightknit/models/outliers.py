"""Outlier detection for accounts with near-star or near-clique egonets (Akoglu et al., 2010)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, regr_intercept, regr_slope, when

from tightknit.plans.scratch import materialize
from tightknit.plans.totals import with_totals


def egonet_outliers(vertices: DataFrame) -> DataFrame:
    """Return ``vertex, degree, ego_edges, slope, expected_edges, score`` from a clustering table.

    Fits a power law of egonet edge count against degree. ``score`` is the factor by which a vertex
    deviates from the fit. The fit requires at least two distinct degrees.
    """
    egonets = materialize(
        vertices.filter(col("degree") >= 2).select(
            "vertex", "degree", (col("degree") + col("tc")).alias("ego_edges")
        )
    )
    x, y = log("degree"), log("ego_edges")
    fit = egonets.agg(
        when(F.min("degree") < F.max("degree"), regr_slope(y, x)).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
    )
    predicted = col("intercept") + col("slope") * x
    return with_totals(egonets, fit).select(
        *egonets.columns,
        "slope",
        exp(predicted).alias("expected_edges"),
        exp(F.abs(y - predicted)).alias("score"),
    )
