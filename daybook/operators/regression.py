"""Ordinary least squares with two predictors, for any number of groups in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predictors whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_plane(
    df: DataFrame, by: Sequence[str], y: Column, u: Column, v: Column
) -> DataFrame:
    """Fit ``y = intercept + u_slope * u + v_slope * v`` per group, skipping rows with null inputs.

    Returns the group keys, ``observations``, the three coefficients and ``rmse``. The last four are
    null where the fit is not unique. Only central moments are shuffled; unlike raw sums of squares
    they remain numerically stable over billions of rows.
    """
    moments = (
        df.select(
            *by,
            *(col.cast("double").alias(name) for name, col in zip("yuv", (y, u, v))),
        )
        .dropna(subset=["y", "u", "v"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("observations"),
            ((F.min("u") < F.max("u")) & (F.min("v") < F.max("v"))).alias("both_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in "yuv"),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in ("uu", "vv", "uv", "uy", "vy", "yy")
            ),
        )
    )
    determinant = "uu * vv - uv * uv"
    has_unique_fit = (
        f"both_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * uu * vv"
    )
    slopes = moments.selectExpr(
        "*",
        f"IF({has_unique_fit}, (uy * vv - vy * uv) / ({determinant}), NULL) AS u_slope",
        f"IF({has_unique_fit}, (vy * uu - uy * uv) / ({determinant}), NULL) AS v_slope",
    )
    residual_variance = "yy - u_slope * uy - v_slope * vy"
    return slopes.select(
        *by,
        "observations",
        F.expr("mean_y - u_slope * mean_u - v_slope * mean_v").alias("intercept"),
        "u_slope",
        "v_slope",
        F.expr(f"IF({residual_variance} < 0, 0, sqrt({residual_variance}))").alias(
            "rmse"
        ),
    )
