"""Approximate aggregates with stated error, all mergeable map-side.

* distinct keys per group: a theta sketch with 2^14 nominal entries.  A
  theta sketch keeps every hash until it holds more than its nominal entries,
  so counts below 16,384 are exact; above, the relative standard error is
  about 1/sqrt(16384) = 0.8%.
* quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna) with accuracy
  10,000, whose rank error is at most n/10,000; the value returned is always
  one of the inputs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

THETA_LG_NOMINAL = 14
QUANTILE_ACCURACY = 10000


def approx_distinct(rows: DataFrame, key: str, by: Sequence[str],
                    lg_nominal: int = THETA_LG_NOMINAL) -> DataFrame:
    """Estimated distinct non-NULL ``key`` values per group of ``by``."""
    est = F.theta_sketch_estimate(F.theta_sketch_agg(F.col(key), lg_nominal))
    return rows.groupBy(*by).agg(est.cast("bigint").alias("approx_keys"))


def approx_quantiles(rows: DataFrame, col: str, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quantiles of the non-NULL, non-NaN values of ``col``."""
    x = F.col(col)
    vals = rows.where(x.isNotNull() & ~F.isnan(x))
    qs = [float(q) for q in quantiles]
    one = vals.agg(F.percentile_approx(x, qs, accuracy).alias("_v"))
    return one.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                            F.col("_v").alias("value"))))
