"""Two-sample Kolmogorov-Smirnov drift of numeric features.

``ks = max_x |F_b(x) - F_p(x)|`` between the baseline and a period's empirical
CDFs, ties taken together.

Exact form
    Between two consecutive distinct values of the period, ``F_p`` is flat and
    ``F_b`` only rises, so the supremum is reached at a period value ``p`` either
    with both CDFs at ``p`` or with ``F_b`` just below ``p`` against ``F_p`` at the
    previous period value.  Only period values are evaluated, and ``F_b`` at them
    comes from one running count over baseline values and the (deduplicated) period
    values of all periods, so the baseline is never repeated per period.  Running
    counts are sliced (see :mod:`vigil.operators.edges`), so no feature or period
    has to fit in one task.

Grid form
    ``F_b`` and ``F_p`` are compared only at the exact baseline percentiles
    (0%, 1%, ..., 100%): each value is placed by comparisons with the grid, and
    the cumulative counts have at most 102 rows per feature and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.drift import null_safe_join
from vigil.operators.edges import exact_edges, running_totals
from vigil.operators.scope import MODEL, PERIOD
from vigil.operators.values import SIDE

KEY = [MODEL, "feature_name"]


def _split(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = [k for k in KEY if k in values.columns]
    base = values.filter(F.col(SIDE) == "baseline").select(*keys, "value")
    per = values.filter(F.col(SIDE) == "scoring").select(*keys, PERIOD, "value")
    return base, per


def exact_ks(values: DataFrame) -> DataFrame:
    """``(keys, metric_time, ks, n_baseline, n_period)`` from long numeric values.

    Only features with baseline values are scored.
    """
    keys = [k for k in KEY if k in values.columns]
    base, per = _split(values)
    per_counts = per.groupBy(*keys, PERIOD, "value").agg(F.count(F.lit(1)).alias("n"))
    cdf_p = running_totals(per_counts, [*keys, PERIOD]).select(
        *keys, PERIOD, "value", F.col("cum").alias("_p_le"), (F.col("cum") - F.col("n")).alias("_p_lt"),
        F.col("total").alias("n_period"))
    # Baseline CDF at every period value: the period values (taken from the stored
    # period counts) join the baseline counts with weight 0.
    points = cdf_p.select(*keys, "value").distinct().withColumn("n", F.lit(0).cast("long"))
    base_n = base.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    union = base_n.unionByName(points).groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    cdf_b = running_totals(union, keys).filter(F.col("total") > 0).select(
        *keys, "value", F.col("cum").alias("_b_le"), (F.col("cum") - F.col("n")).alias("_b_lt"),
        F.col("total").alias("n_baseline"))
    joined = cdf_p.join(cdf_b, [*keys, "value"])
    nb, np_ = F.col("n_baseline").cast("double"), F.col("n_period").cast("double")
    at = F.abs(F.col("_b_le") / nb - F.col("_p_le") / np_)
    below = F.abs(F.col("_b_lt") / nb - F.col("_p_lt") / np_)
    return joined.groupBy(*keys, PERIOD).agg(
        F.max(F.greatest(at, below)).alias("ks"),
        F.first("n_baseline").alias("n_baseline"),
        F.first("n_period").alias("n_period"),
    )


def grid_ks(values: DataFrame, points: int = 100) -> DataFrame:
    """KS evaluated at the exact baseline percentiles; a lower bound of the exact statistic."""
    keys = [k for k in KEY if k in values.columns]
    base, _ = _split(values)
    grid = exact_edges(base, bins=points).select(*keys, F.col("edges").alias("_grid"))
    placed = values.join(F.broadcast(grid), keys)
    # Index of the first grid point at or above the value: value <= grid[g] iff g >= idx.
    idx = F.size(F.filter(F.col("_grid"), lambda x: x < F.col("value")))
    counts = placed.groupBy(*keys, SIDE, PERIOD, idx.alias("_g")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys, SIDE, PERIOD).orderBy("_g").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys, SIDE, PERIOD)
    cum = counts.select(*keys, SIDE, PERIOD, "_g",
                        F.sum("n").over(w).alias("_cum"), F.sum("n").over(tot).alias("_n"))
    sizes = grid.select(*keys, F.size("_grid").alias("_size"))
    # Every grid index for every (period or baseline) series, carrying the last count forward.
    # A series wholly above the grid has no count on it, yet keeps its own total.
    series = cum.select(*keys, SIDE, PERIOD, "_n").distinct().join(sizes, keys).select(
        *keys, SIDE, PERIOD, "_n", F.explode(F.sequence(F.lit(0), F.col("_size") - 1)).alias("_g"))
    filled = null_safe_join(series, cum.drop("_n"), [*keys, SIDE, PERIOD, "_g"], "left")
    w2 = Window.partitionBy(*keys, SIDE, PERIOD).orderBy("_g").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.select(*keys, SIDE, PERIOD, "_g",
                           F.coalesce(F.last("_cum", ignorenulls=True).over(w2), F.lit(0)).alias("_cum"), "_n")
    b = filled.filter(F.col(SIDE) == "baseline").select(*keys, "_g", (F.col("_cum") / F.col("_n")).alias("_fb"),
                                                         F.col("_n").alias("n_baseline"))
    p = filled.filter(F.col(SIDE) == "scoring").select(*keys, PERIOD, "_g", (F.col("_cum") / F.col("_n")).alias("_fp"),
                                                        F.col("_n").alias("n_period"))
    j = p.join(b, [*keys, "_g"])
    return j.groupBy(*keys, PERIOD).agg(
        F.max(F.abs(F.col("_fb") - F.col("_fp"))).alias("ks"),
        F.first("n_baseline").alias("n_baseline"),
        F.first("n_period").alias("n_period"),
    )
