"""Distributions and the Population Stability Index.

Inputs are long "observations" ``(model_name, side, metric_time, feature_name,
feature_type, bucket)``: numeric values already binned, categorical values as their
category.  Numeric and categorical features, baseline and scoring rows all go
through the same grouped aggregations, so the whole drift step is a handful of
shuffles of counts, whatever the number of features and periods.

PSI of a period is ``sum((a - e) * ln(a / e))`` over the buckets seen on either
side, ``a`` and ``e`` floored at ``eps`` and not renormalised.  Splitting the sum
into the period's buckets plus a per-feature baseline constant avoids repeating
the baseline distribution once per period (``term(0, e)`` is the term of a bucket
the period lacks):

    psi = sum over period buckets b of [term(a_b, e_b) - term(0, e_b) if b in baseline]
          + sum over baseline buckets of term(0, e_b)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.status import psi_term
from vigil.operators.scope import MODEL, PERIOD
from vigil.operators.values import SIDE

SNAPSHOT = "baseline_from"  # which baseline rows a period is compared with, where runs see different ones
ROLE = "role"  # whether a feature is an input or a prediction, where both are scored


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def feature_keys(df: DataFrame) -> list[str]:
    return _present(df, [MODEL, SNAPSHOT, ROLE, "feature_name", "feature_type"])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (baseline rows have no period)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def distributions(observations: DataFrame) -> DataFrame:
    """``(model_name, side, metric_time, feature_name, feature_type, bucket, n, pct)``.

    ``pct`` is the bucket's share of its side's (and period's) rows of that feature.
    Observations may carry counts ``n`` of their own.
    """
    group = [*feature_keys(observations), *_present(observations, [SIDE, PERIOD])]
    weight = F.sum("n") if "n" in observations.columns else F.count(F.lit(1))
    return with_shares(observations.groupBy(*group, "bucket").agg(weight.alias("n")), group)


def with_shares(counts: DataFrame, group: list[str]) -> DataFrame:
    """``counts`` with each row's share ``pct`` of its group's ``n``.

    Totals are summed before the shuffle and joined back, so a feature's categories never
    have to meet in one task.
    """
    totals = counts.groupBy(*group).agg(F.sum("n").alias("_total"))
    return null_safe_join(counts, totals, group).withColumn("pct", F.col("n") / F.col("_total")).drop("_total")


def baseline_distribution(dist: DataFrame) -> DataFrame:
    keys = feature_keys(dist)
    return dist.filter(F.col(SIDE) == "baseline").select(*keys, "bucket", "n", "pct")


def period_distribution(dist: DataFrame) -> DataFrame:
    keys = feature_keys(dist)
    return dist.filter(F.col(SIDE) == "scoring").select(*keys, PERIOD, "bucket", "n", "pct")


def psi(dist: DataFrame, eps: float = 1e-6) -> DataFrame:
    """``(keys, metric_time, psi)``: one row per feature and period with scoring rows.

    One pass over the distribution rows: a window over each bucket (at most one
    baseline row plus one row per period) attaches the baseline share to the period
    rows, one aggregate sums the terms per period (the baseline rows give the
    constant, under a null period), and a window over each feature's handful of
    period sums adds the constant.  Keeping it to one branch means the
    distributions are computed once.
    """
    keys = feature_keys(dist)
    is_base = F.col(SIDE) == "baseline"
    e = F.max(F.when(is_base, F.col("pct"))).over(Window.partitionBy(*keys, "bucket"))
    with_e = dist.select(*keys, SIDE, PERIOD, "pct", e.alias("_e"))
    floor_term = psi_term(F.lit(0.0), F.col("_e"), eps)
    term = F.when(is_base, floor_term).otherwise(
        psi_term(F.col("pct"), F.col("_e"), eps)
        - F.when(F.col("_e").isNotNull(), floor_term).otherwise(F.lit(0.0)))
    part = with_e.groupBy(*keys, PERIOD).agg(F.sum(term).alias("_part"))
    const = F.max(F.when(F.col(PERIOD).isNull(), F.col("_part"))).over(Window.partitionBy(*keys))
    scored = part.select(*keys, PERIOD, (F.col("_part") + F.coalesce(const, F.lit(0.0))).alias("psi"))
    return scored.filter(F.col(PERIOD).isNotNull())


def contributions(dist: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Each bucket's PSI term per feature and period, over the union of buckets.

    ``(keys, metric_time, bucket, expected_pct, actual_pct, contribution)``; absent
    shares are 0.  Here the baseline is repeated for each period that has rows,
    since every baseline bucket is an output row.
    """
    keys = feature_keys(dist)
    base = baseline_distribution(dist).select(*keys, "bucket", F.col("pct").alias("_e"))
    per = period_distribution(dist).select(*keys, PERIOD, "bucket", F.col("pct").alias("_a"))
    periods = per.select(*keys, PERIOD).distinct()
    base_rep = base.join(periods, keys)
    full = base_rep.join(per, [*keys, PERIOD, "bucket"], "full")
    return full.select(
        *keys, PERIOD, "bucket",
        F.coalesce(F.col("_e"), F.lit(0.0)).alias("expected_pct"),
        F.coalesce(F.col("_a"), F.lit(0.0)).alias("actual_pct"),
        psi_term(F.col("_a"), F.col("_e"), eps).alias("contribution"),
    )
