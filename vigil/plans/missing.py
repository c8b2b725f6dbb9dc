"""Features that go missing or take values their baseline never had.

PSI drops missing numbers, so a feed that breaks can look calm.  Here every feature of every
configured model is scored on whether it has a value at all, and on how many of its values lie
outside what the baseline has seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.status import drift_status, psi_term
from vigil.operators import values
from vigil.operators.drift import SNAPSHOT
from vigil.operators.report import with_thresholds
from vigil.operators.scope import MODEL, PERIOD
from vigil.plans.fleet_plan import FleetPlan
from vigil.session import materialize

AGENT_HOUR = ["_agent", "_hour"]
FEATURE = [MODEL, SNAPSHOT, "feature_name"]
MISSING = "NULL"


def _numeric(plan: FleetPlan) -> DataFrame:
    """Rows, present and unseen values per model, period and numeric feature, beside those of the baseline."""
    features, ids = plan.feature_columns("numeric"), [*AGENT_HOUR, "_lookback"]
    base = values.numeric_values(plan.baseline_rows, features, AGENT_HOUR, missing=True).groupBy(*AGENT_HOUR, "feature_name").agg(
        F.count("*").alias("n"), F.count("value").alias("present"), F.min("value").alias("low"), F.max("value").alias("high"))
    # One row per model and feature, needed twice.
    base = materialize(plan.per_model(base, "numeric", baseline=True).groupBy(*FEATURE).agg(
        F.sum("n").alias("base_rows"), F.sum("present").alias("base_present"), F.min("low").alias("low"), F.max("high").alias("high")))
    # A value lies inside a model's range if any other value between the same two range ends does.
    ends = base.select("feature_name", F.array("low", "high").alias("edges"))
    placed = plan.placed(values.numeric_values(plan.log_rows, features, ids, missing=True), ends, "left")
    counts = placed.groupBy(*ids, "feature_name", "_cell").agg(
        F.count("*").alias("n"), F.count("value").alias("present"), F.min("value").alias("value"))
    scored = plan.per_model(counts, "numeric").join(F.broadcast(base), FEATURE, "left")
    seen = F.coalesce(F.col("value").between(F.col("low"), F.col("high")), F.lit(False))
    return scored.groupBy(*FEATURE, PERIOD).agg(
        F.sum("n").alias("rows"), F.sum("present").alias("present"), F.sum(F.when(seen, 0).otherwise(F.col("present"))).alias("unseen"),
        F.first("base_rows").alias("base_rows"), F.first("base_present").alias("base_present"))


def _categorical(plan: FleetPlan) -> DataFrame:
    """The same for categorical features, whose values are compared exactly."""
    features, ids = plan.feature_columns("categorical"), [*AGENT_HOUR, "_lookback"]

    def counted(rows: DataFrame, by: list[str], period: list[str], baseline: bool) -> DataFrame:
        counts = values.categorical_values(rows, features, by).groupBy(*by, "feature_name", "bucket").agg(F.count("*").alias("n"))
        return plan.per_model(counts, "categorical", baseline).groupBy(*FEATURE, *period, "bucket").agg(F.sum("n").alias("n"))

    known = counted(plan.baseline_rows, AGENT_HOUR, [], True)
    scored = counted(plan.log_rows, ids, [PERIOD], False).join(known.withColumnRenamed("n", "known"), [*FEATURE, "bucket"], "left")
    present = F.when(F.col("bucket") != MISSING, F.col("n")).otherwise(0)
    totals = known.groupBy(*FEATURE).agg(F.sum("n").alias("base_rows"), F.sum(present).alias("base_present"))
    return scored.groupBy(*FEATURE, PERIOD).agg(
        F.sum("n").alias("rows"), F.sum(present).alias("present"), F.sum(F.when(F.col("known").isNull(), present).otherwise(0)).alias("unseen"),
    ).join(totals, FEATURE, "left")


def missing_features(plan: FleetPlan) -> DataFrame:
    """One row per model, period and feature: how much of it is missing, and how much was never seen before.

    ``missing_psi`` is the PSI over the two categories missing and present, graded by the model's
    thresholds.  ``unseen_share`` is the share of present values outside the baseline's range or
    categories: 1 where the baseline has no value, null where the period has none.
    """
    kinds = {"numeric": _numeric, "categorical": _categorical}
    parts = [build(plan).withColumn("feature_type", F.lit(kind)) for kind, build in kinds.items() if plan.feature_columns(kind)]
    if not parts:
        raise ValueError("no configured model has a feature")
    now, before = (1 - F.col(present) / F.col(rows) for present, rows in (("present", "rows"), ("base_present", "base_rows")))
    shares = reduce(DataFrame.unionByName, parts).select(
        "*", now.alias("missing_share"), before.alias("baseline_missing_share"),
        F.try_divide(F.col("unseen"), F.col("present")).alias("unseen_share"))
    psi = psi_term(F.col("missing_share"), F.col("baseline_missing_share"), plan.cfg.eps) + psi_term(
        F.col("present") / F.col("rows"), F.col("base_present") / F.col("base_rows"), plan.cfg.eps)
    graded = with_thresholds(shares.withColumn("missing_psi", psi), plan.scope)
    return graded.select(
        MODEL, PERIOD, "feature_name", "feature_type", "missing_share", "baseline_missing_share", "missing_psi",
        drift_status("missing_psi", F.col("psi_warn"), F.col("psi_crit")).alias("drift_status"), "unseen_share")
