"""The two published outputs: the feature detail table and the metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.status import drift_status, overall_status
from vigil.operators.drift import ROLE
from vigil.operators.scope import MODEL, PERIOD, THRESHOLDS, Scope

DETAIL_COLUMNS = ["model_name", "metric_time", "feature_name", "feature_type", "psi", "drift_status"]

METRIC_COLUMNS = [
    "model_name", "metric_time", "overall_status", "avg_feature_psi", "max_feature_psi",
    "critical_feature_count", "warning_feature_count", "request_count", "prediction_count",
    "avg_response_length", "hallucination_rate_proxy", "overconfidence_rate",
]

def with_thresholds(df: DataFrame, scope: Scope) -> DataFrame:
    """Adds the four threshold columns: literals when all models share them, else
    a join with the (tiny, broadcast) settings table."""
    if scope.segment_column is not None or scope.uniform(*THRESHOLDS):
        cfg = scope.template
        return df.select("*", *[F.lit(float(getattr(cfg, t))).alias(t) for t in THRESHOLDS])
    return df.join(F.broadcast(scope.thresholds(df.sparkSession)), MODEL)


def feature_detail(psi: DataFrame, scope: Scope, extra: list[str] | None = None) -> DataFrame:
    """PSI rows with their drift status, in the detail table's column order, then ``extra`` columns."""
    graded = with_thresholds(psi, scope)
    return graded.select(
        MODEL, PERIOD, "feature_name", "feature_type", "psi",
        drift_status(F.col("psi"), F.col("psi_warn"), F.col("psi_crit")).alias("drift_status"), *(extra or []),
    )


def drift_summary(detail: DataFrame) -> DataFrame:
    """Per model and period: mean and max PSI, critical and warning feature counts.

    Where the detail rows have a role, these leave predictions out, whose PSI is ``prediction_psi``.
    """
    if ROLE in detail.columns:
        is_input = F.col(ROLE) == "input"
        psi, status = F.when(is_input, F.col("psi")), F.when(is_input, F.col("drift_status"))
        return detail.groupBy(MODEL, PERIOD).agg(
            F.avg(psi).alias("avg_feature_psi"), F.max(psi).alias("max_feature_psi"),
            *[F.when(F.count(psi) > 0, F.count_if(status == s)).alias(f"{s}_feature_count") for s in ("critical", "warning")],
            F.max(F.when(~is_input, F.col("psi"))).alias("prediction_psi"),
        )
    return detail.groupBy(MODEL, PERIOD).agg(
        F.avg("psi").alias("avg_feature_psi"),
        F.max("psi").alias("max_feature_psi"),
        F.count_if(F.col("drift_status") == "critical").alias("critical_feature_count"),
        F.count_if(F.col("drift_status") == "warning").alias("warning_feature_count"),
    )


def monitoring_metrics(summary: DataFrame, period: DataFrame, scope: Scope,
                       extra: list[str] | None = None) -> DataFrame:
    """Drift summary and period metrics joined on (model, period), graded.

    One full outer join keeps periods that have only drift rows or only scoring
    rows; the missing side's columns are null, counts included.  A ``prediction_psi`` of the
    summary is graded like the largest feature PSI.
    """
    joined = summary.join(period, [MODEL, PERIOD], "full")
    graded = with_thresholds(joined, scope)
    drifted, columns = F.col("max_feature_psi"), list(METRIC_COLUMNS)
    if "prediction_psi" in summary.columns:
        drifted = F.greatest(drifted, F.col("prediction_psi"))
        columns.insert(columns.index("max_feature_psi") + 1, "prediction_psi")
    status = overall_status(drifted, F.col("hallucination_rate_proxy"),
                            F.col("psi_warn"), F.col("psi_crit"),
                            F.col("hallucination_warn"), F.col("hallucination_crit"))
    graded = graded.withColumn("overall_status", status)
    return graded.select(*columns, *(extra or []))


def metric_extras(scope: Scope) -> list[str]:
    """Performance columns of the run: accuracy and/or mae as the model types have them."""
    if scope.performance_columns is not None:
        return list(scope.performance_columns)
    types = {c.model_type for c in scope.configs}
    return [m for m, t in (("accuracy", "classification"), ("mae", "regression")) if t in types]
