"""Dashboard datasets and alert rows over the two published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.scope import MODEL, PERIOD


def summary(metrics: DataFrame) -> DataFrame:
    """Every metrics row, newest period first."""
    return metrics.orderBy(F.col(PERIOD).desc())


def feature_drift(detail: DataFrame) -> DataFrame:
    """Every detail row, newest period first, then highest PSI."""
    return detail.orderBy(F.col(PERIOD).desc(), F.col("psi").desc())


def latest(metrics: DataFrame, key: str = MODEL) -> DataFrame:
    """Each model's row for its newest period (top-1 per group, planned as a group limit)."""
    w = Window.partitionBy(key).orderBy(F.col(PERIOD).desc())
    return metrics.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def kpi_tiles(metrics: DataFrame) -> DataFrame:
    """Latest status, max PSI, hallucination rate and accuracy or MAE per model."""
    tiles = latest(metrics)
    for c in ("accuracy", "mae"):
        if c not in tiles.columns:
            tiles = tiles.withColumn(c, F.lit(None).cast("double"))
    return tiles.select(MODEL, PERIOD, "overall_status", "max_feature_psi", "hallucination_rate_proxy",
                        "accuracy", "mae")


SERIES = ("max_feature_psi", "hallucination_rate_proxy", "request_count")


def metric_series(metrics: DataFrame, names: tuple[str, ...] = SERIES) -> DataFrame:
    """Long form ``(model_name, metric_time, metric, value)``; values as doubles."""
    wide = metrics.select(MODEL, PERIOD, *[F.col(n).cast("double").alias(n) for n in names])
    return wide.unpivot([MODEL, PERIOD], list(names), "metric", "value")


def latest_feature_psi(detail: DataFrame) -> DataFrame:
    """Every feature's PSI in each model's newest period."""
    w = Window.partitionBy(MODEL)
    newest = detail.withColumn("_newest", F.max(PERIOD).over(w))
    return newest.filter(F.col(PERIOD) == F.col("_newest")).select(MODEL, PERIOD, "feature_name", "psi")


def drift_table(detail: DataFrame) -> DataFrame:
    """Feature name, PSI, status and period of every detail row, newest first."""
    return feature_drift(detail).select("feature_name", "psi", "drift_status", PERIOD)


def hallucination_alerts(metrics: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Periods whose hallucination rate reaches ``threshold``; null rates never alert."""
    return metrics.filter(F.col("hallucination_rate_proxy") >= F.lit(threshold)).select(
        MODEL, PERIOD, "hallucination_rate_proxy", "overall_status")


def psi_alerts(metrics: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Periods whose maximum feature PSI reaches ``threshold``; null never alerts."""
    return metrics.filter(F.col("max_feature_psi") >= F.lit(threshold)).select(
        MODEL, PERIOD, "max_feature_psi", "overall_status")


def alert_rows(metrics: DataFrame, hallucination_threshold: float = 0.10, psi_threshold: float = 0.25) -> DataFrame:
    """Both alert kinds in one table: ``(model_name, metric_time, alert_type, value)``."""
    h = hallucination_alerts(metrics, hallucination_threshold).select(
        MODEL, PERIOD, F.lit("hallucination").alias("alert_type"), F.col("hallucination_rate_proxy").alias("value"))
    p = psi_alerts(metrics, psi_threshold).select(
        MODEL, PERIOD, F.lit("psi").alias("alert_type"), F.col("max_feature_psi").alias("value"))
    return h.unionByName(p)
