"""Incidents: unbroken runs of bad periods, so that one problem raises one alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.scope import MODEL, PERIOD


def status_incidents(metrics: DataFrame) -> DataFrame:
    """One row per longest run of a model's ``metrics`` rows that are ``warning`` or ``critical``.

    A normal row ends a run; a period without a row doesn't.  All bad rows between two normal ones
    have as many normal rows before them, which numbers the runs.  An incident is open while it
    holds the model's newest row.
    """
    own = Window.partitionBy(MODEL)
    normal = F.col("overall_status") == "normal"
    numbered = metrics.select(
        MODEL, PERIOD, "overall_status", "max_feature_psi", "hallucination_rate_proxy",
        F.count_if(normal).over(own.orderBy(PERIOD)).alias("_run"), F.max(PERIOD).over(own).alias("_newest"))
    return numbered.filter(~normal).groupBy(MODEL, "_run").agg(
        F.min(PERIOD).alias("started_at"),
        F.max(PERIOD).alias("last_at"),
        F.count("*").alias("period_count"),
        F.when(F.bool_or(F.col("overall_status") == "critical"), "critical").otherwise("warning").alias("worst_status"),
        F.max("max_feature_psi").alias("peak_feature_psi"),
        F.max("hallucination_rate_proxy").alias("peak_hallucination_rate"),
        F.bool_or(F.col(PERIOD) == F.col("_newest")).alias("is_open"),
    ).drop("_run")
