"""How often drift thresholds fire on data that is known to be good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.scope import MODEL


def false_alarms(detail: DataFrame, share_above: int = 20) -> DataFrame:
    """Per model and feature of ``detail`` (a good table scored against itself): periods, false alarms and a high PSI.

    ``psi_p95`` is the k-th smallest PSI of the feature's n periods, ``k = n - floor(n / share_above)``, so one
    period in 20 lies above it.  A warning threshold there would fire that often on good data.
    """
    keys = [MODEL, "feature_name", "feature_type"]
    own = Window.partitionBy(*keys)
    n = F.count("*").over(own)
    ranked = detail.withColumn("_k", n - F.floor(n / share_above)).withColumn("_rank", F.row_number().over(own.orderBy("psi")))
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("period_count"),
        F.count_if(F.col("drift_status") == "warning").alias("warning_count"),
        F.count_if(F.col("drift_status") == "critical").alias("critical_count"),
        F.max(F.when(F.col("_rank") == F.col("_k"), F.col("psi"))).alias("psi_p95"),
    )
