"""Release check: each version of an agent against the one before it.

Every version's rows are the period of that version and the baseline of the next one.  They are counted
once and the counts used for both, so a chain of versions costs no more than one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import MonitorConfig
from vigil.functions.status import overall_status
from vigil.functions.text import with_text_flags
from vigil.operators import drift, edges as edges_op, values
from vigil.operators.drift import SNAPSHOT
from vigil.operators.scope import MODEL, PERIOD
from vigil.operators.values import SIDE
from vigil.session import materialize

RATES = ("hallucination_rate_proxy", "accuracy", "mae")


def version_order(version: Column) -> list[Column]:
    """Sort keys that put 2026.9.1 before 2026.11.2: the whole numbers in a version, then its text."""
    numbers = F.transform(F.regexp_extract_all(version, F.lit(r"(\d+)"), 1), lambda x: x.cast("decimal(38,0)"))
    return [numbers, version]


def _per_version(log: DataFrame, cfg: MonitorConfig, labels: tuple[str, str], values_: tuple[str, str], version: str) -> DataFrame:
    """One row per agent and version: its rates, those of the version before, and the names of its neighbours."""
    flagged = with_text_flags(log, F.col(cfg.response_column), F.col(cfg.context_column), "_t_", cfg.min_token_length, cfg.grounding_threshold, cfg.certainty_phrases)
    rates = flagged.groupBy(F.col(cfg.agent_column).alias(MODEL), F.col(version).alias("model_version")).agg(
        F.count("*").alias("request_count"),
        F.avg("_t_hallucination_proxy").alias("hallucination_rate_proxy"),
        F.avg(F.when(F.col(labels[0]) == F.col(labels[1]), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.abs(F.col(values_[0]) - F.col(values_[1]))).alias("mae"),
    )
    order = Window.partitionBy(MODEL).orderBy(*version_order(F.col("model_version")))
    return rates.select(
        "*", F.lag("model_version").over(order).alias("previous_version"), F.lead("model_version").over(order).alias("_next"),
        *[F.lag(r).over(order).alias(f"previous_{r}") for r in RATES])


def compare_versions(log: DataFrame, cfg: MonitorConfig, labels: tuple[str, str] = ("pred_class", "label_class"),
                     amounts: tuple[str, str] = ("pred_value", "label_value"), version: str = "model_version") -> DataFrame:
    """Each agent's version with its largest feature PSI against the previous version, and both versions' rates.

    ``cfg`` gives the features, text columns and thresholds.  An agent's first version has no row; rows
    without an agent are left out, those without an event time count.
    """
    log = log.filter(F.col(cfg.agent_column).isNotNull())
    chain = materialize(_per_version(log, cfg, labels, amounts, version))
    near = chain.select(F.col(MODEL).alias("_agent"), F.col("model_version").alias("_version"), "previous_version", "_next")

    def both_uses(long: DataFrame, value: str) -> DataFrame:
        """Counts of ``value`` as the version's own period and as the next version's baseline."""
        counts = long.groupBy("_agent", "_version", "feature_name", value).agg(F.count("*").alias("n"))
        use = F.explode(F.array(
            F.struct(F.lit("scoring").alias(SIDE), F.when(F.col("previous_version").isNotNull(), F.col("_version")).alias(SNAPSHOT), F.timestamp_micros(F.lit(0)).alias(PERIOD)),
            F.struct(F.lit("baseline").alias(SIDE), F.col("_next").alias(SNAPSHOT), F.lit(None).cast("timestamp").alias(PERIOD)))).alias("use")
        used = counts.join(near, ["_agent", "_version"]).select(F.col("_agent").alias(MODEL), "feature_name", value, "n", use)
        return used.select(MODEL, "feature_name", value, "n", "use.*").filter(F.col(SNAPSHOT).isNotNull())

    rows = log.withColumn("_agent", F.col(cfg.agent_column)).withColumn("_version", F.col(version))
    ids = ["_agent", "_version"]
    columns = [MODEL, SNAPSHOT, SIDE, PERIOD, "feature_name", "feature_type", "bucket", "n"]
    numeric = both_uses(values.numeric_values(rows, list(cfg.numeric_features), ids), "value")
    edges = edges_op.exact_edges(numeric.filter(F.col(SIDE) == "baseline").select(MODEL, SNAPSHOT, "feature_name", "value", "n"), cfg.bins)
    binned = edges_op.assign_bins(numeric, edges, cfg.bins, broadcast=False)
    categorical = both_uses(values.categorical_values(rows, list(cfg.categorical_features), ids), "bucket")
    observed = binned.withColumn("feature_type", F.lit("numeric")).select(*columns).unionByName(
        categorical.withColumn("feature_type", F.lit("categorical")).select(*columns))
    psi = drift.psi(drift.distributions(observed), cfg.eps).groupBy(F.col(MODEL), F.col(SNAPSHOT).alias("model_version")).agg(F.max("psi").alias("max_feature_psi"))
    status = overall_status("max_feature_psi", "hallucination_rate_proxy", cfg.psi_warn, cfg.psi_crit, cfg.hallucination_warn, cfg.hallucination_crit)
    return chain.filter(F.col("previous_version").isNotNull()).join(psi, [MODEL, "model_version"], "left").select(
        F.col(MODEL).alias("agent_name"), "model_version", "previous_version", status.alias("overall_status"), "request_count", "max_feature_psi",
        *[name for r in RATES for name in (r, f"previous_{r}")])
