"""Which rows each monitored model sees, and in which period.

A :class:`Scope` tags baseline and scoring rows with ``model_name``: that of one model (the usual
job), or each row's agent (the fleet job, one model per agent).  Several configured models, which can
share rows, run as a :class:`vigil.plans.fleet_plan.FleetPlan`.

Scoring rows also get ``metric_time`` (the period) and the per-row inputs of the
quality and performance metrics (``_response``, ``_context``, ``_correct``,
``_abs_err``), chosen by each model's settings.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import MonitorConfig

MODEL = "model_name"
PERIOD = "metric_time"

THRESHOLDS = ["psi_warn", "psi_crit", "hallucination_warn", "hallucination_crit"]

_SECONDS = {"day": 86400, "hour": 3600}


def period_start(ts: Column, grain: str | Column) -> Column:
    """Start of the UTC day or hour holding ``ts``, whatever the session time zone."""
    secs = F.unix_micros(ts)
    if isinstance(grain, str):
        step = F.lit(_SECONDS[grain] * 1_000_000)
    else:
        step = F.when(grain == "hour", F.lit(3600 * 1_000_000)).otherwise(F.lit(86400 * 1_000_000))
    return F.timestamp_micros(secs - F.pmod(secs, step))


def agent_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Keep one agent's rows; a no-op when no agent is set.  Null agents never match."""
    if value is None:
        return df
    return df.filter(F.col(column) == F.lit(value))


def lookback_window(df: DataFrame, ts: str, cutoff: datetime | None) -> DataFrame:
    """Keep rows at or after ``cutoff`` (no upper bound); null times drop out."""
    if cutoff is None:
        return df.filter(F.col(ts).isNotNull())
    return df.filter(F.col(ts) >= F.lit(cutoff))


def ingested_before(df: DataFrame, column: str, bound: datetime | None) -> DataFrame:
    """Keep rows that had landed before ``bound``; a no-op without a bound."""
    if bound is None:
        return df
    return df.filter(F.col(column) < F.lit(bound))


@dataclass(frozen=True)
class Scope:
    """The models of a run and how input rows are assigned to them.

    Build one with :meth:`single`, :meth:`many` (a settings table's models) or
    :meth:`per_value` (one model per agent); ``performance_columns`` fixes which of
    ``accuracy`` and ``mae`` the metrics carry.
    """

    configs: tuple[MonitorConfig, ...]
    segment_column: str | None = None
    performance_columns: tuple[str, ...] | None = None

    @classmethod
    def single(cls, cfg: MonitorConfig) -> "Scope":
        return cls((cfg,))

    @classmethod
    def many(cls, configs: list[MonitorConfig]) -> "Scope":
        if not configs:
            raise ValueError("no configuration to run")
        names = [c.model_name for c in configs]
        if len(set(names)) != len(names):
            raise ValueError("model names must be unique")
        return cls(tuple(configs), performance_columns=("accuracy", "mae"))

    @classmethod
    def per_value(cls, template: MonitorConfig, column: str) -> "Scope":
        """One model per non-null value of ``column``, named after the value."""
        return cls((template,), segment_column=column)

    # ------------------------------------------------------------------ settings
    @property
    def template(self) -> MonitorConfig:
        return self.configs[0]

    def uniform(self, *attrs: str) -> bool:
        return all(len({getattr(c, a) for c in self.configs}) == 1 for a in attrs)

    @property
    def bounded(self) -> bool:
        """True when the number of models is known on the driver (a proven bound)."""
        return self.segment_column is None

    def numeric_features(self) -> list[str]:
        return _ordered_union(c.numeric_features for c in self.configs)

    def categorical_features(self) -> list[str]:
        return _ordered_union(c.categorical_features for c in self.configs)

    def thresholds(self, spark: SparkSession) -> DataFrame:
        """One row per configured model with its alert thresholds (a tiny local table)."""
        rows = [(c.model_name, *[float(getattr(c, t)) for t in THRESHOLDS]) for c in self.configs]
        return spark.createDataFrame(rows, ", ".join([f"{MODEL} string", *[f"{t} double" for t in THRESHOLDS]]))

    def text_pairs(self) -> list[tuple[str, str | None]]:
        """Distinct (response, context) column pairs of the LLM models, in order."""
        return _ordered_union([[_text_pair(c)] for c in self.configs if c.model_type == "llm_agent"])

    # ------------------------------------------------------------------ tagging
    def baseline(self, df: DataFrame) -> DataFrame:
        """Baseline rows tagged with ``model_name``: agent filter, then lookback."""
        return self._tag(df, "baseline")

    def scoring(self, df: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
        """Scoring rows tagged with ``model_name`` and ``metric_time`` plus metric inputs.

        ``baseline`` (the untagged baseline input) is only needed by scopes whose
        model keys depend on it.
        """
        return self._tag(df, "scoring", baseline)

    def _tag(self, df: DataFrame, side: str, baseline: DataFrame | None = None) -> DataFrame:
        cfg = self.template
        ts = cfg.timestamp_column
        if self.segment_column is None and len(self.configs) > 1:
            raise ValueError("several configured models can share rows; run them as a FleetPlan")
        if self.segment_column is not None:
            df = df.filter(F.col(self.segment_column).isNotNull())
            df = df.withColumn(MODEL, F.col(self.segment_column))
        else:
            df = agent_filter(df, cfg.agent_column, cfg.agent_filter)
            df = df.withColumn(MODEL, F.lit(cfg.model_name))
        cutoff = cfg.baseline_cutoff if side == "baseline" else cfg.scoring_cutoff
        df = lookback_window(df, ts, cutoff)
        if side == "baseline":
            return df
        df = ingested_before(df, cfg.ingested_column, cfg.scoring_ingested_before)
        df = df.withColumn(PERIOD, period_start(F.col(ts), cfg.time_grain))
        return self._metric_inputs(df, cfg)

    # ------------------------------------------------------------------ metric inputs
    def _metric_inputs(self, df: DataFrame, cfg: MonitorConfig) -> DataFrame:
        null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
        is_llm = cfg.model_type == "llm_agent"
        response = F.col(cfg.response_column).cast("string") if is_llm else null_s
        context = F.col(cfg.context_column).cast("string") if cfg.has_context else null_s
        correct, abs_err = null_d, null_d
        if cfg.model_type == "classification":
            correct = F.when(F.col(cfg.prediction_column) == F.col(cfg.label_column), F.lit(1.0)).otherwise(F.lit(0.0))
        elif cfg.model_type == "regression":
            abs_err = F.abs(F.col(cfg.prediction_column).try_cast("double") - F.col(cfg.label_column).try_cast("double"))
        return df.select(
            "*",
            F.lit(is_llm).alias("_is_llm"),
            F.lit(cfg.has_context).alias("_has_context"),
            response.alias("_response"),
            context.alias("_context"),
            correct.alias("_correct"),
            abs_err.alias("_abs_err"),
        )


def _text_pair(cfg: MonitorConfig) -> tuple[str, str | None]:
    return (cfg.response_column, cfg.context_column if cfg.has_context else None)


def _ordered_union(lists) -> list:
    seen: list[str] = []
    for items in lists:
        for item in items:
            if item not in seen:
                seen.append(item)
    return seen
