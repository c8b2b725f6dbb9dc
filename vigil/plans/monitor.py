"""The monitoring job as one lazy plan.

:class:`MonitorPlan` wires the operators together for any :class:`Scope` (one
model, several configured models, or one model per agent)::

    baseline ─ scope ─┬─ numeric values ─ exact edges ──┐
                      │                                 ├─ bins ─┐
    scoring ── scope ─┼─ numeric values ────────────────┘        ├─ shares ─ PSI ─ detail ─┐
                      ├─ categorical values (both sides) ────────┘                         ├─ metrics
                      └─ quality and performance flags ─ one aggregate per period ─────────┘

Every intermediate is a property, so each step can be inspected or published on
its own.  Only the exact edges run a job while the plan is built (they checkpoint
their sliced counts); everything else runs when a sink or the caller asks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import MonitorConfig
from vigil.operators import drift, edges as edges_op, quality, report, values
from vigil.operators.scope import MODEL, PERIOD, Scope
from vigil.operators.values import SIDE
from vigil.session import materialize
from vigil.sources import sinks


class MonitorPlan:
    """The monitoring job for one scope, built lazily step by step.

    ``baseline`` and ``scoring`` are the raw input tables; ``scope`` is a
    :class:`MonitorConfig` (one model) or a :class:`Scope` (several models).  Each
    property is a DataFrame of one step; :meth:`publish` writes the outputs.
    """

    def __init__(self, baseline: DataFrame, scoring: DataFrame, scope: Scope | MonitorConfig):
        if isinstance(scope, MonitorConfig):
            scope = Scope.single(scope)
        self.scope = scope
        self.cfg = scope.template
        self.spark: SparkSession = baseline.sparkSession
        self.baseline_rows = scope.baseline(baseline)
        self.scoring_rows = scope.scoring(scoring, baseline=baseline)
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # ------------------------------------------------------------------ values
    def _sided(self) -> tuple[DataFrame, DataFrame]:
        b = self.baseline_rows.withColumn(SIDE, F.lit("baseline")).withColumn(
            PERIOD, F.lit(None).cast("timestamp"))
        s = self.scoring_rows.withColumn(SIDE, F.lit("scoring"))
        return b, s

    @property
    def numeric_values(self) -> DataFrame:
        """``(model_name, side, metric_time, feature_name, value)`` for both sides."""
        def build():
            b, s = self._sided()
            feats = self.scope.numeric_features()
            return values.numeric_values(b, feats).unionByName(values.numeric_values(s, feats))
        return self._memo("numeric_values", build)

    @property
    def categorical_values(self) -> DataFrame:
        """``(model_name, side, metric_time, feature_name, bucket)`` for both sides."""
        def build():
            b, s = self._sided()
            feats = self.scope.categorical_features()
            return values.categorical_values(b, feats).unionByName(values.categorical_values(s, feats))
        return self._memo("categorical_values", build)

    # ------------------------------------------------------------------ bins
    @property
    def edges(self) -> DataFrame:
        """``(model_name, feature_name, edges, edge_count)`` from the baseline values."""
        def build():
            base = self.numeric_values.filter(F.col(SIDE) == "baseline").select(MODEL, "feature_name", "value")
            return edges_op.baseline_edges(base, self.cfg.bins, self.cfg.exact_edges, self.cfg.quantile_error)
        return self._memo("edges", build)

    @property
    def binned(self) -> DataFrame:
        """Numeric values of usable features with their bucket."""
        return self._memo("binned", lambda: edges_op.assign_bins(
            self.numeric_values, self.edges, self.cfg.bins, broadcast=self.scope.bounded))

    @property
    def observations(self) -> DataFrame:
        def build():
            cols = [MODEL, SIDE, PERIOD, "feature_name", "feature_type", "bucket"]
            num = self.binned.withColumn("feature_type", F.lit("numeric")).select(*cols)
            cat = self.categorical_values.withColumn("feature_type", F.lit("categorical")).select(*cols)
            return num.unionByName(cat)
        return self._memo("observations", build)

    @property
    def distributions(self) -> DataFrame:
        return self._memo("distributions", lambda: drift.distributions(self.observations))

    @property
    def psi(self) -> DataFrame:
        return self._memo("psi", lambda: drift.psi(self.distributions, self.cfg.eps))

    @property
    def contributions(self) -> DataFrame:
        """Each bucket's PSI term per feature and period.

        The report joins the distribution rows with themselves (baseline buckets
        repeated for every period), so the distribution rows, which are small next to
        the inputs, are checkpointed once instead of recomputed for each branch.
        """
        return self._memo("contributions", lambda: drift.contributions(materialize(self.distributions), self.cfg.eps))

    @property
    def detail(self) -> DataFrame:
        """The feature detail rows: PSI and drift status per feature and period."""
        return self._memo("detail", lambda: report.feature_detail(self.psi, self.scope))

    # ------------------------------------------------------------------ quality
    @property
    def flags(self) -> DataFrame:
        return self._memo("flags", lambda: quality.quality_flags(self.scoring_rows, self.cfg))

    @property
    def period_metrics(self) -> DataFrame:
        return self._memo("period_metrics", lambda: quality.period_metrics(self.flags))

    def metrics(self, detail: DataFrame | None = None) -> DataFrame:
        """The metrics rows; pass the stored detail table to avoid recomputing drift."""
        detail = self.detail if detail is None else detail
        summary = report.drift_summary(detail)
        return report.monitoring_metrics(summary, self.period_metrics, self.scope,
                                         report.metric_extras(self.scope))

    # ------------------------------------------------------------------ publish
    def publish(self, targets: "sinks.Targets", views: bool = True) -> DataFrame:
        """Write the detail and metrics tables (overwrite) and create the views.

        The metrics are computed from the stored detail table, so drift runs once.
        Returns the stored metrics table.
        """
        return publish(self, targets, views)


def publish(plan, targets: "sinks.Targets", views: bool = True) -> DataFrame:
    """Store the detail and metrics of ``plan`` and create the views over them."""
    sinks.ensure_schema(plan.spark, targets.namespace)
    sinks.write_table(plan.detail, targets.detail)
    sinks.write_table(plan.metrics(plan.spark.table(targets.detail)), targets.metrics)
    if views:
        sinks.create_views(plan.spark, targets)
    return plan.spark.table(targets.metrics)


@dataclass(frozen=True)
class RunResult:
    metrics: DataFrame
    detail: DataFrame


def run_monitor(baseline: DataFrame, scoring: DataFrame, scope: Scope | MonitorConfig,
                targets: "sinks.Targets", views: bool = True) -> RunResult:
    """Run the whole job and publish it; returns the stored tables."""
    plan = MonitorPlan(baseline, scoring, scope)
    metrics = plan.publish(targets, views)
    return RunResult(metrics, plan.spark.table(targets.detail))
