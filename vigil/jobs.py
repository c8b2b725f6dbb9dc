"""Ready-made monitoring jobs over a folder of input tables.

Every job takes ``(spark, folder)``: ``folder`` holds ``inference_logs.parquet``,
``baseline_inferences.parquet`` and ``monitor_configs.parquet``.  Jobs use the
standard run settings below (run time 2026-12-01 00:00 UTC, 30-day baseline and
7-day scoring lookbacks, daily periods, exact decile edges) unless their name says
otherwise, and return a DataFrame.  Jobs that publish write to their own namespace
of the session catalog, so one job's tables never replace another's.
"""

from __future__ import annotations

import uuid
import zlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import MonitorConfig
from vigil.operators import quality, views
from vigil.operators.calibration import false_alarms
from vigil.operators.deliveries import landing_profile, repeated_deliveries
from vigil.operators.incidents import status_incidents as incidents_of
from vigil.operators.ks import exact_ks, grid_ks
from vigil.operators.report import DETAIL_COLUMNS, METRIC_COLUMNS, drift_summary
from vigil.operators.scope import MODEL, PERIOD, Scope
from vigil.operators.values import SIDE, unreadable_values
from vigil.plans.causes import classifier_errors, hallucination_causes
from vigil.plans.fleet import configs_from_table, prediction_drift_configs, validate_configs
from vigil.plans.fleet_plan import FleetPlan, Schedule
from vigil.plans.missing import missing_features
from vigil.plans.monitor import MonitorPlan
from vigil.plans.new_baseline import new_baseline
from vigil.plans.refresh import ReplayScope, create_history, replace_periods
from vigil.plans.rolling import rolling_drift, store_summaries
from vigil.plans.versions import compare_versions
from vigil.sources import sinks, tables
from vigil.streaming.refresh import StreamingMonitor, new_state_dir

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
NUMERIC = ("feature_1", "feature_2", "feature_3", "feature_4")
CATEGORICAL = ("feature_cat_1", "feature_cat_2")
HOT_AGENT = "order_status_bot_v5"


def standard_config(**changes) -> MonitorConfig:
    """The LLM-agent run used by the jobs, with ``changes`` applied."""
    base = dict(
        model_name="llm_daily",
        model_type="llm_agent",
        numeric_features=NUMERIC,
        categorical_features=CATEGORICAL,
        response_column="response",
        context_column="retrieved_context",
        as_of=AS_OF,
    )
    base.update(changes)
    return MonitorConfig(**base)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.load_inputs(spark, folder)


def _plan(spark: SparkSession, folder: str, scope: Scope | MonitorConfig | None = None) -> MonitorPlan:
    baseline, scoring = _inputs(spark, folder)
    return MonitorPlan(baseline, scoring, scope or standard_config())


def _targets(namespace: str) -> sinks.Targets:
    return sinks.Targets(namespace=namespace)


# ---------------------------------------------------------------------- scope
def scoped_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows inside the 7-day lookback with their daily period."""
    return _plan(spark, folder).scoring_rows.select("request_id", "event_ts", "agent_name", PERIOD)


def scoped_scoring_rows_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows inside the 7-day lookback with their hourly period."""
    plan = _plan(spark, folder, standard_config(time_grain="hour"))
    return plan.scoring_rows.select("request_id", "event_ts", "agent_name", PERIOD)


def scoped_baseline_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rows inside the 30-day baseline lookback."""
    return _plan(spark, folder).baseline_rows.select("request_id", "event_ts", "agent_name")


def agent_filtered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and scoring rows of one agent, the filter applied to both inputs."""
    plan = _plan(spark, folder, standard_config(agent_filter=HOT_AGENT))
    b = plan.baseline_rows.select(F.lit("baseline").alias("side"), "request_id", "agent_name",
                                  F.lit(None).cast("timestamp").alias(PERIOD))
    s = plan.scoring_rows.select(F.lit("scoring").alias("side"), "request_id", "agent_name", PERIOD)
    return b.unionByName(s)


# ---------------------------------------------------------------------- values and edges
def numeric_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    """Usable numeric values of both sides in long form."""
    return _plan(spark, folder).numeric_values.select(SIDE, PERIOD, "feature_name", "value")


def categorical_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical values of both sides in long form, null as the category NULL."""
    return _plan(spark, folder).categorical_values.select(SIDE, PERIOD, "feature_name", "bucket")


def baseline_decile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decile edges of each numeric feature from the baseline."""
    return _plan(spark, folder).edges.select("feature_name", "edges", "edge_count")


def baseline_decile_edges_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Decile edges from the quantile sketch (relative rank error 0.001)."""
    plan = _plan(spark, folder, standard_config(exact_edges=False))
    return plan.edges.select("feature_name", "edges", "edge_count")


def usable_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features with at least three distinct edges, and their bin count."""
    edges = _plan(spark, folder).edges
    return edges.filter(F.col("edge_count") >= 3).select(
        "feature_name", (F.col("edge_count") - 1).cast("int").alias("bin_count"))


def binned_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable numeric value with its baseline decile bin or unknown."""
    return _plan(spark, folder).binned.select(SIDE, PERIOD, "feature_name", "value", "bucket")


# ---------------------------------------------------------------------- distributions and PSI
def _dist(plan: MonitorPlan, side: str, ftype: str) -> DataFrame:
    d = plan.distributions.filter((F.col(SIDE) == side) & (F.col("feature_type") == ftype))
    if side == "baseline":
        return d.select("feature_name", "bucket", "n", "pct")
    return d.select(PERIOD, "feature_name", "bucket", "n", "pct")


def numeric_baseline_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline share of each decile bin of each usable numeric feature."""
    return _dist(_plan(spark, folder), "baseline", "numeric")


def numeric_period_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each period's share of each baseline decile bin, per usable numeric feature."""
    return _dist(_plan(spark, folder), "scoring", "numeric")


def categorical_baseline_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline share of each category of each categorical feature."""
    return _dist(_plan(spark, folder, standard_config(numeric_features=())), "baseline", "categorical")


def categorical_period_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each period's share of each category of each categorical feature."""
    return _dist(_plan(spark, folder, standard_config(numeric_features=())), "scoring", "categorical")


def psi_bucket_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each bucket's PSI term per feature and period."""
    c = _plan(spark, folder).contributions
    return c.select(PERIOD, "feature_name", "feature_type", "bucket", "expected_pct", "actual_pct", "contribution")


def _psi_of(plan: MonitorPlan, ftype: str | None = None, status: bool = False) -> DataFrame:
    d = plan.detail
    if ftype:
        d = d.filter(F.col("feature_type") == ftype)
    cols = [PERIOD, "feature_name", "psi"] + (["drift_status"] if status else [])
    return d.select(*cols)


def numeric_feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of each usable numeric feature per daily period."""
    return _psi_of(_plan(spark, folder), "numeric")


def categorical_feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of each categorical feature per daily period."""
    return _psi_of(_plan(spark, folder, standard_config(numeric_features=())), "categorical")


def numeric_feature_psi_sketch_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric PSI per feature and period with edges from the quantile sketch."""
    plan = _plan(spark, folder, standard_config(exact_edges=False))
    return _psi_of(plan, "numeric", status=True)


def high_cardinality_category_psi(spark: SparkSession, folder: str) -> DataFrame:
    """PSI per period of the product code, a feature with tens of thousands of categories."""
    plan = _plan(spark, folder, standard_config(numeric_features=(), categorical_features=("feature_cat_3",)))
    return _psi_of(plan, status=True)


def prediction_class_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction drift of the intent classifier: PSI of the predicted class."""
    plan = _plan(spark, folder, standard_config(numeric_features=(), categorical_features=("pred_class",)))
    return _psi_of(plan, status=True)


def prediction_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction drift of the regressor: PSI of predicted handling minutes."""
    plan = _plan(spark, folder, standard_config(numeric_features=("pred_value",), categorical_features=()))
    return _psi_of(plan, status=True)


def prediction_drift_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction drift of every valid classifier and regressor in the settings table, in one plan.

    Each model's prediction column is scored like a feature against that model's own
    baseline rows: the predicted class as a category, the predicted value in exact
    decile bins.
    """
    return FleetPlan(*_inputs(spark, folder), prediction_drift_configs(_configs(spark, folder))).detail


def per_agent_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Feature PSI per agent, each agent against its own baseline rows."""
    plan = _plan(spark, folder, Scope.per_value(standard_config(), "agent_name"))
    return plan.detail.select(F.col(MODEL).alias("agent_name"), PERIOD, "feature_name", "feature_type",
                              "psi", "drift_status")


def feature_drift_detail_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The feature detail table at daily grain, stored by replacing the table."""
    return _publish_detail(spark, folder, standard_config(), "vigil_detail_daily")


def feature_drift_detail_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The feature detail table at hourly grain."""
    return _publish_detail(spark, folder, standard_config(model_name="llm_hourly", time_grain="hour"),
                           "vigil_detail_hourly")


def _publish_detail(spark: SparkSession, folder: str, cfg: MonitorConfig, namespace: str) -> DataFrame:
    plan = _plan(spark, folder, cfg)
    t = _targets(namespace)
    sinks.ensure_schema(spark, t.namespace)
    sinks.write_table(plan.detail, t.detail)
    return spark.table(t.detail)


def drift_summary_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: mean and max PSI, critical and warning feature counts."""
    return drift_summary(_plan(spark, folder).detail).drop(MODEL)


# ---------------------------------------------------------------------- quality and performance
def _flags(spark: SparkSession, folder: str, cfg: MonitorConfig | None = None) -> DataFrame:
    plan = _plan(spark, folder, cfg)
    return plan.flags


def response_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length in characters of each scoring row's response."""
    return _flags(spark, folder).select("request_id", PERIOD, F.col("response_length").cast("int"))


def response_token_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised words of each request's responses."""
    plan = _plan(spark, folder)
    return quality.token_pairs(plan.scoring_rows, "response", plan.cfg)


def context_token_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised words of each request's retrieved context."""
    plan = _plan(spark, folder)
    return quality.token_pairs(plan.scoring_rows, "retrieved_context", plan.cfg)


def grounding_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring row: response and shared word counts, grounded flag, hallucination proxy."""
    return _flags(spark, folder).select("request_id", PERIOD, "response_tokens", "shared_tokens",
                                        "is_grounded_proxy", "hallucination_proxy")


def overconfidence_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring row: whether the response uses certainty language."""
    return _flags(spark, folder).select("request_id", PERIOD, F.col("overconfident_language_flag").cast("int"))


QUALITY_COLUMNS = [PERIOD, "request_count", "avg_response_length", "hallucination_rate_proxy", "overconfidence_rate"]


def _period(spark, folder, cfg=None, keys=None) -> DataFrame:
    flags = _flags(spark, folder, cfg)
    return quality.period_metrics(flags, keys or [MODEL, PERIOD])


def llm_quality_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily period: requests, mean response length, hallucination and overconfidence rates."""
    return _period(spark, folder).select(*QUALITY_COLUMNS)


def llm_quality_without_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per-period LLM quality with no context column: the hallucination rate is null."""
    return _period(spark, folder, standard_config(context_column=None)).select(*QUALITY_COLUMNS)


def request_counts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per-period request count for a non-LLM model; the quality columns are null."""
    cfg = standard_config(model_type="classification", prediction_column="pred_class", label_column="label_class")
    return _period(spark, folder, cfg).select(*QUALITY_COLUMNS)


def llm_quality_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """LLM quality per agent and daily period; null agents form their own group."""
    return _period(spark, folder, keys=["agent_name", PERIOD]).select("agent_name", *QUALITY_COLUMNS)


def hourly_llm_quality(spark: SparkSession, folder: str) -> DataFrame:
    """LLM quality per hourly period."""
    return _period(spark, folder, standard_config(time_grain="hour")).select(*QUALITY_COLUMNS)


def _classifier(**changes) -> MonitorConfig:
    return standard_config(model_name="intent_daily", model_type="classification",
                           prediction_column="pred_class", label_column="label_class", **changes)


def _regressor(**changes) -> MonitorConfig:
    return standard_config(model_name="handle_time_daily", model_type="regression",
                           prediction_column="pred_value", label_column="label_value", **changes)


def classification_accuracy_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily period: prediction count and accuracy of the intent prediction."""
    return _period(spark, folder, _classifier()).select(PERIOD, "prediction_count", "accuracy")


def regression_mae_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily period: prediction count and mean absolute error of handling minutes."""
    return _period(spark, folder, _regressor()).select(PERIOD, "prediction_count", "mae")


def prediction_count_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily period row count, the performance block of an LLM agent."""
    return _period(spark, folder).select(PERIOD, "prediction_count")


def accuracy_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Intent accuracy and count per agent and daily period."""
    return _period(spark, folder, _classifier(), keys=["agent_name", PERIOD]).select(
        "agent_name", PERIOD, "prediction_count", "accuracy")


# ---------------------------------------------------------------------- whole jobs
def _run(spark: SparkSession, folder: str, scope, namespace: str, views: bool = True) -> DataFrame:
    plan = _plan(spark, folder, scope)
    return plan.publish(_targets(namespace), views=views)


def monitor_llm_agent_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The whole LLM-agent job at daily grain, published as tables and views."""
    return _run(spark, folder, standard_config(), "vigil_llm_daily")


def _daily_published(spark: SparkSession, folder: str, namespace: str) -> sinks.Targets:
    """The daily LLM-agent job published into ``namespace`` (tables and views)."""
    _run(spark, folder, standard_config(), namespace)
    return _targets(namespace)


def monitor_llm_agent_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The whole LLM-agent job at hourly grain."""
    return _run(spark, folder, standard_config(model_name="llm_hourly", time_grain="hour"), "vigil_llm_hourly")


def monitor_classification_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job for the intent classifier, with accuracy."""
    return _run(spark, folder, _classifier(), "vigil_intent_daily")


def monitor_regression_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job for the handling-time regressor, with mean absolute error."""
    return _run(spark, folder, _regressor(), "vigil_handle_time_daily")


def monitor_single_agent_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The LLM-agent job for one agent, filtering baseline and log alike."""
    cfg = standard_config(model_name="order_status_llm", agent_filter=HOT_AGENT)
    return _run(spark, folder, cfg, "vigil_single_agent", views=False)


def monitor_llm_agent_without_context(spark: SparkSession, folder: str) -> DataFrame:
    """The LLM-agent job with no retrieved-context column."""
    cfg = standard_config(model_name="llm_no_context", context_column=None)
    return _run(spark, folder, cfg, "vigil_no_context", views=False)


def monitor_every_agent_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The LLM-agent job once per agent across the fleet, in one plan."""
    return _run(spark, folder, Scope.per_value(standard_config(), "agent_name"), "vigil_every_agent", views=False)


# ---------------------------------------------------------------------- settings table
def _log_columns(spark: SparkSession, folder: str) -> list[str]:
    return tables.read_table(spark, folder, tables.LOG).columns


def validate_monitor_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Each monitor settings row marked valid or invalid, with the reason."""
    configs = tables.read_table(spark, folder, tables.CONFIGS)
    return validate_configs(configs, _log_columns(spark, folder))


def _configs(spark: SparkSession, folder: str) -> list[MonitorConfig]:
    """The valid settings rows; invalid ones are skipped."""
    return configs_from_table(tables.read_table(spark, folder, tables.CONFIGS), _log_columns(spark, folder), AS_OF)


def monitor_configured_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid settings row monitored in one plan; all models' metrics published together."""
    t = _configured_published(spark, folder, "vigil_configured")
    return spark.table(t.metrics)


def _configured_published(spark: SparkSession, folder: str, namespace: str) -> sinks.Targets:
    FleetPlan(*_inputs(spark, folder), _configs(spark, folder)).publish(_targets(namespace))
    return _targets(namespace)


def prediction_drift_in_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The configured models' metrics with the PSI of their predictions, which can raise a period's status."""
    plan = FleetPlan(*_inputs(spark, folder), _configs(spark, folder), with_predictions=True)
    return plan.publish(_targets("vigil_prediction_metrics"))


def missing_feature_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the configured models that go missing or take values their baseline never had."""
    return missing_features(FleetPlan(*_inputs(spark, folder), _configs(spark, folder)))


def split_hallucination_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each LLM model's hallucination rate, split into missing texts, failed retrieval and ignored context."""
    configs = [c for c in _configs(spark, folder) if c.model_type == "llm_agent" and c.has_context]
    return hallucination_causes(FleetPlan(*_inputs(spark, folder), configs))


def explain_classifier_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Which classes each configured classifier gets wrong, beside its baseline, and what it takes them for."""
    configs = [c for c in _configs(spark, folder) if c.model_type == "classification"]
    return classifier_errors(FleetPlan(*_inputs(spark, folder), configs))


def calibrate_psi_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """How often each configured model's drift thresholds fire on its own baseline, where every alarm is a false one."""
    baseline = tables.read_table(spark, folder, tables.BASELINE)
    configs = [c.replace(scoring_lookback_days=c.baseline_lookback_days) for c in _configs(spark, folder)]
    return false_alarms(FleetPlan(baseline, baseline, configs).detail)


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Release check: every agent's model version against its previous one, over the whole log."""
    return compare_versions(tables.read_table(spark, folder, tables.LOG), standard_config())


def publish_new_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Store the next baseline from the last 30 days of the log, in a table named for its date."""
    rows = new_baseline(tables.read_table(spark, folder, tables.LOG), standard_config())
    table = f"vigil_baselines.baseline_inferences_{AS_OF:%Y%m%d}"
    sinks.ensure_schema(spark, "vigil_baselines")
    sinks.write_table(rows, table)
    return spark.table(table)


# ---------------------------------------------------------------------- views, dashboards, alerts
def monitoring_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary view: every metrics row, newest period first."""
    t = _daily_published(spark, folder, "vigil_summary_view")
    return spark.table(t.view(t.summary_view))


def feature_drift_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feature-drift view: detail rows newest first, then highest PSI."""
    t = _daily_published(spark, folder, "vigil_feature_drift_view")
    return spark.table(t.view(t.feature_drift_view))


def latest_status_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """The stored latest view over all configured models: each model's newest row."""
    t = _configured_published(spark, folder, "vigil_latest_view")
    return spark.table(t.view(t.latest_view))


def kpi_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tiles per configured model from its newest period."""
    t = _configured_published(spark, folder, "vigil_kpi_tiles")
    return views.kpi_tiles(spark.table(t.view(t.latest_view)))


def metric_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series: max PSI, hallucination rate and request count over time."""
    t = _daily_published(spark, folder, "vigil_metric_series")
    return views.metric_series(spark.table(t.metrics))


def latest_feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard bars: every feature's PSI in the model's newest period."""
    return views.latest_feature_psi(_publish_detail(spark, folder, standard_config(), "vigil_latest_feature_psi"))


def drift_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table of feature name, PSI, status and period."""
    return views.drift_table(_publish_detail(spark, folder, standard_config(), "vigil_drift_table"))


def hallucination_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows for periods whose hallucination rate reaches 0.10, stored for a notifier."""
    t = _daily_published(spark, folder, "vigil_hallucination_alerts")
    alerts = views.hallucination_alerts(spark.table(t.metrics), 0.10)
    return sinks.write_alerts(alerts, f"{t.namespace}.alert_rows")


def psi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows for periods whose max PSI reaches 0.25, stored for a notifier."""
    t = _daily_published(spark, folder, "vigil_psi_alerts")
    alerts = views.psi_alerts(spark.table(t.metrics), 0.25)
    return sinks.write_alerts(alerts, f"{t.namespace}.alert_rows")


def fleet_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status board: each agent's newest period with its drift and hallucination figures."""
    board = views.latest(_run(spark, folder, Scope.per_value(standard_config(), "agent_name"),
                              "vigil_fleet_status", views=False))
    return board.select(F.col(MODEL).alias("agent_name"), PERIOD, "overall_status", "max_feature_psi",
                        "hallucination_rate_proxy", "request_count")


# ---------------------------------------------------------------------- data quality
def quarantine_unparseable_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature values that are not numbers, over both whole tables, stored in their own table."""
    baseline, scoring = _inputs(spark, folder)
    keep = ["request_id", "ingested_ts"]
    feats = list(NUMERIC)
    rows = unreadable_values(scoring, feats, tables.LOG, keep).unionByName(
        unreadable_values(baseline, feats, tables.BASELINE, keep))
    sinks.ensure_schema(spark, "vigil_quality")
    sinks.write_table(rows, "vigil_quality.quarantined_feature_values")
    return spark.table("vigil_quality.quarantined_feature_values")


def duplicate_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily period, the share of log rows that are copies or retries of a request."""
    return repeated_deliveries(tables.read_table(spark, folder, tables.LOG))


def late_landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily period, how many daily runs its rows missed and how late they landed."""
    return landing_profile(tables.read_table(spark, folder, tables.LOG))


# ---------------------------------------------------------------------- Kolmogorov-Smirnov
def ks_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Exact two-sample KS statistic per numeric feature and period."""
    return exact_ks(_plan(spark, folder).numeric_values).select(PERIOD, "feature_name", "ks", "n_baseline", "n_period")


def ks_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Exact KS per agent, numeric feature and period, each agent against its own baseline rows."""
    plan = _plan(spark, folder, Scope.per_value(standard_config(), "agent_name"))
    return exact_ks(plan.numeric_values).select(F.col(MODEL).alias("agent_name"), PERIOD, "feature_name", "ks",
                                                "n_baseline", "n_period")


def ks_feature_drift_grid(spark: SparkSession, folder: str) -> DataFrame:
    """KS per numeric feature and period on the grid of baseline percentiles."""
    return grid_ks(_plan(spark, folder).numeric_values).select(PERIOD, "feature_name", "ks", "n_baseline", "n_period")


# ---------------------------------------------------------------------- history
def _history_table(spark: SparkSession, folder: str, namespace: str) -> str:
    """The history table of the log in ``folder``; each log has its own."""
    sinks.ensure_schema(spark, namespace)
    return f"{namespace}.model_monitoring_history_{zlib.crc32(folder.encode()):08x}"


def monitor_configured_models_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """A month of hourly runs of all configured models, kept in one table by model and period.

    Each run would replace the periods inside its lookback, so a period keeps what its last covering run saw.
    All 720 runs are one plan, which computes each period once.
    """
    schedule = Schedule(datetime(2026, 11, 1, 1, tzinfo=timezone.utc), AS_OF)
    rows = FleetPlan(*_inputs(spark, folder), _configs(spark, folder), schedule).metrics()
    return replace_periods(rows, _history_table(spark, folder, "vigil_fleet_history"))


def status_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured model's bad periods merged into incidents, stored where a notifier reads them."""
    history = monitor_configured_models_hourly_history(spark, folder)
    return sinks.write_alerts(incidents_of(history), "vigil_fleet_history.status_incidents")


def refresh_recent_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental refresh: a run replaces only its own model's recomputed periods.

    The prior table holds an earlier run (run time 2026-11-24, only rows landed by
    then) for ``llm_daily`` and a copy of it as ``other_model``; the current run then
    replaces the periods it recomputed.
    """
    earlier = datetime(2026, 11, 24, tzinfo=timezone.utc)
    baseline, scoring = _inputs(spark, folder)
    run1 = MonitorPlan(baseline, scoring, standard_config(as_of=earlier, scoring_ingested_before=earlier)).metrics()
    prior = run1.unionByName(run1.withColumn(MODEL, F.lit("other_model")))
    table = "vigil_refresh.model_monitoring_metrics"
    sinks.ensure_schema(spark, "vigil_refresh")
    create_history(prior, table)
    run2 = MonitorPlan(baseline, scoring, standard_config()).metrics()
    return replace_periods(run2, table)


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: each day's run as scheduled at midnight, using only rows landed by then.

    All 30 runs are one plan.  Each adds its row for the day before it to the history table, where other
    days stay as they are; only the replayed days are returned.
    """
    first = datetime(2026, 11, 2, tzinfo=timezone.utc)
    scope = ReplayScope.daily(standard_config(model_name="llm_replay"), first, AS_OF)
    baseline, scoring = _inputs(spark, folder)
    rows = MonitorPlan(baseline, scoring, scope).metrics().withColumn(MODEL, F.lit("llm_replay"))
    history = replace_periods(rows, _history_table(spark, folder, "vigil_replay"))
    return history.filter((F.col(PERIOD) >= F.lit(first - timedelta(days=1))) & (F.col(PERIOD) < F.lit(AS_OF)))


def rolling_baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's feature drift against the 30 days before it, from stored summaries of those days."""
    log = tables.read_table(spark, folder, tables.LOG)
    summaries = store_summaries(log, standard_config(), _history_table(spark, folder, "vigil_rolling"))
    return rolling_drift(log, summaries, standard_config())


# ---------------------------------------------------------------------- streaming
def _stream(spark: SparkSession, folder: str, name: str, alerts: bool = False) -> StreamingMonitor:
    # New state needs new tables: periods of an earlier stream would stay in old ones.
    namespace = f"vigil_stream_{name}_{uuid.uuid4().hex[:12]}"
    baseline = tables.read_table(spark, folder, tables.BASELINE)
    monitor = StreamingMonitor(spark, baseline, standard_config(), _targets(namespace),
                               new_state_dir(spark, name),
                               alerts_table=f"{namespace}.alert_rows" if alerts else None)
    monitor.run(tables.read_log_stream(spark, folder))
    return monitor


def stream_monitoring_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The LLM-agent metrics table kept current from the log read as a stream."""
    m = _stream(spark, folder, "metrics")
    return spark.table(m.targets.metrics).select(*METRIC_COLUMNS)


def stream_feature_drift_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The feature detail table kept current from the log read as a stream."""
    m = _stream(spark, folder, "detail")
    return spark.table(m.targets.detail).select(*DETAIL_COLUMNS)


def stream_alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hallucination and PSI alert rows kept current from the streamed metrics."""
    m = _stream(spark, folder, "alerts", alerts=True)
    return spark.table(m.alerts_table)


def compact_stream_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stream's stored partial results into one per period and republish the metrics from them."""
    m = _stream(spark, folder, "compacted")
    m.compact()
    parts = m.republish()
    return spark.table(m.targets.metrics).join(parts, PERIOD).select(
        PERIOD, "partial_count", "request_count", "overall_status", "max_feature_psi", "hallucination_rate_proxy")
