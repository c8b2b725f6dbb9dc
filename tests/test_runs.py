"""Whole runs: one plan for many models equals separate runs; history and streams equal batch."""

import os
import shutil
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from vigil import MonitorPlan, jobs
from vigil.plans.fleet import configs_from_table, validate_configs
from vigil.plans.fleet_plan import FleetPlan
from vigil.plans.refresh import ReplayScope, replace_periods
from vigil.sources import sinks, tables
from vigil.streaming.refresh import StreamingMonitor

from helpers import spark_rows

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def _inputs(spark, folder):
    return tables.load_inputs(spark, folder)


def test_validation_flags_bad_rows(spark, sf001):
    rows = {r["model_name"]: r for r in jobs.validate_monitor_configs(spark, sf001).collect()}
    assert rows["legacy_llm_typo"]["is_valid"] is False and "model_type" in rows["legacy_llm_typo"]["problem"]
    assert rows["grain_typo_regressor"]["is_valid"] is False and "time_grain" in rows["grain_typo_regressor"]["problem"]
    assert sum(r["is_valid"] for r in rows.values()) == 10
    assert all(r["problem"] is None for r in rows.values() if r["is_valid"])


def test_validation_catches_missing_columns_and_thresholds(spark, sf001):
    configs = tables.read_table(spark, sf001, "monitor_configs")
    broken = configs.limit(1).withColumn("model_name", F.lit("x")).withColumn(
        "numeric_features", F.array(F.lit("no_such_column"))).withColumn("psi_warn", F.lit(0.5))
    row = validate_configs(broken, tables.read_table(spark, sf001, "inference_logs").columns).collect()[0]
    assert row["is_valid"] is False
    assert "no_such_column" in row["problem"] and "psi_warn" in row["problem"]


def test_many_models_in_one_plan_equal_separate_runs(spark, sf001):
    baseline, scoring = _inputs(spark, sf001)
    configs = configs_from_table(tables.read_table(spark, sf001, "monitor_configs"),
                                 scoring.columns, AS_OF)
    together = FleetPlan(baseline, scoring, configs).metrics()
    got = spark_rows(together)
    want = []
    for cfg in configs:
        single = MonitorPlan(baseline, scoring, cfg).metrics()
        for c in ("accuracy", "mae"):
            if c not in single.columns:
                single = single.withColumn(c, F.lit(None).cast("double"))
        want += spark_rows(single.select(*together.columns))
    assert got == sorted(want, key=repr)


def test_every_agent_equals_single_agent_runs(spark, sf001):
    fleet = spark_rows(jobs.monitor_every_agent_daily(spark, sf001).filter(
        F.col("model_name").isin("order_status_bot_v5", "billing_helper_v3")))
    baseline, scoring = _inputs(spark, sf001)
    want = []
    for agent in ("order_status_bot_v5", "billing_helper_v3"):
        cfg = jobs.standard_config(model_name=agent, agent_filter=agent)
        want += spark_rows(MonitorPlan(baseline, scoring, cfg).metrics())
    assert fleet == sorted(want, key=repr)


def test_replay_equals_separate_daily_runs(spark, sf001):
    baseline, scoring = _inputs(spark, sf001)
    first, last = datetime(2026, 11, 20, tzinfo=timezone.utc), datetime(2026, 11, 23, tzinfo=timezone.utc)
    scope = ReplayScope.daily(jobs.standard_config(model_name="r"), first, last)
    got = spark_rows(MonitorPlan(baseline, scoring, scope).metrics().withColumn("model_name", F.lit("r")))
    want = []
    for cfg in scope.configs:
        run = MonitorPlan(baseline, scoring, jobs.standard_config(
            model_name="r", as_of=cfg.as_of, scoring_ingested_before=cfg.as_of)).metrics()
        day_before = cfg.as_of.replace(tzinfo=None) - timedelta(days=1)
        want += spark_rows(run.filter(F.col("metric_time") == F.lit(day_before)))
    assert got == sorted(want, key=repr)


def test_refresh_replaces_only_recomputed_periods(spark, sf001):
    out = jobs.refresh_recent_periods(spark, sf001)
    rows = out.collect()
    stored = spark_rows(out)
    keys = [(r["model_name"], r["metric_time"]) for r in rows]
    assert len(keys) == len(set(keys))
    llm_days = sorted(t.day for m, t in keys if m == "llm_daily")
    other_days = sorted(t.day for m, t in keys if m == "other_model")
    assert llm_days == list(range(17, 31)) and other_days == list(range(17, 24))
    baseline, scoring = _inputs(spark, sf001)
    run2 = spark_rows(MonitorPlan(baseline, scoring, jobs.standard_config()).metrics())
    assert [r for r in stored if r[0] == "llm_daily" and r[1].day >= 24] == run2
    # Running the second run again changes nothing.
    again = replace_periods(MonitorPlan(baseline, scoring, jobs.standard_config()).metrics(),
                            "vigil_refresh.model_monitoring_metrics")
    assert spark_rows(again) == stored


def _publish_files(df, staging, target, first):
    """Write ``df`` as a few time-ordered files and move them into the streamed folder."""
    df.repartitionByRange(3, "ingested_ts").sortWithinPartitions("ingested_ts").write.parquet(staging)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    for i, name in enumerate(parts):
        shutil.copy(f"{staging}/{name}", f"{target}/inference_logs-{first + i:03d}.parquet")


def test_stream_with_restart_equals_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="vigil-stream-", dir="/tmp")
    log = tables.read_table(spark, sf001, "inference_logs")
    # The log split into time-ordered files by landing day; the first run sees only the early ones.
    days = sorted(r[0] for r in log.select(F.to_date("ingested_ts")).distinct().collect())
    cut = days[len(days) // 2]
    early = log.filter(F.to_date("ingested_ts") < F.lit(cut))
    late = log.filter(F.to_date("ingested_ts") >= F.lit(cut))
    os.makedirs(f"{folder}/log")
    _publish_files(early, f"{folder}/part1", f"{folder}/log", first=0)
    baseline = tables.read_table(spark, sf001, "baseline_inferences")
    targets = sinks.Targets(namespace="vigil_stream_test")
    state = f"{folder}/state"
    monitor = StreamingMonitor(spark, baseline, jobs.standard_config(), targets, state,
                               alerts_table="vigil_stream_test.alerts")
    stream = tables.read_log_stream(spark, f"{folder}/log", max_files_per_trigger=1)
    monitor.run(stream)
    _publish_files(late, f"{folder}/part2", f"{folder}/log", first=100)
    # The restart keeps the first edges and shares, whatever has become of the baseline.
    restarted = StreamingMonitor(spark, baseline.limit(0), jobs.standard_config(), targets, state,
                                 alerts_table="vigil_stream_test.alerts")
    restarted.run(tables.read_log_stream(spark, f"{folder}/log", max_files_per_trigger=1))
    base_in, score_in = _inputs(spark, sf001)
    plan = MonitorPlan(base_in, score_in, jobs.standard_config())
    assert spark_rows(spark.table(targets.metrics).select(*plan.metrics().columns)) == spark_rows(plan.metrics())
    assert spark_rows(spark.table(targets.detail).select(*plan.detail.columns)) == spark_rows(plan.detail)
    from vigil.operators.views import alert_rows
    assert spark_rows(spark.table("vigil_stream_test.alerts")) == spark_rows(alert_rows(plan.metrics()))


def test_a_second_run_on_a_shorter_log_leaves_no_old_periods(spark, sf001):
    folder = tempfile.mkdtemp(prefix="vigil-shorter-", dir="/tmp")
    tables.read_table(spark, sf001, "baseline_inferences").write.parquet(f"{folder}/baseline_inferences.parquet")
    log = tables.read_table(spark, sf001, "inference_logs")
    log.filter("event_ts < '2026-11-28'").write.parquet(f"{folder}/inference_logs.parquet")
    for job in (jobs.stream_monitoring_metrics, jobs.replay_daily_runs):
        latest = [job(spark, f).agg(F.max("metric_time").cast("date").cast("string")).first()[0] for f in (sf001, folder)]
        assert latest[0] > "2026-11-27" and latest[1] <= "2026-11-27"


def test_agent_specific_models_in_one_plan_equal_separate_runs(spark, sf001):
    baseline, scoring = _inputs(spark, sf001)
    configs = [jobs.standard_config(model_name=a, agent_filter=a) for a in ("order_status_bot_v5", "billing_helper_v3")]
    together = spark_rows(FleetPlan(baseline, scoring, configs).metrics().drop("accuracy", "mae"))
    want = []
    for cfg in configs:
        want += spark_rows(MonitorPlan(baseline, scoring, cfg).metrics())
    assert together == sorted(want, key=repr)


def test_prediction_drift_per_model_equals_single_runs(spark, sf001):
    rows = {r["model_name"]: r for r in jobs.prediction_drift_per_model(spark, sf001).collect()}
    assert {"intent_classifier", "handle_time_regressor"} <= set(rows)
    got = spark_rows(jobs.prediction_drift_per_model(spark, sf001).filter(
        F.col("model_name") == "intent_classifier").select("metric_time", "feature_name", "psi", "drift_status"))
    assert got == spark_rows(jobs.prediction_class_drift(spark, sf001))
    got = spark_rows(jobs.prediction_drift_per_model(spark, sf001).filter(
        F.col("model_name") == "handle_time_regressor").select("metric_time", "feature_name", "psi", "drift_status"))
    assert got == spark_rows(jobs.prediction_value_drift(spark, sf001))


def test_ks_per_agent_equals_single_agent_runs(spark, sf001):
    from vigil.operators.ks import exact_ks
    got = spark_rows(jobs.ks_per_agent(spark, sf001).filter(F.col("agent_name") == "order_status_bot_v5").drop("agent_name"))
    baseline, scoring = _inputs(spark, sf001)
    plan = MonitorPlan(baseline, scoring, jobs.standard_config(agent_filter="order_status_bot_v5"))
    want = spark_rows(exact_ks(plan.numeric_values).select("metric_time", "feature_name", "ks", "n_baseline", "n_period"))
    assert got == want and got
