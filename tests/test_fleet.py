"""Fleet jobs: hourly history, incidents, prediction drift, calibration, release checks, new baselines, deliveries."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vigil import MonitorPlan, jobs
from vigil.operators.deliveries import landing_profile, repeated_deliveries
from vigil.operators.incidents import status_incidents
from vigil.plans.fleet import configs_from_table
from vigil.plans.fleet_plan import FleetPlan, Schedule
from vigil.plans.new_baseline import new_baseline
from vigil.plans.refresh import replace_periods
from vigil.plans.versions import compare_versions
from vigil.sources import sinks, tables

from helpers import spark_rows

UTC = timezone.utc
FIRST = datetime(2026, 11, 1, 1, tzinfo=UTC)


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return tables.load_inputs(spark, sf001)


@pytest.fixture(scope="module")
def configs(spark, sf001, inputs):
    return configs_from_table(tables.read_table(spark, sf001, "monitor_configs"), inputs[1].columns, jobs.AS_OF)


def one_run(inputs, cfg, run, columns):
    """The metrics of one model as a run at ``run`` sees them."""
    metrics = MonitorPlan(*inputs, cfg.replace(as_of=run, scoring_ingested_before=run)).metrics()
    missing = [F.lit(None).cast("double").alias(c) for c in ("accuracy", "mae") if c not in metrics.columns]
    return metrics.select("*", *missing).select(*columns)


def test_history_keeps_what_the_last_covering_run_saw(inputs, configs):
    # Different lookbacks on both sides give models different last runs and baselines.
    by_name = {c.model_name: c for c in configs}
    chosen = [by_name["all_agents_llm"].replace(baseline_lookback_days=12), by_name["handle_time_regressor_hot"],
              by_name["intent_classifier"].replace(scoring_lookback_days=3)]
    history = FleetPlan(*inputs, chosen, Schedule(FIRST, jobs.AS_OF)).metrics().cache()
    for cfg in chosen:
        for day in (at("2026-10-26"), at("2026-11-12"), at("2026-11-25")):
            run = min(jobs.AS_OF, day + timedelta(days=cfg.scoring_lookback_days, hours=23))
            inside = (F.col("metric_time") >= F.lit(day)) & (F.col("metric_time") < F.lit(day + timedelta(days=1)))
            want = spark_rows(one_run(inputs, cfg, run, history.columns).filter(inside)) if run >= FIRST else []
            assert spark_rows(history.filter(inside & (F.col("model_name") == cfg.model_name))) == want


def test_repeating_the_last_hourly_run_changes_nothing(spark, sf001, inputs, configs):
    history = jobs.monitor_configured_models_hourly_history(spark, sf001)
    before = spark_rows(history)
    last = FleetPlan(*inputs, configs, Schedule(jobs.AS_OF, jobs.AS_OF)).metrics()
    assert spark_rows(replace_periods(last, jobs._history_table(spark, sf001, "vigil_fleet_history"))) == before


def test_history_keeps_both_hours_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    hours = [at("2026-11-01T08:00"), at("2026-11-01T09:00"), at("2026-11-01T10:00")]
    sinks.ensure_schema(spark, "vigil_clock_test")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = spark.createDataFrame([("m", int(h.timestamp()), i) for i, h in enumerate(hours)], "model_name string, s long, n int")
        rows = rows.select("model_name", F.timestamp_seconds("s").alias("metric_time"), "n")
        replace_periods(rows, "vigil_clock_test.history")
        stored = replace_periods(rows.filter("n = 1").withColumn("n", F.lit(7)), "vigil_clock_test.history")
        found = {r.s: r.n for r in stored.select(F.unix_seconds("metric_time").alias("s"), "n").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {int(h.timestamp()): n for h, n in zip(hours, (0, 7, 2), strict=True)}


def test_incidents_are_unbroken_runs(spark, sf001):
    # n, w and c stand for a normal, a warning and a critical hour; a dot is an hour without a row.
    def rows(model, text):
        status = {"n": "normal", "w": "warning", "c": "critical"}
        return [(model, at("2026-11-01") + timedelta(hours=i), status[s], float(i) if i % 2 else None, None) for i, s in enumerate(text) if s != "."]
    schema = "model_name string, metric_time timestamp, overall_status string, max_feature_psi double, hallucination_rate_proxy double"
    table = spark.createDataFrame(rows("a", "ww.cnnwn.w") + rows("b", "nnn") + rows("c", "wn"), schema)
    found = sorted((r.model_name, r.started_at.hour, r.last_at.hour, r.period_count, r.worst_status, r.peak_feature_psi, r.is_open) for r in status_incidents(table).collect())
    assert found == [("a", 0, 3, 3, "critical", 3.0, False), ("a", 6, 6, 1, "warning", None, False), ("a", 9, 9, 1, "warning", 9.0, True), ("c", 0, 0, 1, "warning", None, False)]
    history = jobs.monitor_configured_models_hourly_history(spark, sf001)
    total = jobs.status_incidents(spark, sf001).agg(F.sum("period_count")).first()[0]
    assert total == history.filter("overall_status <> 'normal'").count()


def test_prediction_drift_only_adds_to_the_metrics(spark, sf001):
    plain = {(r.model_name, r.metric_time): r.asDict() for r in jobs.monitor_configured_models(spark, sf001).collect()}
    drift = {(r.model_name, r.metric_time): r.psi for r in jobs.prediction_drift_per_model(spark, sf001).collect()}
    order = ["normal", "warning", "critical"]
    found = jobs.prediction_drift_in_metrics(spark, sf001).collect()
    assert len(found) == len(plain) and any(r.prediction_psi is not None for r in found)
    for row in found:
        own, key = row.asDict(), (row.model_name, row.metric_time)
        psi, status = own.pop("prediction_psi"), own.pop("overall_status")
        old = plain[key].pop("overall_status")
        assert psi == pytest.approx(drift.get(key))
        level = 0 if psi is None else (psi >= 0.10) + (psi >= 0.25)
        assert order.index(status) == max(order.index(old), level)
        assert all(v == (pytest.approx(plain[key][c]) if isinstance(v, float) else plain[key][c]) for c, v in own.items())


def test_calibration_against_sorted_scores(spark, sf001, inputs, configs):
    baseline = inputs[0]
    found = {(r.model_name, r.feature_name, r.feature_type): r[3:] for r in jobs.calibrate_psi_thresholds(spark, sf001).collect()}
    for cfg in configs:
        if cfg.model_name in ("handle_time_regressor_hot", "warranty_llm"):
            scores = defaultdict(list)
            for r in MonitorPlan(baseline, baseline, cfg.replace(scoring_lookback_days=cfg.baseline_lookback_days)).detail.collect():
                scores[r.feature_name, r.feature_type].append(r.psi)
            assert {k[1:] for k in found if k[0] == cfg.model_name} == set(scores)
            for feature, psi in scores.items():
                n = len(psi)
                want = (n, sum(0.10 <= p < 0.25 for p in psi), sum(p >= 0.25 for p in psi), sorted(psi)[n - math.floor(n / 20) - 1])
                assert tuple(found[cfg.model_name, *feature]) == pytest.approx(want)


def test_versions_equal_separate_comparisons(spark, inputs):
    log = inputs[1]
    third = log.filter("agent_name = 'order_status_bot_v5' and request_id % 3 = 0").withColumn("model_version", F.lit("2026.9.1"))
    log = log.filter("agent_name in ('order_status_bot_v5', 'billing_helper_v3') or agent_name is null").unionByName(third)
    found = {(r.agent_name, r.model_version): r for r in compare_versions(log, jobs.standard_config()).collect()}
    assert {k: r.previous_version for k, r in found.items() if k[0] == "order_status_bot_v5"} == {
        ("order_status_bot_v5", "2026.10.7"): "2026.9.1", ("order_status_bot_v5", "2026.11.2"): "2026.10.7"}
    one_day = F.lit(jobs.AS_OF - timedelta(days=1)).cast("timestamp")
    for (agent, version), row in found.items():
        own, before = (log.filter((F.col("agent_name") == agent) & (F.col("model_version") == v)).withColumn("event_ts", one_day) for v in (version, row.previous_version))
        want = MonitorPlan(before, own, jobs.standard_config()).metrics().first()
        rates = [MonitorPlan(before, x, jobs.standard_config()).period_metrics.first().hallucination_rate_proxy for x in (own, before)]
        assert (row.request_count, row.overall_status) == (want.request_count, want.overall_status)
        assert (row.max_feature_psi, row.hallucination_rate_proxy, row.previous_hallucination_rate_proxy) == pytest.approx((want.max_feature_psi, *rates))
        got = [MonitorPlan(before, own, cfg).period_metrics.first() for cfg in (jobs._classifier(), jobs._regressor())]
        assert (row.accuracy, row.mae) == pytest.approx((got[0].accuracy, got[1].mae))


def test_new_baseline_keeps_copies_and_drops_retries(spark, sf001, inputs):
    # Made-up deliveries of one request: twice at 10:00 and once at 10:05.
    row = inputs[1].filter("event_ts >= '2026-11-10' and retrieved_context is not null").limit(1)
    row = row.withColumn("response", F.col("retrieved_context")).withColumn("request_id", F.lit(1).cast("long"))
    times = spark.createDataFrame([(0,), (0,), (5,)], "m int")
    log = row.crossJoin(times).withColumn("ingested_ts", F.lit(at("2026-11-10T10:00")) + F.make_interval(mins=F.col("m"))).drop("m")
    assert [r.ingested_ts.minute for r in new_baseline(log, jobs.standard_config()).collect()] == [0, 0]
    before = spark_rows(inputs[0])
    jobs.publish_new_baseline(spark, sf001)
    assert spark_rows(tables.read_table(spark, sf001, "baseline_inferences")) == before


def test_deliveries_in_any_row_order(spark):
    # Made-up deliveries; NaN equals NaN, and a null and its neighbour do not change places.
    nan, day = float("nan"), at("2026-11-10T09:00")
    rows = [(1, day, at("2026-11-12T06:00"), nan, "a", None)] * 2 + [(1, day, at("2026-11-12T07:00"), nan, "a", None), (2, None, day, 1.0, None, "a"), (2, day, day, 1.0, "a", None)]
    schema = "request_id long, event_ts timestamp, ingested_ts timestamp, x double, s string, t string"
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, schema).repartition(3)
        assert [tuple(r)[1:] for r in repeated_deliveries(table).collect()] == [(4, 1, 1, 0.5)]
        assert sorted(tuple(r)[1:] for r in landing_profile(table).collect()) == [(0, 1, 0.25, 0.0), (2, 3, 1.0, 31.0)]
