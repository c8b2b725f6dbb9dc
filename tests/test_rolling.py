"""Rolling baselines: merged daily summaries against the raw rows of the days before."""

from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vigil import MonitorPlan, jobs
from vigil.plans.rolling import rolling_drift, store_summaries
from vigil.sources import sinks, tables

from helpers import spark_rows


def test_each_day_against_the_raw_days_before(spark, sf001):
    log = tables.read_table(spark, sf001, "inference_logs")
    found = jobs.rolling_baseline_drift(spark, sf001).collect()
    days = sorted({r.metric_time for r in found})
    for day in (days[0], days[12], days[-1]):
        start = day.replace(tzinfo=timezone.utc)
        before = log.filter((F.col("event_ts") >= F.lit(start - timedelta(days=30))) & (F.col("event_ts") < F.lit(start)))
        own = log.filter((F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(start + timedelta(days=1))))
        # So few values fit the sketches whole, so shares and edges are those of the raw rows.
        plan = MonitorPlan(before, own, jobs.standard_config(baseline_lookback_days=None, scoring_lookback_days=None))
        edges = {r.feature_name: r.edges for r in plan.edges.collect()}
        want = {(r.feature_name, r.feature_type): (r.psi, r.drift_status) for r in plan.detail.collect()}
        got = {(r.feature_name, r.feature_type): r for r in found if r.metric_time == day}
        assert set(got) == set(want)
        for key, row in got.items():
            assert (row.psi, row.drift_status) == (pytest.approx(want[key][0]), want[key][1])
            assert row.edges == (edges[key[0]] if key[1] == "numeric" else None)


def test_a_new_day_needs_no_older_rows(spark, sf001):
    log, cfg = tables.read_table(spark, sf001, "inference_logs"), jobs.standard_config()
    last = F.col("event_ts") >= "2026-11-30"
    sinks.ensure_schema(spark, "vigil_rolling_test")
    store_summaries(log.filter(~last), cfg, "vigil_rolling_test.days")
    summaries = store_summaries(log.filter(last), cfg, "vigil_rolling_test.days")
    whole = jobs.rolling_baseline_drift(spark, sf001).filter(F.col("metric_time") >= "2026-11-30")
    assert spark_rows(rolling_drift(log.filter(last), summaries, cfg)) == spark_rows(whole)
