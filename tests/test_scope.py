"""Scope rules: lookback bounds, UTC periods whatever the session time zone, config checks."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vigil import MonitorConfig, Scope
from vigil.operators.scope import period_start


def _rows(spark):
    times = ["2024-01-24 00:00:00", "2024-01-23 23:59:59", "2024-02-10 08:00:00", None, "2024-01-31 15:29:59"]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(times)], "request_id long, t string, agent_name string")
    df = df.withColumn("event_ts", F.to_utc_timestamp(F.to_timestamp("t"), "UTC")).drop("t")
    return df.withColumn("response", F.lit(None).cast("string")).withColumn("retrieved_context", F.lit(None).cast("string"))


def test_lookback_keeps_midnight_and_future_drops_earlier_and_null(spark):
    cfg = MonitorConfig(as_of=datetime(2024, 1, 31, 15, 30, tzinfo=timezone.utc), scoring_lookback_days=7)
    kept = sorted(r["request_id"] for r in Scope.single(cfg).scoring(_rows(spark)).collect())
    assert kept == [0, 2, 4]


def test_no_lookback_keeps_every_timed_row(spark):
    cfg = MonitorConfig(as_of=datetime(2024, 1, 31, tzinfo=timezone.utc), scoring_lookback_days=None)
    assert sorted(r["request_id"] for r in Scope.single(cfg).scoring(_rows(spark)).collect()) == [0, 1, 2, 4]


def test_agent_filter_is_exact_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, "bot"), (2, "Bot"), (3, None), (4, "bot ")], "request_id long, agent_name string")
    df = df.withColumn("event_ts", F.lit(datetime(2024, 1, 30, tzinfo=timezone.utc)))
    df = df.withColumn("response", F.lit(None).cast("string")).withColumn("retrieved_context", F.lit(None).cast("string"))
    cfg = MonitorConfig(as_of=datetime(2024, 1, 31, tzinfo=timezone.utc), agent_filter="bot")
    assert [r["request_id"] for r in Scope.single(cfg).baseline(df).collect()] == [1]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_periods_are_utc_whatever_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1_700_000_123,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        row = df.select(F.unix_seconds(period_start(F.col("ts"), "day")).alias("d"),
                        F.unix_seconds(period_start(F.col("ts"), "hour")).alias("h")).collect()[0]
        assert row["d"] == 1_700_000_123 // 86400 * 86400
        assert row["h"] == 1_700_000_123 // 3600 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("changes", [
    {"model_type": "LLM_agent"},
    {"time_grain": "daily"},
    {"model_type": "classification"},
    {"model_type": "llm_agent", "response_column": None},
    {"scoring_lookback_days": 0},
    {"psi_warn": 0.3},
    {"hallucination_warn": 0.2},
])
def test_invalid_settings_are_rejected_before_reading(changes):
    with pytest.raises(ValueError):
        MonitorConfig(**changes)


def test_many_models_need_unique_names():
    cfg = MonitorConfig(as_of=datetime(2024, 1, 31, tzinfo=timezone.utc))
    with pytest.raises(ValueError):
        Scope.many([cfg, cfg])
