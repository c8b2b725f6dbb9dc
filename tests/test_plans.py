"""Plan shape: work stays in the JVM, filters and column pruning reach the scans."""

import re

from vigil import MonitorPlan, jobs
from vigil.plans.fleet import configs_from_table
from vigil.plans.fleet_plan import FleetPlan
from vigil.sources import tables


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _plan(spark, folder, scope=None):
    baseline, scoring = tables.load_inputs(spark, folder)
    return MonitorPlan(baseline, scoring, scope or jobs.standard_config())


def test_no_python_evaluation_in_the_job(spark, sf001):
    plan = _plan(spark, sf001)
    for df in (plan.detail, plan.metrics(), plan.flags):
        text = _plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookback_filter_is_pushed_to_the_scan(spark, sf001):
    text = _plan_text(_plan(spark, sf001).scoring_rows.select("request_id"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(event_ts" in line for line in scans)


def test_drift_scan_does_not_read_text_columns(spark, sf001):
    text = _plan_text(_plan(spark, sf001).detail)
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        assert "retrieved_context" not in schema and "response" not in schema and "prompt" not in schema


def _fleet(spark, folder, models=None):
    baseline, log = tables.load_inputs(spark, folder)
    configs = configs_from_table(tables.read_table(spark, folder, "monitor_configs"), log.columns, jobs.AS_OF)
    return FleetPlan(baseline, log, configs[:models])


def test_configured_models_share_their_scans(spark, sf001):
    many, few = (_plan_text(_fleet(spark, sf001, n).metrics()) for n in (None, 2))
    assert many.count("inference_logs.parquet") == few.count("inference_logs.parquet")


def test_log_rows_are_counted_before_they_meet_models(spark, sf001):
    lines = _fleet(spark, sf001).observations._jdf.queryExecution().optimizedPlan().toString().splitlines()
    above, reads = [], 0
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, x) for d, x in above if d < depth] + [(depth, line)]
        if "Relation [" in line:
            reads += 1
            upwards = [x for _, x in reversed(above) if "Aggregate [" in x or "isnull(_only" in x]
            assert "Aggregate [" in upwards[0] and any("isnull(_only" in x for x in upwards)
    assert reads >= 4


def test_each_text_is_tokenised_once_per_row(spark, sf001):
    for plan in (_plan(spark, sf001), _fleet(spark, sf001)):
        text = _plan_text(plan.period_metrics)
        # One split for the response and one for the context, however many models share the row.
        assert text.count("split(") == 2 and text.count("array_intersect(") == 1


def test_scan_count_does_not_grow_with_features(spark, sf001):
    few = _plan(spark, sf001, jobs.standard_config(numeric_features=("feature_1",),
                                                    categorical_features=("feature_cat_1",)))
    many = _plan(spark, sf001, jobs.standard_config(
        numeric_features=("feature_1", "feature_2", "feature_3", "feature_4", "pred_value", "label_value"),
        categorical_features=("feature_cat_1", "feature_cat_2", "feature_cat_3", "pred_class")))
    assert _plan_text(few.detail).count("FileScan parquet") == _plan_text(many.detail).count("FileScan parquet")
