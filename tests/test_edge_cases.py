"""Cases that separate runs, layouts and distributions could get wrong."""

from datetime import datetime, timezone

import pytest

from vigil import MonitorConfig, MonitorPlan
from vigil.operators.ks import grid_ks
from vigil.operators.values import categorical_values, numeric_values
from vigil.plans.fleet_plan import FleetPlan
from vigil.sources.tables import read_log_stream

NOW = datetime(2026, 12, 1, tzinfo=timezone.utc)


def test_grid_ks_reports_total_drift(spark):
    rows = [("m", "baseline", None, "f", float(v)) for v in range(10)]
    rows += [("m", "scoring", datetime(2026, 11, 30), "f", 100.0 + v) for v in range(4)]
    values = spark.createDataFrame(rows, "model_name string, side string, metric_time timestamp, feature_name string, value double")
    (found,) = grid_ks(values).collect()
    assert (found.ks, found.n_baseline, found.n_period) == (1.0, 10, 4)


@pytest.mark.parametrize("read", [numeric_values, categorical_values])
def test_unknown_features_are_named(spark, read):
    with pytest.raises(ValueError, match="amuont"):
        read(spark.range(1), ["amuont"])


def test_log_stream_reads_file_directory_and_uri(spark, tmp_path):
    log = spark.range(7).withColumnRenamed("id", "request_id")
    log.repartition(3).write.parquet(f"{tmp_path}/inference_logs.parquet")
    spark.range(5).write.parquet(f"{tmp_path}/other.parquet")
    for n, folder in enumerate((str(tmp_path), tmp_path.as_uri())):
        query = read_log_stream(spark, folder).writeStream.format("memory").queryName(f"log_{n}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"log_{n}").count() == 7


def test_scores_do_not_depend_on_the_number_of_models(spark):
    day = datetime(2026, 11, 30)
    rows = [("a", day, day, 1, label) for label in (1.0, 3.0, None)]
    log = spark.createDataFrame(rows, "agent_name string, event_ts timestamp, ingested_ts timestamp, guess int, truth double")
    models = [
        MonitorConfig(model_name=kind, model_type=kind, prediction_column="guess", label_column="truth", numeric_features=(), categorical_features=(), as_of=NOW)
        for kind in ("classification", "regression")
    ]
    alone = [MonitorPlan(log, log, m).period_metrics.first() for m in models]
    together = {r.model_name: r for r in FleetPlan(log, log, models).period_metrics.collect()}
    for found in (alone, [together["classification"], together["regression"]]):
        assert (found[0].accuracy, found[0].mae) == (pytest.approx(1 / 3), None)
        assert (found[1].accuracy, found[1].mae) == (None, 1.0)
