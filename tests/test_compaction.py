"""Merging a stream's partial results: any number of batches, compactions, breaks and replays gives the batch result."""

from pyspark.sql import functions as F

from vigil import MonitorPlan, jobs
from vigil.sources import sinks, tables
from vigil.streaming.refresh import StreamingMonitor, new_state_dir

from helpers import spark_rows


def test_compaction_neither_loses_nor_doubles_rows(spark, sf001, monkeypatch):
    baseline, log = tables.load_inputs(spark, sf001)
    cfg = jobs.standard_config()
    part = F.pmod(F.xxhash64("request_id"), F.lit(4))
    batches = [log.filter(part == i) for i in range(4)]
    monitor = StreamingMonitor(spark, baseline, cfg, sinks.Targets(namespace="vigil_compaction_test"), new_state_dir(spark, "compaction-test"))
    monitor.process_batch(batches[0], 0)
    monitor.process_batch(batches[1], 1)
    # Merged partials are written, but the run breaks off before it removes what they replace.
    with monkeypatch.context() as broken:
        broken.setattr(monitor, "_own_folders", set())
        monitor.compact()
    monitor.process_batch(batches[1], 1)  # a replay of a merged batch
    monitor.compact()
    monitor.process_batch(batches[2], 2)
    monitor.process_batch(batches[3], 3)  # late rows of merged periods
    monitor.compact()
    monitor.compact()
    counts = monitor.republish()
    assert {r.partial_count for r in counts.collect()} == {1}
    stored = spark.table(monitor.targets.metrics)
    want = MonitorPlan(baseline, log, cfg).metrics()
    assert spark_rows(stored.select(*want.columns)) == spark_rows(want)
