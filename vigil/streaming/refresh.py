"""Keeping the monitoring tables current from the inference log read as a stream.

PSI needs all of a period's rows, so it cannot come from one micro-batch.  Each
micro-batch therefore only adds *additive* partial aggregates, stored by batch id:

* bucket counts ``(model, period, feature, bucket) -> n`` against bins fixed once
  from the frozen baseline;
* per-period sums for the quality and performance rates.

A replayed micro-batch (after a failure or restart) overwrites its own batch
folder, so nothing is counted twice.  The periods a micro-batch touched are then
recomputed from the partials of all batches and republished whole, with dynamic
partition overwrite of ``(model_name, metric_time)``.  A late row simply revises
its period; rows before the lookback never enter.  No state store is needed, and
progress is tracked by the stream's checkpoint in the shared checkpoint folder.

Compaction merges a period's partials into one that names the last batch it stands for.  Readers
take a period's newest merged partial and the batches after it, so it makes no difference where a
compaction breaks off, and a replayed batch that is merged already isn't counted again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.config import MonitorConfig
from vigil.operators import drift, edges as edges_op, quality, report, values, views
from vigil.operators.scope import MODEL, PERIOD, Scope
from vigil.operators.values import SIDE
from vigil.plans.refresh import PERIOD_KEY, replace_periods
from vigil.session import checkpoint_dir
from vigil.sources import sinks

# Per-row inputs of the period rates: each rate is the sum over the count of non-null values.
RATE_INPUTS = {
    "avg_response_length": "response_length",
    "hallucination_rate_proxy": "hallucination_proxy",
    "overconfidence_rate": "overconfident_language_flag",
    "accuracy": "_correct",
    "mae": "_abs_err",
}


@dataclass
class StreamingMonitor:
    """One model's outputs kept current from a streamed log against a frozen baseline."""

    spark: SparkSession
    baseline: DataFrame
    cfg: MonitorConfig
    targets: sinks.Targets
    state_dir: str
    alerts_table: str | None = None

    def __post_init__(self) -> None:
        self.scope = Scope.single(self.cfg)
        self.state_dir = self.state_dir.rstrip("/")
        sinks.ensure_schema(self.spark, self.targets.namespace)
        self._own_folders: set[tuple[str, int, int]] = set()  # partials written by this object
        self._freeze_baseline()

    # ------------------------------------------------------------------ baseline
    def _freeze_baseline(self) -> None:
        """Edges and baseline shares, computed once and stored with the stream's state.

        A restart reads them back, so stored counts keep their bins if the baseline has changed.
        """
        tagged = self.scope.baseline(self.baseline).withColumn(SIDE, F.lit("baseline")).withColumn(
            PERIOD, F.lit(None).cast("timestamp"))
        num = values.numeric_values(tagged, list(self.cfg.numeric_features))
        self.edges = self._frozen("edges", lambda: edges_op.baseline_edges(
            num.select(MODEL, "feature_name", "value"), self.cfg.bins, self.cfg.exact_edges, self.cfg.quantile_error))
        self.baseline_dist = self._frozen(
            "baseline_distribution", lambda: drift.distributions(self._observations(tagged, num)))

    def _frozen(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name``, built first if no run has finished writing it."""
        path = f"{self.state_dir}/{name}"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            # An interrupted first write leaves a folder without data files.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _observations(self, tagged: DataFrame, num: DataFrame) -> DataFrame:
        cols = [MODEL, SIDE, PERIOD, "feature_name", "feature_type", "bucket"]
        binned = edges_op.assign_bins(num, self.edges, self.cfg.bins)
        cat = values.categorical_values(tagged, list(self.cfg.categorical_features))
        return binned.withColumn("feature_type", F.lit("numeric")).select(*cols).unionByName(
            cat.withColumn("feature_type", F.lit("categorical")).select(*cols))

    # ------------------------------------------------------------------ one micro-batch
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        scoring = self.scope.scoring(batch).withColumn(SIDE, F.lit("scoring"))
        num = values.numeric_values(scoring, list(self.cfg.numeric_features))
        counts = self._observations(scoring, num).groupBy(
            MODEL, PERIOD, "feature_name", "feature_type", "bucket").agg(F.count(F.lit(1)).alias("n"))
        flags = quality.quality_flags(scoring, self.cfg)
        parts = []
        for name, column in RATE_INPUTS.items():
            parts += [F.sum(F.col(column).cast("double")).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n")]
        sums = flags.groupBy(MODEL, PERIOD).agg(F.count(F.lit(1)).alias("request_count"), *parts)
        # Partials are stored period first (period key in epoch microseconds, then batch
        # id) with dynamic partition overwrite: a replayed batch rewrites only its own
        # folders, so nothing is counted twice, and republishing lists only the folders
        # of the periods it touched.
        key = F.unix_micros(F.col(PERIOD)).alias(PERIOD_KEY)
        self._schemas = {"bucket_counts": counts.schema, "period_sums": sums.schema}
        # The write option (not a session setting) because a micro-batch runs on the
        # stream's own session.
        for kind, df in (("bucket_counts", counts), ("period_sums", sums)):
            (df.select("*", key, F.lit(batch_id).alias("batch_id")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD_KEY, "batch_id")
             .parquet(f"{self.state_dir}/{kind}"))
        # The periods this micro-batch touched: a handful of keys within the lookback.
        written = self._read(f"{self.state_dir}/period_sums/{PERIOD_KEY}=*/batch_id={batch_id}", "period_sums")
        touched_keys = sorted({r[0] for r in written.select(PERIOD_KEY).distinct().collect()})
        self._own_folders |= {(kind, key, batch_id) for kind in self._schemas for key in touched_keys}
        if touched_keys:
            self._republish(touched_keys)

    def _read(self, pattern: str, kind: str) -> DataFrame:
        """Stored partials matching ``pattern``; empty (with their schema) when none exist."""
        try:
            return self.spark.read.option("basePath", f"{self.state_dir}/{kind}").parquet(pattern)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            schema = T.StructType(self._schemas[kind].fields + [T.StructField(PERIOD_KEY, T.LongType()),
                                                                T.StructField("batch_id", T.LongType())])
            return self.spark.createDataFrame([], schema)

    def _stored(self, kind: str, periods: str = "*") -> DataFrame:
        """The partials that count: each period's newest merged one, if any, and the batches after it.

        A merged partial that stands for the batches up to ``b`` has the batch id ``-1 - b``.
        """
        rows = self._read(f"{self.state_dir}/{kind}/{PERIOD_KEY}={periods}", kind)
        merged = F.broadcast(rows.groupBy(PERIOD_KEY).agg(F.min("batch_id").alias("_merged")))  # one row per period
        newest, batch = F.col("_merged"), F.col("batch_id")
        return rows.join(merged, PERIOD_KEY).filter((newest >= 0) | (batch == newest) | (batch > -1 - newest)).drop("_merged")

    def _partials(self, kind: str, touched_keys: list[int]) -> DataFrame:
        """The partials of the touched periods, read from those periods' folders only."""
        keys = ",".join(str(k) for k in touched_keys)
        return self._stored(kind, f"{{{keys}}}").drop("batch_id", PERIOD_KEY)

    def compact(self) -> None:
        """Merge each period's partials into one, so that republishing it doesn't get slower with every batch.

        May run between batches at any time.  The merged partials are written first; of those they replace,
        the ones that this object wrote are then removed, and older ones are passed over by readers.
        """
        batch = F.col("batch_id")
        covered = F.when(batch < 0, -1 - batch).otherwise(batch)
        replaced = []
        for kind in ("bucket_counts", "period_sums"):
            rows = self._stored(kind)
            spans = rows.groupBy(PERIOD_KEY).agg(F.max(covered).alias("_upto"), F.count_distinct("batch_id").alias("_parts")).filter("_parts > 1")
            upto = {r[PERIOD_KEY]: r["_upto"] for r in spans.collect()}  # one row per period
            if not upto:
                continue
            sums = [c for c in rows.columns if c == "n" or c == "request_count" or c.endswith(("_sum", "_n"))]
            keys = [c for c in rows.columns if c not in (*sums, "batch_id")]
            new_id = self.spark.createDataFrame([(k, -1 - b) for k, b in upto.items()], f"{PERIOD_KEY} long, batch_id long")
            merged = rows.drop("batch_id").join(F.broadcast(new_id), PERIOD_KEY).groupBy(*keys, "batch_id").agg(*[F.sum(c).alias(c) for c in sums])
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PERIOD_KEY, "batch_id").parquet(f"{self.state_dir}/{kind}"))
            replaced += [(k, key, b) for k, key, b in self._own_folders if k == kind and key in upto and (b if b >= 0 else -1 - b) <= upto[key]]
            self._own_folders |= {(kind, key, -1 - b) for key, b in upto.items()}
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.state_dir).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for kind, key, number in replaced:
            files.delete(path(f"{self.state_dir}/{kind}/{PERIOD_KEY}={key}/batch_id={number}"), True)
            self._own_folders.discard((kind, key, number))

    def republish(self) -> DataFrame:
        """Recompute every stored period from its partials; returns each one's number of partials."""
        counts = self._stored("period_sums").groupBy(PERIOD).agg(F.count_distinct("batch_id").alias("partial_count"))
        self._republish([r[0] for r in self._stored("period_sums").select(PERIOD_KEY).distinct().collect()])
        return counts

    def _republish(self, touched_keys: list[int]) -> None:
        all_counts = self._partials("bucket_counts", touched_keys)
        counts = all_counts.groupBy(
            MODEL, PERIOD, "feature_name", "feature_type", "bucket").agg(F.sum("n").alias("n"))
        total = F.sum("n").over(Window.partitionBy(MODEL, PERIOD, "feature_name", "feature_type"))
        per = counts.select(MODEL, F.lit("scoring").alias(SIDE), PERIOD, "feature_name", "feature_type", "bucket",
                            "n", (F.col("n") / total).alias("pct"))
        dist = self.baseline_dist.select(*per.columns).unionByName(per)
        detail = report.feature_detail(drift.psi(dist, self.cfg.eps), self.scope)
        detail_rows = replace_periods(detail, self.targets.detail)

        all_sums = self._partials("period_sums", touched_keys)
        touched = all_sums.select(MODEL, PERIOD).distinct()
        sums = all_sums.groupBy(MODEL, PERIOD).agg(
            *[F.sum(c).alias(c) for c in all_sums.columns if c not in (MODEL, PERIOD)])

        rates = [F.when(F.col(f"{n}_n") > 0, F.col(f"{n}_sum") / F.col(f"{n}_n")).alias(n) for n in RATE_INPUTS]
        period = sums.select(MODEL, PERIOD, "request_count", F.col("request_count").alias("prediction_count"), *rates)
        summary = report.drift_summary(detail_rows.join(F.broadcast(touched), [MODEL, PERIOD], "left_semi"))
        metrics = report.monitoring_metrics(summary, period, self.scope, report.metric_extras(self.scope))
        stored = replace_periods(metrics, self.targets.metrics)
        if self.alerts_table:
            alerts = views.alert_rows(stored, self.cfg.hallucination_crit, self.cfg.psi_crit)
            sinks.write_table(alerts, self.alerts_table)

    # ------------------------------------------------------------------ the stream
    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Consume everything available in ``stream`` with ``foreachBatch``, then stop.

        Progress is checkpointed, so a later call with the same checkpoint resumes
        where this one ended and picks up only new input.
        """
        checkpoint = checkpoint or f"{self.state_dir}/checkpoint"
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's state under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/vigil-streams/{name}-{uuid.uuid4().hex[:12]}"
