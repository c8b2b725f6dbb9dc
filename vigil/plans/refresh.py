"""Keeping history: incremental refresh and backfill of the metrics table.

The history table is stored partitioned by model and period and written with dynamic partition overwrite, so a run replaces exactly the periods
it recomputed (always whole periods) and leaves every other model and older
period alone.  Re-running the same run rewrites the same partitions with the same
rows, so it is idempotent.

Partitions are named by the period's time in microseconds, not by its local time, which
two hours share when clocks go back.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.config import MonitorConfig
from vigil.operators.scope import MODEL, PERIOD, Scope, period_start
from vigil.sources.sinks import DEFAULT_FORMAT, write_table

PERIOD_KEY = "period_key"
KEYS = [MODEL, PERIOD_KEY]


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PERIOD_KEY, F.unix_micros(PERIOD))


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def replace_partitions(rows: DataFrame, table: str, keys: list[str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace the partitions of ``table`` that ``rows`` has, by ``keys``, and return the stored table.

    Creates the table when it does not exist.
    """
    spark = rows.sparkSession
    if not table_exists(spark, table):
        write_table(rows, table, fmt, keys)
    else:
        with dynamic_partition_overwrite(spark):
            rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def replace_periods(rows: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace the models' periods that are present in ``rows``; returns the stored table with the same columns."""
    return replace_partitions(_keyed(rows), table, KEYS, fmt).select(*rows.columns)


def create_history(rows: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Start ``table`` afresh from ``rows`` (a prior state), partitioned by model and period."""
    write_table(_keyed(rows), table, fmt, KEYS)
    return rows.sparkSession.table(table).select(*rows.columns)


@dataclass(frozen=True)
class ReplayScope(Scope):
    """Daily runs ``D`` as they would have run at midnight ``D``, all in one plan.

    Run ``D`` keeps the log rows that had landed before ``D`` and reports period
    ``D - 1``.  A period's metrics depend only on its own rows and the baseline, so
    every log row belongs to at most one run (the day after its period) and is
    never copied.

    Baselines are shared: run ``D`` sees the baseline rows from its cutoff on, and
    runs whose cutoffs fall before the same first baseline day see the same rows.
    Each run is mapped to that day (its baseline key); baseline rows are copied once
    per distinct key, not once per run.  ``model_name`` inside the plan is the
    baseline key; callers relabel the output.
    """

    run_days: tuple[datetime, ...] = ()

    @classmethod
    def daily(cls, template: MonitorConfig, first: datetime, last: datetime) -> "ReplayScope":
        days = []
        d = first
        while d <= last:
            days.append(d)
            d = d + timedelta(days=1)
        configs = tuple(template.replace(model_name=_run_name(d), as_of=d, scoring_ingested_before=d) for d in days)
        return cls(configs, None, None, tuple(c.as_of for c in configs))

    def _runs(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("_run", T.StringType()),
            T.StructField("_baseline_cutoff", T.TimestampType()),
        ])
        rows = [(c.model_name, c.baseline_cutoff) for c in self.configs]
        return spark.createDataFrame(rows, schema)

    def baseline_keys(self, baseline: DataFrame) -> DataFrame:
        """``(_run, model_name)``: each run's baseline key, the first baseline day at or
        after its cutoff (``none`` when no baseline row is that recent).

        Built from the distinct baseline days, so it has at most one row per run.
        """
        ts = F.col(self.template.timestamp_column)
        days = baseline.filter(ts.isNotNull()).select(period_start(ts, "day").alias("_day")).distinct()
        runs = F.broadcast(self._runs(baseline.sparkSession))
        reach = runs.join(days, F.col("_baseline_cutoff").isNull() | (F.col("_day") >= F.col("_baseline_cutoff")), "left")
        first = reach.groupBy("_run").agg(F.min("_day").alias("_first"))
        return first.select("_run", F.coalesce(F.date_format(F.col("_first"), "yyyy-MM-dd"), F.lit("none")).alias(MODEL),
                            F.col("_first"))

    def _tag(self, df: DataFrame, side: str, baseline: DataFrame | None = None) -> DataFrame:
        cfg = self.template
        ts = F.col(cfg.timestamp_column)
        if side == "baseline":
            keys = F.broadcast(self.baseline_keys(df).select(MODEL, "_first").distinct())
            rows = df.filter(ts.isNotNull()).withColumn("_day", period_start(ts, "day"))
            return rows.join(keys, F.col("_day") >= F.col("_first")).drop("_day", "_first")
        first, last = self.run_days[0], self.run_days[-1]
        day = period_start(ts, "day")
        run_at = F.timestamp_micros(F.unix_micros(day) + F.lit(86400 * 1_000_000))
        df = df.filter((ts >= F.lit(first - timedelta(days=1))) & (ts < F.lit(last)))
        df = df.withColumn("_run_at", run_at).filter(F.col(cfg.ingested_column) < F.col("_run_at"))
        run_day = F.date_from_unix_date((F.unix_seconds(F.col("_run_at")) / 86400).cast("int"))
        df = df.withColumn("_run", run_day.cast("string")).drop("_run_at")
        if baseline is None:
            raise ValueError("replay scoring rows need the baseline input to find each run's baseline key")
        keys = F.broadcast(self.baseline_keys(baseline).select("_run", MODEL))
        df = df.join(keys, "_run", "left").drop("_run").withColumn(PERIOD, day)
        return self._metric_inputs(df, cfg)


def _run_name(day: datetime) -> str:
    return day.strftime("%Y-%m-%d")
