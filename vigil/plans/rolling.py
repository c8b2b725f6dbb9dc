"""Feature drift against the days just before, for users who have no frozen baseline.

Each day of the log is summed up once: a quantile sketch per numeric feature and a count per category.
Summaries of any 30 days merge into a baseline, so scoring a new day reads that day's rows only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import MonitorConfig
from vigil.functions.status import drift_status
from vigil.operators import drift, values
from vigil.operators.drift import SNAPSHOT
from vigil.operators.edges import bucket_of
from vigil.operators.scope import PERIOD, period_start
from vigil.operators.values import SIDE
from vigil.plans.refresh import replace_partitions

DAY_KEY = "day_key"  # the day's start in microseconds
DAY = 86_400_000_000
#: Items that a sketch keeps per level; its ranks are then off by less than 0.0005 of the values, and exact up to this many.
SKETCH_SIZE = 16_384
GRID = 4_000  # quantiles that a baseline's shares are read from


def _daily(log: DataFrame, cfg: MonitorConfig) -> DataFrame:
    ts = F.col(cfg.timestamp_column)
    return log.filter(ts.isNotNull()).withColumn(DAY_KEY, F.unix_micros(period_start(ts, "day")))


def summarise_days(log: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """One row per day and numeric feature, and per day, categorical feature and category."""
    rows = _daily(log, cfg)
    keys = ["feature_name", DAY_KEY]
    numeric = values.numeric_values(rows, list(cfg.numeric_features), [DAY_KEY]).groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    categorical = values.categorical_values(rows, list(cfg.categorical_features), [DAY_KEY]).groupBy(*keys, "bucket").agg(F.count("*").alias("n"))
    return numeric.withColumn("feature_type", F.lit("numeric")).unionByName(
        categorical.withColumn("feature_type", F.lit("categorical")), allowMissingColumns=True)


def store_summaries(log: DataFrame, cfg: MonitorConfig, table: str) -> DataFrame:
    """Replace the summaries of the days that ``log`` holds whole; other days stay.  Returns all of them."""
    return replace_partitions(summarise_days(log, cfg), table, [DAY_KEY])


def _shares_below(edges: Column, sketch: Column, n: Column) -> Column:
    """The share of a sketch's ``n`` values below each edge, from a fine grid of its quantiles.

    ``c`` quantiles below an edge mean that at least ``c / GRID`` of the values are.  Counts are whole, so up
    to ``GRID`` values the next whole number is the exact one.
    """
    grid = F.kll_sketch_get_quantile_double(sketch, F.lit(np.arange(1, GRID + 1) / GRID))
    return F.transform(edges, lambda edge: F.ceil(n * F.size(F.filter(grid, lambda q: q < edge)) / GRID) / n)


def rolling_drift(log: DataFrame, summaries: DataFrame, cfg: MonitorConfig, days: int = 30) -> DataFrame:
    """PSI of every daily period of ``log`` against the ``days`` before it, taken from ``summaries``.

    Result: ``metric_time``, ``feature_name``, ``feature_type``, ``baseline_count``, ``edges`` (null for categories),
    ``psi`` and ``drift_status``.  Features without earlier values, and numeric ones with fewer than three distinct
    edges, have no row.
    """
    rows = _daily(log, cfg)
    scored = F.broadcast(rows.select(F.col(DAY_KEY).alias(SNAPSHOT)).distinct())  # one row per day
    before = summaries.join(scored, F.col(DAY_KEY).between(F.col(SNAPSHOT) - days * DAY, F.col(SNAPSHOT) - DAY))

    merged = before.filter("feature_type = 'numeric'").groupBy(SNAPSHOT, "feature_name").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    inner = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(i / cfg.bins) for i in range(1, cfg.bins)]))
    found = F.array_sort(F.array_distinct(F.concat(F.array("low"), inner, F.array("high"))))
    edges = merged.withColumn("edges", found).filter(F.size("edges") >= 3)
    # Share of the baseline below each edge: nothing lies below the first, everything at or below the last.
    below = _shares_below(F.col("edges"), F.col("sketch"), F.col("n"))
    spread = edges.withColumn("_below", below).select(SNAPSHOT, "feature_name", F.posexplode(F.slice("edges", 1, F.size("edges") - 1)).alias("_at", "_edge"), "_below")
    upper = F.when(F.col("_at") + 2 == F.size("_below"), 1.0).otherwise(F.get("_below", F.col("_at") + 1))
    lower = F.when(F.col("_at") == 0, 0.0).otherwise(F.get("_below", F.col("_at")))
    no_period = F.lit(None).cast("timestamp")
    shares = [SNAPSHOT, "feature_name", "feature_type", SIDE, PERIOD, "bucket", "pct"]
    base = spread.select(SNAPSHOT, "feature_name", F.lit("numeric").alias("feature_type"), F.lit("baseline").alias(SIDE), no_period.alias(PERIOD),
                         F.concat(F.lit("bin_"), (F.col("_at") + 1).cast("string")).alias("bucket"), (upper - lower).alias("pct"))

    counted = before.filter("feature_type = 'categorical'").groupBy(SNAPSHOT, "feature_name", "feature_type", "bucket").agg(F.sum("n").alias("n"))
    categories = counted.withColumn(SIDE, F.lit("baseline")).withColumn(PERIOD, no_period)
    today = rows.withColumn(SNAPSHOT, F.col(DAY_KEY))
    numeric = values.numeric_values(today, list(cfg.numeric_features), [SNAPSHOT]).join(edges.select(SNAPSHOT, "feature_name", "edges"), [SNAPSHOT, "feature_name"])
    numeric = numeric.select(SNAPSHOT, "feature_name", F.lit("numeric").alias("feature_type"), bucket_of(F.col("value"), F.col("edges"), cfg.bins).alias("bucket"))
    own = numeric.unionByName(values.categorical_values(today, list(cfg.categorical_features), [SNAPSHOT]).withColumn("feature_type", F.lit("categorical")))
    own = own.groupBy(SNAPSHOT, "feature_name", "feature_type", "bucket").agg(F.count("*").alias("n")).withColumn(
        SIDE, F.lit("scoring")).withColumn(PERIOD, F.timestamp_micros(SNAPSHOT))
    psi = drift.psi(drift.distributions(own.unionByName(categories)).select(*shares).unionByName(base), cfg.eps)

    sizes = edges.select(SNAPSHOT, "feature_name", F.lit("numeric").alias("feature_type"), F.col("n").alias("baseline_count"), "edges").unionByName(
        counted.groupBy(SNAPSHOT, "feature_name", "feature_type").agg(F.sum("n").alias("baseline_count")), allowMissingColumns=True)
    return psi.join(sizes, [SNAPSHOT, "feature_name", "feature_type"]).select(
        PERIOD, "feature_name", "feature_type", "baseline_count", "edges", "psi", drift_status("psi", cfg.psi_warn, cfg.psi_crit).alias("drift_status"))
