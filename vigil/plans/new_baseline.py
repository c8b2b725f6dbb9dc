"""The next frozen baseline, taken from the log's good days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import MonitorConfig
from vigil.functions.text import with_text_flags
from vigil.operators.scope import period_start


def good_days(log: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """The UTC days (``_day``) whose hallucination rate is below the warning threshold, all agents together."""
    flagged = with_text_flags(log, F.col(cfg.response_column), F.col(cfg.context_column), "_t_", cfg.min_token_length, cfg.grounding_threshold, cfg.certainty_phrases)
    rates = flagged.groupBy(period_start(F.col(cfg.timestamp_column), "day").alias("_day")).agg(F.avg("_t_hallucination_proxy").alias("_rate"))
    return rates.filter(F.col("_rate") < cfg.hallucination_warn).select("_day")


def retries(log: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Request and landing time of every row that landed after the first one of its request."""
    landings = log.groupBy(cfg.id_column, cfg.ingested_column).count().drop("count")
    repeated = landings.groupBy(cfg.id_column).agg(F.min(cfg.ingested_column).alias("_first"), F.max(cfg.ingested_column).alias("_last")).filter("_first < _last")
    return landings.join(repeated, cfg.id_column).filter(F.col(cfg.ingested_column) > F.col("_first")).select(cfg.id_column, cfg.ingested_column)


def new_baseline(log: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """The rows of ``log`` from the baseline lookback before the run time that a new baseline keeps, as stored.

    Days with too many ungrounded answers are left out whole.  Drift doesn't bar a day, since a new
    baseline has to take in lasting shifts.  Retries go, wherever in the log the first delivery lies;
    repeated copies of a delivery stay.  Only the few requests that landed twice meet the rows, texts included.
    """
    ts = F.col(cfg.timestamp_column)
    recent = log.filter((ts >= F.lit(cfg.as_of - timedelta(days=cfg.baseline_lookback_days))) & (ts < F.lit(cfg.as_of)))
    days = F.broadcast(good_days(recent, cfg))  # one row per day of the lookback at most
    kept = recent.join(days, period_start(ts, "day") == F.col("_day"), "left_semi")
    return kept.join(retries(log, cfg), [cfg.id_column, cfg.ingested_column], "left_anti").select(*log.columns)
