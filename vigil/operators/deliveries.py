"""How the log itself was delivered: copies, retries and late rows per daily period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.scope import PERIOD, period_start

HOUR = 3_600_000_000  # microseconds


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two hashes that rows share when they are equal in every column; null equals null and NaN equals NaN.

    Hashing passes over nulls, so each column is preceded by whether it is null.
    """
    parts = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("_hash"), F.hash(*parts).alias("_check")]


def repeated_deliveries(log: DataFrame, request: str = "request_id", event: str = "event_ts", landed: str = "ingested_ts") -> DataFrame:
    """Rows per UTC day of the event, and how many are exact copies or retries of a request.

    A copy equals another row in every column.  Of a request's different rows, the first to land is
    the delivery and the others are retries, each in its own period.  Rows without an event time have
    no period, but their request's other rows are retries after them.

    Texts are hashed beside the scan and never shuffled.  A period's retries are its different rows less
    the requests that start there, so no request's rows have to be put in order.
    """
    different = log.select(request, event, landed, *row_fingerprint(log)).groupBy(request, event, landed, "_hash", "_check").agg(F.count("*").alias("n"))
    # Nulls sort first in a struct, so a flag puts rows without an event time last.
    first = different.groupBy(request).agg(F.min(F.struct(F.col(landed), F.col(event).isNull(), F.col(event).alias("event"))).alias("first"))
    day = period_start(F.col(event), "day").alias(PERIOD)
    rows = different.select(day, F.col("n").alias("rows"), F.lit(1).alias("different"), F.lit(0).alias("firsts"))
    starts = first.select(period_start(F.col("first.event"), "day").alias(PERIOD), F.lit(0).cast("long").alias("rows"),
                          F.lit(0).alias("different"), F.lit(1).alias("firsts"))
    total = rows.unionByName(starts).filter(F.col(PERIOD).isNotNull()).groupBy(PERIOD).agg(*[F.sum(c).alias(c) for c in ("rows", "different", "firsts")])
    copies, retries = F.col("rows") - F.col("different"), F.col("different") - F.col("firsts")
    return total.select(PERIOD, F.col("rows").alias("row_count"), copies.alias("copy_count"), retries.alias("retry_count"),
                        ((copies + retries) / F.col("rows")).alias("repeat_share"))


def landing_profile(log: DataFrame, event: str = "event_ts", landed: str = "ingested_ts") -> DataFrame:
    """Per UTC day of the event, how many daily runs its rows missed by landing late.

    A period's first run is the midnight that ends it.  ``seen_share`` is the share of the period's rows that a
    run so many days later has seen, and ``max_delay_hours`` the longest wait after the first run.
    """
    day = F.unix_micros(period_start(F.col(event), "day"))
    late = F.unix_micros(F.col(landed)) - day - 24 * HOUR
    rows = log.filter(F.col(event).isNotNull()).select(F.timestamp_micros(day).alias(PERIOD), late.alias("_late"))
    missed = F.when(F.col("_late") < 0, 0).otherwise((F.col("_late") - F.pmod("_late", F.lit(24 * HOUR))) / (24 * HOUR) + 1).cast("int")
    counts = rows.groupBy(PERIOD, missed.alias("runs_missed")).agg(
        F.count("*").alias("row_count"), (F.greatest(F.max("_late"), F.lit(0)) / HOUR).alias("max_delay_hours"))
    own = Window.partitionBy(PERIOD)
    seen = F.sum("row_count").over(own.orderBy("runs_missed")) / F.sum("row_count").over(own)
    return counts.select(PERIOD, "runs_missed", "row_count", seen.alias("seen_share"), "max_delay_hours")
