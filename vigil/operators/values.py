"""Feature values in long form: one row per input row and feature.

Unpivoting turns F feature columns into rows ``(feature_name, value)`` with one
``Expand`` next to the scan, so every later step (edges, bins, shares, PSI) is one
grouped job over all features and periods instead of one job per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.numbers import as_double, is_unreadable_number, usable
from vigil.operators.scope import MODEL, PERIOD

SIDE = "side"


def _ids(df: DataFrame, extra: list[str]) -> list[str]:
    return [c for c in [MODEL, PERIOD, SIDE] + extra if c in df.columns]


def _require(df: DataFrame, features: list[str]) -> None:
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"features that the table does not have: {', '.join(missing)}")


def numeric_values(df: DataFrame, features: list[str], extra: list[str] | None = None, missing: bool = False) -> DataFrame:
    """``(model_name, [metric_time,] feature_name, value)`` for usable numeric values.

    Values are read as doubles (text by the number rule); null and NaN drop out,
    infinities stay.  With ``missing``, unusable values stay as nulls.
    """
    extra = extra or []
    _require(df, features)
    ids = _ids(df, extra)
    if not features:
        return df.select(*ids, F.lit(None).cast("string").alias("feature_name"),
                         F.lit(None).cast("double").alias("value")).filter(F.lit(False))
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cast = df.select(*ids, *[as_double(F.col(f), types[f]).alias(f) for f in features])
    long = cast.unpivot(ids, features, "feature_name", "value")
    if missing:
        return long.withColumn("value", F.when(usable(F.col("value")), F.col("value")))
    return long.filter(usable(F.col("value")))


def categorical_values(df: DataFrame, features: list[str], extra: list[str] | None = None) -> DataFrame:
    """``(model_name, [metric_time,] feature_name, bucket)``; a null is the category ``NULL``.

    Values are kept exactly as stored: case, white space and Unicode are significant.
    """
    extra = extra or []
    _require(df, features)
    ids = _ids(df, extra)
    if not features:
        return df.select(*ids, F.lit(None).cast("string").alias("feature_name"),
                         F.lit(None).cast("string").alias("bucket")).filter(F.lit(False))
    cast = df.select(*ids, *[F.coalesce(F.col(f).cast("string"), F.lit("NULL")).alias(f) for f in features])
    return cast.unpivot(ids, features, "feature_name", "bucket")


def unreadable_values(df: DataFrame, features: list[str], source: str, keep: list[str]) -> DataFrame:
    """Rows whose text feature value is present but not a number, one row per (row, feature)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    text = [f for f in features if f in types and types[f].simpleString() == "string"]
    parts = [
        df.filter(is_unreadable_number(F.col(f))).select(
            F.lit(source).alias("source_table"), *keep, F.lit(f).alias("feature_name"),
            F.col(f).alias("raw_value"))
        for f in text
    ]
    if not parts:
        return df.select(F.lit(source).alias("source_table"), *keep,
                         F.lit(None).cast("string").alias("feature_name"),
                         F.lit(None).cast("string").alias("raw_value")).filter(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
