"""Shared test helpers: order-insensitive comparison with a float tolerance."""

import datetime as dt
import math

import duckdb
import pandas as pd


def _norm(v, places=6):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in records), key=repr)


def spark_rows(df, places=6):
    return rows_of(df.collect(), places)


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("inference_logs", "baseline_inferences", "monitor_configs"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def duck_rows(con, sql, places=6):
    return rows_of(con.sql(sql).df().itertuples(index=False), places)
