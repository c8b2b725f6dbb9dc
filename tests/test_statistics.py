"""Edges, PSI and KS against brute-force versions on small generated inputs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.operators import drift, edges, ks


def _values(spark, rows):
    """rows: (feature, side, day or None, value) -> long numeric values."""
    df = spark.createDataFrame(
        [("m", f, s, d, v) for f, s, d, v in rows],
        "model_name string, feature_name string, side string, d int, value double")
    return df.withColumn("metric_time", F.when(F.col("d").isNotNull(), F.timestamp_seconds(F.col("d") * 86400))).drop("d")


def _brute_edges(vals, bins=10):
    s = sorted(vals)
    n = len(s)
    picks = {s[max(1, math.ceil(i * n / bins)) - 1] for i in range(bins + 1)}
    return sorted(picks)


def _sample(seed, n):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.3:
            out.append(float(rnd.randint(0, 5)))          # heavy ties
        elif kind < 0.32:
            out.append(float("inf"))
        elif kind < 0.33:
            out.append(float("-inf"))
        else:
            out.append(round(rnd.gauss(50, 20), 2))
    return out


@pytest.mark.parametrize("partitions,coalesce", [("1", "true"), ("3", "false"), ("8", "false"), ("8", "true")])
def test_exact_edges_match_brute_force(spark, partitions, coalesce):
    # Without coalescing every range slice is kept, so running counts cross slices.
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        data = {f"f{k}": _sample(k, n) for k, n in [(1, 1), (2, 2), (3, 37), (4, 500), (5, 1001)]}
        data["const"] = [7.0] * 40
        rows = [(f, "baseline", None, v) for f, vs in data.items() for v in vs]
        got = {r["feature_name"]: r["edges"] for r in edges.exact_edges(_values(spark, rows).select(
            "model_name", "feature_name", "value")).collect()}
        for f, vs in data.items():
            assert got[f] == _brute_edges(vs), f
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_sketch_edges_meet_rank_bound(spark):
    vals = _sample(9, 3000)
    rows = [("f", "baseline", None, v) for v in vals]
    got = edges.sketch_edges(_values(spark, rows).select("model_name", "feature_name", "value")).collect()[0]["edges"]
    s = np.sort(np.array(vals))
    n = len(s)
    assert got[0] == s[0] and got[-1] == s[-1]
    for e in got:
        lo = np.searchsorted(s, e, side="left") + 1
        hi = np.searchsorted(s, e, side="right")
        ok = any(abs(r - p * n) <= 0.001 * n + 1 for p in [i / 10 for i in range(11)] for r in range(lo, hi + 1))
        assert ok, e


def _brute_psi(base, period, eps=1e-6):
    keys = set(base) | set(period)
    nb, npd = sum(base.values()), sum(period.values())
    total = 0.0
    for k in keys:
        e = max(base.get(k, 0) / nb if nb else 0.0, eps)
        a = max(period.get(k, 0) / npd, eps)
        total += (a - e) * math.log(a / e)
    return total


def test_psi_and_contributions_match_brute_force(spark):
    rnd = random.Random(3)
    cats = ["a", "b", "c", "d", "NULL"]
    base = [rnd.choice(cats[:4]) for _ in range(300)]
    periods = {d: [rnd.choice(cats) for _ in range(rnd.randint(1, 80))] for d in range(5)}
    rows = [("m", "baseline", None, "f", "categorical", b) for b in base]
    rows += [("m", "scoring", d, "f", "categorical", b) for d, bs in periods.items() for b in bs]
    obs = spark.createDataFrame(rows, "model_name string, side string, d int, feature_name string, "
                                      "feature_type string, bucket string")
    obs = obs.withColumn("metric_time", F.when(F.col("d").isNotNull(), F.timestamp_seconds(F.col("d") * 86400))).drop("d")
    dist = drift.distributions(obs)
    shares = dist.groupBy("side", "metric_time").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in shares)
    got = {r["metric_time"].day: r["psi"] for r in drift.psi(dist).collect()}
    contrib = drift.contributions(dist).groupBy("metric_time").agg(
        F.sum("contribution").alias("s"), F.min("contribution").alias("lo")).collect()
    bc = {k: base.count(k) for k in set(base)}
    for d, bs in periods.items():
        expected = _brute_psi(bc, {k: bs.count(k) for k in set(bs)})
        assert got[1 + d] == pytest.approx(expected, rel=1e-9, abs=1e-12)
    for r in contrib:
        assert r["s"] == pytest.approx(got[r["metric_time"].day], rel=1e-9)
        assert r["lo"] >= 0


def test_psi_zero_for_identical_distribution(spark):
    rows = [("m", side, d, "f", "categorical", b) for side, d in [("baseline", None), ("scoring", 1)]
            for b in ["x"] * 3 + ["y"] * 5]
    obs = spark.createDataFrame(rows, "model_name string, side string, d int, feature_name string, "
                                      "feature_type string, bucket string")
    obs = obs.withColumn("metric_time", F.when(F.col("d").isNotNull(), F.timestamp_seconds(F.col("d")))).drop("d")
    assert drift.psi(drift.distributions(obs)).collect()[0]["psi"] == pytest.approx(0.0, abs=1e-15)


def _brute_ks(b, p):
    pts = sorted(set(b) | set(p))
    b, p = np.sort(b), np.sort(p)
    return max(abs(np.searchsorted(b, x, side="right") / len(b) - np.searchsorted(p, x, side="right") / len(p))
               for x in pts)


@pytest.mark.parametrize("partitions", ["2", "8"])
def test_exact_ks_matches_brute_force(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rnd = random.Random(5)
        base = {"f": _sample(11, 400), "g": [float(rnd.randint(0, 3)) for _ in range(200)]}
        periods = {(f, d): [v + (d * 3 if f == "f" else 0) for v in _sample(20 + d, rnd.randint(1, 60))]
                   for f in base for d in range(4)}
        rows = [(f, "baseline", None, v) for f, vs in base.items() for v in vs]
        rows += [(f, "scoring", d, v) for (f, d), vs in periods.items() for v in vs]
        vals = _values(spark, rows)
        got = {(r["feature_name"], r["metric_time"].day - 1): r for r in ks.exact_ks(vals).collect()}
        grid = {(r["feature_name"], r["metric_time"].day - 1): r["ks"] for r in ks.grid_ks(vals).collect()}
        for (f, d), vs in periods.items():
            clean_b = [v for v in base[f]]
            k = _brute_ks(clean_b, vs)
            r = got[(f, d)]
            assert r["ks"] == pytest.approx(k, abs=1e-12)
            assert r["n_baseline"] == len(clean_b) and r["n_period"] == len(vs)
            assert 0 <= r["ks"] <= 1
            # The grid statistic is a lower bound within the documented slack.
            m = max(clean_b.count(v) for v in set(clean_b)) / len(clean_b)
            assert grid[(f, d)] <= k + 1e-12
            assert k <= grid[(f, d)] + 0.01 + 1 / len(clean_b) + m + 1e-12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
