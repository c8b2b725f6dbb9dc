"""Approximate jobs within their stated error on the real tables: sketch edges against the
rank bound, grid KS against the exact statistic."""

import numpy as np
from pyspark.sql import functions as F

from vigil import jobs


def test_sketch_edges_meet_rank_bound_on_the_tables(spark, sf001):
    values = jobs.numeric_feature_values(spark, sf001).filter(F.col("side") == "baseline")
    per_feature = {}
    for r in values.select("feature_name", "value").collect():
        per_feature.setdefault(r["feature_name"], []).append(r["value"])
    for row in jobs.baseline_decile_edges_approx(spark, sf001).collect():
        s = np.sort(np.array(per_feature[row["feature_name"]]))
        n = len(s)
        assert row["edges"][0] == s[0] and row["edges"][-1] == s[-1]
        assert row["edge_count"] == len(row["edges"]) == len(set(row["edges"]))
        for e in row["edges"]:
            lo, hi = np.searchsorted(s, e, side="left") + 1, np.searchsorted(s, e, side="right")
            assert any(abs(r - p * n) <= 0.001 * n + 1 for p in np.linspace(0, 1, 11) for r in range(lo, hi + 1))


def test_grid_ks_is_within_its_bound_of_the_exact_ks(spark, sf001):
    exact = {(r["metric_time"], r["feature_name"]): r for r in jobs.ks_feature_drift(spark, sf001).collect()}
    grid = {(r["metric_time"], r["feature_name"]): r for r in jobs.ks_feature_drift_grid(spark, sf001).collect()}
    assert set(exact) == set(grid)
    base = jobs.numeric_feature_values(spark, sf001).filter(F.col("side") == "baseline")
    top = {r["feature_name"]: r["m"] for r in base.groupBy("feature_name", "value").count().groupBy("feature_name").agg(
        F.max("count").alias("c")).join(base.groupBy("feature_name").count(), "feature_name").select(
        "feature_name", (F.col("c") / F.col("count")).alias("m")).collect()}
    for key, g in grid.items():
        k = exact[key]["ks"]
        n = g["n_baseline"]
        assert g["n_baseline"] == exact[key]["n_baseline"] and g["n_period"] == exact[key]["n_period"]
        assert 0 <= g["ks"] <= k + 1e-12
        assert k <= g["ks"] + 0.01 + 1 / n + top[key[1]] + 1e-12


def test_sketch_edge_psi_scores_the_same_features_and_periods(spark, sf001):
    exact = {(r["metric_time"], r["feature_name"]): r["psi"] for r in jobs.numeric_feature_psi(spark, sf001).collect()}
    sketch = {(r["metric_time"], r["feature_name"]): r["psi"]
              for r in jobs.numeric_feature_psi_sketch_edges(spark, sf001).collect()}
    assert set(exact) == set(sketch)
    assert all(v >= 0 for v in sketch.values())
