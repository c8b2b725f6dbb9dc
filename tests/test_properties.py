"""Laws of the statistics on generated inputs: PSI is non-negative and zero for equal
shares, shares sum to one, KS lies in [0, 1]."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.operators import drift, ks

buckets = st.lists(st.sampled_from(["a", "b", "c", "d", "e"]), min_size=1, max_size=40)


def _obs(spark, base, periods):
    rows = [("m", "baseline", None, "f", "categorical", b) for b in base]
    rows += [("m", "scoring", d, "f", "categorical", b) for d, bs in enumerate(periods) for b in bs]
    df = spark.createDataFrame(rows, "model_name string, side string, d int, feature_name string, "
                                     "feature_type string, bucket string")
    return df.withColumn("metric_time", F.when(F.col("d").isNotNull(), F.timestamp_seconds(F.col("d") * 3600))).drop("d")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=buckets, periods=st.lists(buckets, min_size=1, max_size=3))
def test_psi_laws(spark, base, periods):
    dist = drift.distributions(_obs(spark, base, periods + [list(base)]))
    sums = dist.groupBy("side", "metric_time").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    psi = {r["metric_time"]: r["psi"] for r in drift.psi(dist).collect()}
    assert all(v >= -1e-12 for v in psi.values())
    same = max(psi)  # the last period repeats the baseline exactly
    assert abs(psi[same]) < 1e-9


values = st.lists(st.integers(min_value=-5, max_value=5).map(float), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=values, period=values)
def test_ks_bounds(spark, base, period):
    rows = [("m", "f", "baseline", None, v) for v in base] + [("m", "f", "scoring", 1, v) for v in period]
    df = spark.createDataFrame(rows, "model_name string, feature_name string, side string, d int, value double")
    df = df.withColumn("metric_time", F.when(F.col("d").isNotNull(), F.timestamp_seconds(F.col("d")))).drop("d")
    r = ks.exact_ks(df).collect()[0]
    assert 0.0 <= r["ks"] <= 1.0
    if sorted(base) == sorted(period):
        assert r["ks"] == 0.0
