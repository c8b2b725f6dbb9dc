"""Literal cases for the column expressions: PSI terms, status, text, numbers, bins."""

import math

import pytest
from pyspark.sql import functions as F

from vigil.functions import numbers, status, text
from vigil.operators import drift
from vigil.operators.edges import bucket_of


def _psi(spark, expected, actual):
    """PSI of one period against a baseline, both given as {bucket: share}."""
    rows = [("m", "baseline", None, "f", "categorical", b, 1, p) for b, p in expected.items()]
    rows += [("m", "scoring", 0, "f", "categorical", b, 1, p) for b, p in actual.items()]
    df = spark.createDataFrame(rows, "model_name string, side string, t int, feature_name string, "
                                     "feature_type string, bucket string, n long, pct double")
    df = df.withColumn("metric_time", F.when(F.col("t").isNotNull(), F.timestamp_seconds(F.col("t")))).drop("t")
    return drift.psi(df).collect()[0]["psi"]


@pytest.mark.parametrize("expected,actual,value,level", [
    ({"a": .5, "b": .5}, {"a": .5, "b": .5}, 0.0, "normal"),
    ({"a": .5, "b": .5}, {"a": .6, "b": .4}, 0.040547, "normal"),
    ({"a": .5, "b": .5}, {"a": .7, "b": .3}, 0.169460, "warning"),
    ({"a": .5, "b": .5}, {"a": .495, "b": .495, "c": .01}, 0.092195, "normal"),
    ({"a": .5, "b": .5}, {"a": 1.0}, 6.907742, "critical"),
    ({"a": 1.0}, {"b": 1.0}, 27.630993, "critical"),
    ({}, {"a": 1.0}, 13.815497, "critical"),
])
def test_psi_literal_cases(spark, expected, actual, value, level):
    got = _psi(spark, expected, actual)
    assert got == pytest.approx(value, abs=1e-6)
    got_level = spark.range(1).select(status.drift_status(F.lit(got)).alias("s")).collect()[0]["s"]
    assert got_level == level


def test_psi_terms_match_direct_sum(spark):
    expected = {"a": .2, "b": .3, "c": .5}
    actual = {"a": .1, "c": .6, "d": .3}
    eps = 1e-6
    direct = 0.0
    for k in set(expected) | set(actual):
        e, a = max(expected.get(k, 0), eps), max(actual.get(k, 0), eps)
        direct += (a - e) * math.log(a / e)
    assert _psi(spark, expected, actual) == pytest.approx(direct, rel=1e-12)


@pytest.mark.parametrize("max_psi,rate,level", [
    (0.25, 0.0, "critical"), (None, 0.10, "critical"), (0.10, None, "warning"),
    (0.0, 0.05, "warning"), (0.099, 0.049, "normal"), (None, None, "normal"),
])
def test_overall_status(spark, max_psi, rate, level):
    df = spark.createDataFrame([(max_psi, rate)], "p double, h double")
    assert df.select(status.overall_status("p", "h").alias("s")).collect()[0]["s"] == level


@pytest.mark.parametrize("response,context,grounded", [
    ("alpha bravo charlie delta echo", "alpha", 1),
    ("alpha bravo charlie delta echo foxtrot", "alpha", 0),
    ("alpha alpha alpha alpha alpha bravo", "BRAVO", 1),
    ("cat.", "cat", 0),
    ("cat.", "(cat)", 1),
    ("....", "!!!!", 1),
    ("yes", "yes", 0),
    (None, "alpha", 0),
    ("alpha", None, 0),
    ("bravo charlie\tdelta\nfoxtrot", "FOXTROT", 1),
])
def test_grounding(spark, response, context, grounded):
    df = spark.createDataFrame([(response, context)], "r string, c string")
    n, shared = text.grounding_counts(text.token_set(F.col("r")), text.token_set(F.col("c")))
    got = df.select(text.grounded_flag(n, shared).alias("g")).collect()[0]["g"]
    assert got == grounded


def test_token_rule_order(spark):
    df = spark.createDataFrame([(" Cat. cat dogs, DOGS ...  (Birds) x",)], "s string")
    got = sorted(df.select(F.explode(text.token_set(F.col("s")))).toPandas().iloc[:, 0])
    # 'Cat.' is long enough before stripping, 'cat' is not; '...' is too short.
    assert got == ["birds", "cat", "dogs"]


@pytest.mark.parametrize("response,flag", [
    ("This is Definitely true.", 1), ("without a doubt", 1), ("never-ending", 1),
    ("ALWAYS", 1), ("Nevertheless unproven.", 0), ("éalways", 0), ("alwaysOn", 0),
    ("without  a doubt", 0), ("it is proven_", 0), (None, 0),
])
def test_overconfidence(spark, response, flag):
    df = spark.createDataFrame([(response,)], "r string")
    assert df.select(text.overconfidence_flag(F.col("r")).alias("f")).collect()[0]["f"] == flag


@pytest.mark.parametrize("raw,value", [
    ("63", 63.0), ("63.5", 63.5), (" 42 ", 42.0), ("1e2", 100.0), ("-inf", float("-inf")),
    ("Infinity", float("inf")), (".5", 0.5), ("+7", 7.0), ("n/a", None), ("", None), ("12,5", None),
    ("∞", None), ("7.5.1", None), ("1.5d", None), ("0x10", None), ("null", None), ("--", None),
])
def test_parse_number(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(numbers.parse_number(F.col("s")).alias("v")).collect()[0]["v"]
    assert got == value


def test_nan_text_is_a_number_but_unusable(spark):
    df = spark.createDataFrame([("NaN",), ("n/a",)], "s string")
    rows = df.select(numbers.parse_number(F.col("s")).alias("v"),
                     numbers.is_unreadable_number(F.col("s")).alias("bad")).collect()
    assert math.isnan(rows[0]["v"]) and rows[0]["bad"] is False
    assert rows[1]["v"] is None and rows[1]["bad"] is True


@pytest.mark.parametrize("value,bucket", [
    (0.0, "bin_1"), (9.9, "bin_1"), (10.0, "bin_2"), (20.0, "bin_3"), (30.0, "bin_3"),
    (-1.0, "unknown"), (30.1, "unknown"), (float("inf"), "unknown"),
])
def test_bins(spark, value, bucket):
    df = spark.createDataFrame([(value, [0.0, 10.0, 20.0, 30.0])], "v double, e array<double>")
    assert df.select(bucket_of(F.col("v"), F.col("e")).alias("b")).collect()[0]["b"] == bucket


def test_response_length_counts_code_points(spark):
    df = spark.createDataFrame([("héllo \U0001F600\n",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(text.response_length(F.col("s"))).collect()] == [8, 0, None]
