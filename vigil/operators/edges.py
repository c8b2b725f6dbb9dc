"""Decile bin edges of numeric features from the baseline.

Exact edges
    Edge ``i`` (``i = 0..bins``) is the value at 1-based rank ``max(1, ceil(i*n/bins))``
    among the ``n`` sorted baseline values of a feature, ties counted.  Candidates
    are deduplicated, so there may be fewer than ``bins + 1`` edges, and they are
    always data values.

    Ranks are found without putting a feature in one task: values are first
    collapsed to ``(value, count)``, range-partitioned into slices, and the running
    count is a within-slice window plus the counts of the slices before it.  The
    sliced counts are checkpointed once so every step sees the same slices.

Sketch edges
    ``percentile_approx`` at the same probabilities with relative rank error
    ``quantile_error``; the outer edges are the exact minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

KEY = ["model_name", "baseline_from", "role", "feature_name"]


def _keys(df: DataFrame) -> list[str]:
    return [k for k in KEY if k in df.columns]


def running_counts(values: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys, value, n, cum, total)``: per distinct value, its count, the count of
    values up to and including it, and the key's value count.  Values may be counted (``n``) already."""
    keys = keys or _keys(values)
    weight = F.sum("n") if "n" in values.columns else F.count(F.lit(1))
    counts = values.groupBy(*keys, "value").agg(weight.alias("n"))
    return running_totals(counts, keys)


def running_totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Running sum of ``n`` in ``value`` order within each key, for ``(keys, value, n)`` rows.

    Adds ``cum`` (sum of ``n`` up to and including the row) and ``total``.  Rows are
    range-partitioned on ``(keys, value)`` into slices; a window runs inside each
    slice and the sums of earlier slices are added, so no key has to fit one task.
    """
    # No fixed slice count: adaptive execution merges neighbouring ranges of a small
    # input, which keeps slice ids in value order, and keeps many slices for a large one.
    sliced = counts.repartitionByRange(*keys, "value").withColumn("_slice", F.spark_partition_id())
    sliced = materialize(sliced)
    per_slice = sliced.groupBy(*keys, "_slice").agg(F.sum("n").alias("_slice_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *keys, "_slice",
        F.coalesce(F.sum("_slice_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_n").over(Window.partitionBy(*keys)).alias("total"),
    )
    upto = Window.partitionBy(*keys, "_slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    within = sliced.withColumn("_cum", F.sum("n").over(upto))
    extra = [c for c in counts.columns if c not in (*keys, "value", "n")]
    return within.join(offsets, [*keys, "_slice"]).select(
        *keys, "value", "n", *extra, (F.col("_cum") + F.col("_offset")).alias("cum"), "total")


def exact_edges(values: DataFrame, bins: int = 10) -> DataFrame:
    """``(keys, edges, edge_count)`` with exact decile edges; keys with no values give no row.

    A distinct value is an edge when some target rank falls in its run of ties,
    ``cum - n < r_i <= cum``.  The number of targets at or below a count ``c`` has a
    closed form (see :func:`_targets_upto`), so the test has the same size for any
    number of bins.
    """
    keys = _keys(values)
    rc = running_counts(values, keys)
    hit = _targets_upto(F.col("cum"), bins) > _targets_upto(F.col("cum") - F.col("n"), bins)
    edges = rc.filter(hit).groupBy(*keys).agg(F.array_sort(F.collect_list("value")).alias("edges"))
    return edges.withColumn("edge_count", F.size("edges").cast("int"))


def _targets_upto(c: Column, bins: int) -> Column:
    """How many target ranks ``r_i = max(1, ceil(i * total / bins))``, ``i = 0..bins``,
    are at most ``c``: ``r_0 = 1`` counts once ``c >= 1``, and for ``i >= 1``
    ``ceil(i * total / bins) <= c`` exactly when ``i <= floor(c * bins / total)``."""
    first = F.when(c >= 1, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
    rest = F.least(F.lit(bins).cast("long"), _div(c * F.lit(bins).cast("long"), F.col("total")))
    return first + rest


def _div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def sketch_edges(values: DataFrame, bins: int = 10, relative_error: float = 0.001) -> DataFrame:
    """``(keys, edges, edge_count)`` from the quantile sketch, outer edges exact."""
    keys = _keys(values)
    probs = [i / bins for i in range(bins + 1)]
    accuracy = max(1, int(round(1.0 / relative_error)))
    agg = values.groupBy(*keys).agg(
        F.percentile_approx("value", probs, accuracy).alias("_q"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    inner = F.slice(F.col("_q"), 2, bins - 1)
    edges = F.array_sort(F.array_distinct(F.concat(F.array(F.col("_min")), inner, F.array(F.col("_max")))))
    return agg.select(*keys, edges.alias("edges")).withColumn("edge_count", F.size("edges").cast("int"))


def baseline_edges(values: DataFrame, bins: int = 10, exact: bool = True, relative_error: float = 0.001) -> DataFrame:
    return exact_edges(values, bins) if exact else sketch_edges(values, bins, relative_error)


def usable_features(edges: DataFrame) -> DataFrame:
    """Features with at least three distinct edges (two bins); the rest are not scored."""
    return edges.filter(F.col("edge_count") >= 3)


def bucket_of(value: Column, edges: Column, bins: int = 10) -> Column:
    """``bin_j`` for ``e_(j-1) <= value < e_j`` (last bin closed), else ``unknown``.

    The bin index is a sum of at most ``bins + 1`` comparisons, which stays in
    generated code instead of a per-row lambda.
    """
    k = F.size(edges) - 1
    idx = F.lit(0)
    for i in range(bins + 1):
        idx = idx + F.when(value >= F.get(edges, i), F.lit(1)).otherwise(F.lit(0))
    outside = (value < F.get(edges, 0)) | (value > F.element_at(edges, -1))
    return F.when(outside, F.lit("unknown")).otherwise(F.concat(F.lit("bin_"), F.least(idx, k).cast("string")))


def assign_bins(values: DataFrame, edges: DataFrame, bins: int = 10, broadcast: bool = True) -> DataFrame:
    """Each value of a usable feature with its bucket; other features drop out."""
    keys = [k for k in _keys(values) if k in edges.columns]
    usable = usable_features(edges).select(*keys, "edges")
    if broadcast:
        usable = F.broadcast(usable)
    joined = values.join(usable, keys)
    return joined.withColumn("bucket", bucket_of(F.col("value"), F.col("edges"), bins)).drop("edges")
