"""Groups of embeddings that point almost the same way: Euclidean locality-sensitive hashing.

Vectors are brought to length one.  In each table, random projections cut into steps of one
width give a bucket; near vectors share at least one bucket except once in a thousand times.
The number of projections grows with the logarithm of the table, so that a bucket holds few
unrelated vectors at any size.

Buckets are first compared by short sign sketches.  Only vectors with a likely partner travel
whole, to the buckets where it lies, and every link is checked there by its exact cosine.  Large
buckets are dealt into blocks that are compared pairwise.  A block gives back link counts and one
edge per vector, never its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.graph_search import valid_vector
from vigil.llm.near_duplicates import BASE, connected, mix
from vigil.session import materialize

STEP = 2.5  # width of a projection's steps, for vectors of length one
MISSED = 0.001  # how often a pair at the least similarity may share no bucket
UNRELATED = 256  # vectors at right angles that a bucket holds on average, at most
SKETCH = 128  # signs of random projections kept of each vector
#: Standard deviations by which a similar pair's sketches may differ more than expected.
UNLIKE = 6.1
BLOCK = 1024  # vectors on each side of a comparison
TASK_ROWS = 100_000
FINE = 1 << 20  # vectors and projections are whole multiples of its inverse, so their products are exact


def same_step(distance: float) -> float:
    """The chance that two vectors ``distance`` apart fall into the same step of a projection."""
    steps = STEP / distance
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


def layout(vectors: int, similarity: float) -> tuple[int, int]:
    """Projections per table, and tables, for so many vectors."""
    near, far = same_step(math.sqrt(2 - 2 * min(similarity, 0.9999))), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(far)))
    return projections, math.ceil(math.log(MISSED) / math.log(1 - near**projections))


@lru_cache(maxsize=4)
def _directions(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of ``size`` entries, and where each one's steps begin."""
    rng = np.random.default_rng([size, 11])
    return np.rint(rng.normal(size=(size, count)) * FINE / 16), np.rint(rng.uniform(size=count) * STEP * FINE * FINE / 16)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def buckets(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """Each row's bucket in each table.  Whole numbers make them equal in every task."""
    way, start = _directions(units.shape[1], projections * tables)
    step = np.floor((np.rint(units * FINE) @ way + start) / (STEP * FINE * FINE / 16)).astype(np.int64).view(np.uint64)
    key = np.arange(1, tables + 1, dtype=np.uint64) * BASE + np.uint64(units.shape[1]) + np.zeros((len(units), 1), np.uint64)
    for i in range(projections):
        key = mix(key * BASE + step[:, i * tables : (i + 1) * tables])
    return key.view(np.int64)


def sketches(units: np.ndarray) -> np.ndarray:
    """The signs of ``SKETCH`` projections as two numbers."""
    rng = np.random.default_rng([units.shape[1], 12])
    return np.packbits(units @ rng.normal(size=(units.shape[1], SKETCH)) > 0, axis=1).view(np.int64)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(np.ascontiguousarray(rows).ravel()))


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose vectors have the same number of entries, with those vectors at length one."""
    sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        part = batch.take(pa.array(np.flatnonzero(sizes == size)))
        yield part, unit(_rows(part.column("vector")))


def _hashed(vectors: DataFrame, projections: int, tables: int) -> DataFrame:
    """``id``, ``buckets`` (one per table) and ``sketch`` of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part, units in _by_size(whole):
                columns = [part.column("id"), _lists(buckets(units, projections, tables)), _lists(sketches(units))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "buckets", "sketch"])

    return vectors.mapInArrow(run, "id long, buckets array<long>, sketch array<long>")


def _compared(members: DataFrame, work: Callable[[pa.Table, pa.Table, bool], pa.Table], schema: str) -> DataFrame:
    """``work`` on each pair of blocks of each bucket of ``members`` (``id``, ``at``, ``bucket``, ...).

    It gets the two blocks and whether they are the same.  A bucket that fits has one block.
    """
    sizes = materialize(members.groupBy("at", "bucket").agg(F.count("*").alias("_n")).where("_n > 1"))
    rows = sizes.agg(F.sum("_n")).first()[0] or 0
    shared = members.join(sizes, ["at", "bucket"])
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    dealt = shared.withColumn("_own", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other")).drop("_n", "_other")
    keys = ["at", "bucket", "_low", "_high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            ends = _ends(held)
            if len(ends) > 1:
                yield from _worked(held, ends[:-1])
                held = held.slice(int(ends[-2])).combine_chunks()
        if held is not None and held.num_rows:
            yield from _worked(held, _ends(held))

    def _ends(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            new |= np.diff(table.column(key).to_numpy()) != 0
        return np.append(np.flatnonzero(new) + 1, table.num_rows)

    def _worked(table: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        table = table.slice(0, int(ends[-1])).combine_chunks()
        own, low, high = (table.column(k).to_numpy() for k in ("_own", "_low", "_high"))
        found = []
        for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
            if end - start > 1:
                part = table.slice(start, end - start)
                if low[start] == high[start]:
                    found.append(work(part, part, True))
                else:
                    left = own[start:end] == low[start]
                    found.append(work(part.filter(pa.array(left)), part.filter(pa.array(~left)), False))
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    tasks = max(1, math.ceil(rows / TASK_ROWS))
    return dealt.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _likely(similarity: float) -> Callable[[pa.Table, pa.Table, bool], pa.Table]:
    """Keeps the vectors whose sketch is close to another one's."""
    differ = math.acos(min(1.0, similarity)) / math.pi
    most = int(SKETCH * differ + UNLIKE * math.sqrt(SKETCH * differ * (1 - differ)))

    def work(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        a, b = (_sketch(t) for t in (left, right))
        apart = np.zeros((len(a), len(b)), np.uint8)
        for i in range(a.shape[1]):
            apart += np.bitwise_count(a[:, i, None] ^ b[None, :, i])
        close = apart <= most
        if same:
            np.fill_diagonal(close, False)
        kept = [left.filter(pa.array(close.any(1)))] + ([] if same else [right.filter(pa.array(close.any(0)))])
        return pa.concat_tables(kept).select(["id", "at", "bucket"])

    return work


def _sketch(table: pa.Table) -> np.ndarray:
    return table.column("sketch").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).view(np.uint64)


def _links(similarity: float, projections: int, tables: int) -> Callable[[pa.Table, pa.Table, bool], pa.Table]:
    """Counts each vector's links that no earlier table has, and names the smallest id that it reaches by them."""

    def work(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        a, b = (unit(_rows(t.column("vector").combine_chunks())) for t in (left, right))
        link = a @ b.T >= similarity
        if same:
            np.fill_diagonal(link, False)
        x, y = link.any(1), link.any(0)
        if not x.any():
            return EMPTY
        left, right, link = left.filter(pa.array(x)), right.filter(pa.array(y)), link[np.ix_(x, y)]
        keys = [buckets(u, projections, tables) for u in (a[x], b[y])]
        for earlier in range(left.column("at")[0].as_py()):
            link &= keys[0][:, earlier, None] != keys[1][None, :, earlier]
        ids, copies = ([t.column(c).to_numpy() for t in (left, right)] for c in ("id", "copies"))
        n = [link @ copies[1], copies[0] @ link]
        low = [ids[0].copy(), ids[1].copy()]
        far = np.iinfo(np.int64).max
        while True:
            new0 = np.minimum(low[0], np.where(link, low[1][None, :], far).min(1))
            new1 = new0 if same else np.minimum(low[1], np.where(link, new0[:, None], far).min(0))
            if (new0 == low[0]).all() and (new1 == low[1]).all():
                break
            low = [new0, new1]
        sides = (0,) if same else (0, 1)
        found = pa.table({
            "id": pa.array(np.concatenate([ids[s] for s in sides])), "n": pa.array(np.concatenate([n[s] for s in sides])),
            "low": pa.array(np.concatenate([low[s] for s in sides])),
        })
        return found.filter(pa.array(found.column("n").to_numpy() > 0))

    return work


EMPTY = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})


def _digests(rows: DataFrame) -> DataFrame:
    """``id``, ``vector`` and a digest that equal vectors share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            data = column.flatten().to_numpy(zero_copy_only=False) + 0  # -0.0 equals 0.0
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            digest = [hashlib.blake2b(data[a:b].tobytes(), digest_size=16).digest() for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), column, pa.array(digest, pa.binary())], names=["id", "vector", "digest"])

    return rows.mapInArrow(run, f"id long, vector {rows.schema['vector'].dataType.simpleString()}, digest binary")


def near_vectors(rows: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link the vectors of ``rows`` (``id``, ``vector``) whose cosine is ``similarity`` or more.

    Result, one row for each of ``rows``: ``id``, ``n_links`` (other rows that it is linked with),
    ``component_id`` (the smallest id that links lead to, its own included) and ``kept`` (whether that is
    the row's own).  Equal vectors count as one while comparing.  Vectors that are null, empty, zero
    or not finite throughout have no links, nor have vectors of different sizes with one another; a
    null id keeps a null component.  Repeated rows are links of one another; other columns are ignored.
    """
    source = rows.select(F.col("id").cast("long").alias("id"), "vector")
    usable = source.where(F.col("id").isNotNull() & valid_vector(F.col("vector")))
    digests = _digests(usable)
    distinct = materialize(digests.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    projections, tables = layout(distinct.count(), similarity)
    hashed = _hashed(distinct.select("id", "vector"), projections, tables)
    members = hashed.select("id", "sketch", F.posexplode("buckets").alias("at", "bucket"))
    likely = materialize(_compared(members, _likely(similarity), "id long, at int, bucket long").distinct())
    whole = likely.join(distinct.select("id", "copies", "vector"), "id")
    links = materialize(_compared(whole, _links(similarity, projections, tables), "id long, n long, low long"))
    component = connected(links.where("low < id").select(F.col("id").alias("a"), F.col("low").alias("b")))
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    of_class = distinct.select("digest", "id", "copies").join(counted, "id", "left").join(component, "id", "left").select(
        F.col("digest").alias("_digest"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"),
    )
    found = digests.select("id", "digest").join(of_class, F.col("digest") == F.col("_digest")).select("id", "n_links", F.col("component").alias("component_id"))
    alone = source.where(~F.coalesce(F.col("id").isNotNull() & valid_vector(F.col("vector")), F.lit(False)))
    result = found.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return result.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
