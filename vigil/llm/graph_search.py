"""Approximate nearest neighbours by inner product, from navigable small-world graphs.

Rows are dealt into shards of bounded size.  Each shard gets a hierarchy of graphs: every
level holds a sixteenth of the one below, and each node keeps diverse near neighbours in a
flat array.  A query descends greedily to the bottom level and searches it with a beam;
the shards' results are merged.

Equal vectors are one node, which holds the smallest of their ids, so copies neither crowd
other rows out of a search nor hide one another.

Vectors get one more component that gives all of a shard the same length.  The nearest of
those are the rows with the largest inner product, whatever the original lengths are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

SHARD_ROWS = 8_192
BLOCK_QUERIES = 2_048
FAN = 16  # neighbours on upper levels, and how much smaller each level is
BEAM = 128
EXPAND = 4  # nodes of the beam that are opened per step
AT_ONCE = 256
MOST = 100  # neighbours that a search can ask for


def neighbours(points: np.ndarray, most: int) -> np.ndarray:
    """``most`` neighbours of each point: near ones that are no nearer to one another, then the nearest.

    Links go both ways as far as room allows.  Missing neighbours are -1.
    """
    n = len(points)
    wide = min(n - 1, 2 * most)
    links = np.full((n, most), -1, np.int32)
    if wide < 1:
        return links
    for at in range(0, n, AT_ONCE):
        near = points[at : at + AT_ONCE] @ points.T
        rows = np.arange(len(near))[:, None]
        near[rows[:, 0], at + rows[:, 0]] = -np.inf
        close = np.argpartition(near, n - wide, axis=1)[:, n - wide :]
        close = np.take_along_axis(close, np.argsort(-near[rows, close], axis=1, kind="stable"), 1)
        reach = near[rows, close]
        between = points[close] @ points[close].transpose(0, 2, 1)
        taken = np.zeros(close.shape, bool)
        for j in range(wide):
            rival = np.where(taken, between[:, j], -np.inf).max(1)
            taken[:, j] = (rival < reach[:, j]) & (taken.sum(1) < most // 2)
        order = np.argsort(~taken, axis=1, kind="stable")[:, : most * 3 // 4]
        links[at : at + AT_ONCE, : order.shape[1]] = close[rows, order]
    return _both_ways(links)


def _both_ways(links: np.ndarray) -> np.ndarray:
    """Fill free places with the reverse of other nodes' links."""
    source, place = np.nonzero(links >= 0)
    target = links[source, place]
    order = np.lexsort((place, target))
    source, target = source[order], target[order]
    missing = ~(links[target] == source[:, None]).any(1)
    source, target = source[missing], target[missing]
    start = np.append(True, target[1:] != target[:-1])
    index = np.arange(len(target))
    free = (links >= 0).sum(1)[target] + index - np.maximum.accumulate(np.where(start, index, 0)) if len(target) else index
    fits = free < links.shape[1]
    links[target[fits], free[fits]] = source[fits]
    return links


class Graph:
    """One shard's distinct vectors with its levels, top first: the flat neighbour arrays of each.

    ``ids`` has those of the first vector, then those of the second, and so on; ``copies`` tells how many each has.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray]):
        self.ids, self.copies, self.vectors, self.levels = ids, copies, vectors, levels
        self.first = np.cumsum(copies) - copies
        squares = (vectors**2).sum(1)
        rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        scale = np.sqrt(squares.max(initial=0)) or 1.0
        self.points = (np.column_stack([vectors, rest]) / scale).astype(np.float32)

    @classmethod
    def build(cls, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Graph:
        """Vectors come in random order, so that each level is the first part of the one below."""
        graph, sizes = cls(ids, copies, vectors, []), [len(vectors)]
        while sizes[-1] > 4 * FAN:
            sizes.append(sizes[-1] // FAN)
        graph.levels = [neighbours(graph.points[:n], FAN if n < len(vectors) else 2 * FAN) for n in reversed(sizes)]
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The beam of nodes found for each query, and which places of it are filled."""
        length = np.sqrt((queries**2).sum(1, keepdims=True))
        asked = np.column_stack([queries / length, np.zeros(len(queries))]).astype(np.float32)
        entry = (asked @ self.points[: len(self.levels[0])].T).argmax(1)
        for links in self.levels[1:-1]:
            entry = self._beam(asked, links, entry, min(8, beam))[0][:, 0]
        return self._beam(asked, self.levels[-1], entry, beam)

    def _beam(self, asked: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(asked))[:, None]
        nodes = np.zeros((len(asked), beam), np.int64)
        score = np.full((len(asked), beam), -np.inf, np.float32)
        nodes[:, 0], score[:, 0] = entry, np.einsum("qd,qd->q", asked, self.points[entry])
        opened = np.zeros((len(asked), beam), bool)
        seen = np.zeros((len(asked), len(links) + 1), bool)  # the last place stands for no neighbour
        seen[:, -1] = True
        seen[rows[:, 0], entry] = True
        while True:
            waiting = np.where(opened | np.isneginf(score), -np.inf, score)
            busy = np.flatnonzero(waiting.max(1) > -np.inf)
            if not len(busy):
                return nodes, score > -np.inf
            own = np.arange(len(busy))[:, None]
            at = np.argsort(-waiting[busy], axis=1, kind="stable")[:, :EXPAND]
            valid = waiting[busy][own, at] > -np.inf
            opened[busy[:, None], at] |= valid
            found = np.where(valid[:, :, None], links[nodes[busy[:, None], at]], -1).reshape(len(busy), -1)
            found = np.sort(found, axis=1)
            repeated = np.column_stack([np.zeros(len(busy), bool), found[:, 1:] == found[:, :-1]])
            fresh = ~seen[busy[:, None], found] & ~repeated
            seen[busy[:, None], found] = True
            reach = np.einsum("qd,qnd->qn", asked[busy], self.points[found])
            every = np.concatenate([score[busy], np.where(fresh, reach, -np.inf)], 1)
            best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            nodes[busy] = np.concatenate([nodes[busy], found], 1)[own, best]
            opened[busy] = np.concatenate([opened[busy], np.zeros(found.shape, bool)], 1)[own, best]
            score[busy] = every[own, best]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pa.Table:
        """The ``k`` best rows found for each query, scored on the original vectors in double precision."""
        found = []
        for at in range(0, len(queries), AT_ONCE):
            own_ids, own = query_ids[at : at + AT_ONCE], queries[at : at + AT_ONCE]
            nodes, filled = self.search(own, max(beam, k + 1))
            score = np.einsum("qd,qnd->qn", own, self.vectors[nodes])
            score[~filled] = -np.inf
            # Each node has at least one id, so one node more than asked for makes up for the query's own.
            order = np.lexsort((self.ids[self.first[nodes]], -score), axis=1)[:, : k + 1]
            nodes, score = np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1)
            copies = np.where(score > -np.inf, self.copies[nodes], 0)
            asker, each = np.repeat(np.arange(len(own)), copies.sum(1)), copies.ravel()
            place = np.arange(len(asker)) - np.repeat(np.cumsum(each) - each, each)
            ids, score = self.ids[np.repeat(self.first[nodes].ravel(), each) + place], np.repeat(score.ravel(), each)
            order = np.lexsort((ids, -score, asker))
            order = order[ids[order] != own_ids[asker[order]]]
            asker, ids, score = asker[order], ids[order], score[order]
            best = np.arange(len(asker)) - np.searchsorted(asker, asker) < k
            found.append((own_ids[asker[best]], ids[best], score[best]))
        columns = [np.concatenate([f[i] for f in found]) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def valid_vector(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component is a finite number."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """Each ``vector`` once, with the ``most`` smallest of its distinct ``ids``.

    Copies are gathered before the shuffle, so a vector that many rows share moves as a few short lists.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column("vector"), batch.column("id").to_numpy()
            data = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            groups = defaultdict(list)
            for i in np.argsort(ids, kind="stable").tolist():
                groups[data[ends[i - 1] if i else 0 : ends[i]].tobytes()].append(i)
            kept = [np.unique(ids[g])[:most] for g in groups.values()]
            offsets = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
            own = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(kept or [ids]), pa.int64()))
            yield pa.RecordBatch.from_arrays([lists.take(pa.array([g[0] for g in groups.values()], pa.int64())), own], names=["vector", "ids"])

    gathered = vectors.select("id", "vector").mapInArrow(gather, "vector array<double>, ids array<long>")
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids"))))
    return gathered.groupBy("vector").agg(F.slice(ids, 1, most).alias("ids"))


def build_index(rows: DataFrame, shard_rows: int = SHARD_ROWS, most: int = MOST) -> DataFrame:
    """One row per shard of the valid vectors of ``rows`` (``id``, ``vector``), with its graph.

    Vectors of different sizes lie in different shards, which hold about ``shard_rows`` distinct
    vectors.  Searches can ask for up to ``most`` neighbours.  A repeated row counts once.
    Written once to the checkpoint folder.
    """
    vectors = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(F.col("id").isNotNull() & valid_vector(F.col("vector")))
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))  # -0.0 equals 0.0
    widths = vectors.groupBy(F.size("vector").alias("width")).agg(F.ceil(F.approx_count_distinct("vector") / shard_rows).alias("shards"))
    nodes = distinct_vectors(vectors, most + 1).withColumn("width", F.size("vector")).withColumn("id", F.col("ids")[0])
    dealt = nodes.join(F.broadcast(widths), "width").withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(table.num_rows).permutation(table.num_rows)
        table = table.sort_by("id").take(pa.array(order))
        ids, vectors = table.column("ids").combine_chunks(), matrix(table)[1]
        graph = Graph.build(ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64), vectors)
        return pa.table({
            "width": pa.array([vectors.shape[1]], pa.int32()), "shard": pa.array([table.column("shard")[0].as_py()], pa.int64()),
            "most": pa.array([most], pa.int32()), "ids": pa.array([graph.ids.tobytes()], pa.binary()),
            "copies": pa.array([graph.copies.tobytes()], pa.binary()), "vectors": pa.array([graph.vectors.tobytes()], pa.binary()),
            "levels": pa.array([[x.tobytes() for x in graph.levels]], pa.list_(pa.binary())),
        })

    schema = "width int, shard long, most int, ids binary, copies binary, vectors binary, levels array<binary>"
    return materialize(dealt.groupBy("width", "shard").applyInArrow(build, schema))


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """About the ``k`` rows with the largest inner product with each query, its own id excepted.

    ``queries`` has ``id`` and ``vector``; invalid vectors ask nothing, and only rows of the same
    size answer.  Result: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product
    of the original vectors in double precision; equal scores go to the smaller id.
    """
    asked = queries.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(F.col("id").isNotNull() & valid_vector(F.col("vector")))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    shards = index.select(F.col("width").alias("_width"), F.col("shard").alias("_shard"))
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    right = right.join(shards, F.col("width") == F.col("_width")).select("id", "vector", "width", F.col("_shard").alias("shard"), "block")

    def ask(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not shard.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        held = shard.to_pylist()[0]
        if k > held["most"]:
            raise ValueError(f"the index was built for searches of up to {held['most']} neighbours, not {k}")
        ids, copies = np.frombuffer(held["ids"], np.int64), np.frombuffer(held["copies"], np.int64)
        levels = [np.frombuffer(x, np.int32).reshape(-1, FAN if i < len(held["levels"]) - 1 else 2 * FAN) for i, x in enumerate(held["levels"])]
        return Graph(ids, copies, np.frombuffer(held["vectors"]).reshape(len(copies), -1), levels).nearest(*matrix(queries), k, beam)

    keys = ("width", "shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(ask, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
