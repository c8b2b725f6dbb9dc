"""Exact top-k search over sparse integer vectors, term at a time.

Rows are dealt into blocks.  In each block the terms of a batch of queries scatter their
weighted postings into a dense array of scores; selection keeps each query's best rows,
and the blocks' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
AT_ONCE = 256  # queries scored together
RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def postings(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows that have it and their weights; zero weights are left out."""
    lists = table.column("terms").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    terms, weights = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("terms", "weights"))
    order = np.flatnonzero(weights)
    order = order[np.argsort(terms[order], kind="stable")]
    names, starts = np.unique(terms[order], return_index=True)
    return {t: (rows[part], weights[part]) for t, part in zip(names.tolist(), np.split(order, starts[1:]), strict=True)} if len(names) else {}


def block_top(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each query; equal scores go to smaller ids."""
    rows = rows.sort_by("id")
    ids, listed = rows.column("id").to_numpy(), postings(rows)
    found = []
    for at in range(0, queries.num_rows if len(ids) else 0, AT_ONCE):
        batch = queries.slice(at, AT_ONCE)
        scores = np.zeros((len(ids), batch.num_rows), np.int64)
        for term, (asking, demand) in postings(batch).items():
            if term in listed:
                having, weight = listed[term]
                part = np.multiply.outer(weight, demand)
                if len(asking) == batch.num_rows:
                    scores[having] += part
                else:
                    scores[having[:, None], asking] += part
        for query, column in zip(batch.column("id").to_pylist(), np.ascontiguousarray(scores.T), strict=True):
            others = np.flatnonzero(ids != query)
            own = column[others]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                better = np.flatnonzero(own > least)
                chosen = np.concatenate([better, np.flatnonzero(own == least)[: k - len(better)]])
                others, own = others[chosen], own[chosen]
            found.append((np.full(len(own), query), ids[others], own))
    columns = [np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3)]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=RESULT)


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query, the query's own id excepted.

    Both tables have ``id``, ``terms`` (distinct integers) and ``weights`` (integers).  Result:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller id, and
    rows that share no term with the query score 0.  Rows with a null id, list or entry take no
    part.  Scores must fit 64 bits.  Repeated ids are separate rows.  Empty tables give no rows.
    """
    rows, queries = (
        t.select("id", "terms", "weights").where("id is not null and terms is not null and weights is not null")
        .where(~F.exists("terms", F.isnull) & ~F.exists("weights", F.isnull) & (F.size("terms") == F.size("weights")))
        .select(F.col("id").cast("long"), F.col("terms").cast("array<long>"), F.col("weights").cast("array<long>"))
        for t in (rows, queries)
    )
    parallel = 2 * rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(parallel, -(-rows.count() // BLOCK_ROWS))
    batches = -(-queries.count() // BLOCK_QUERIES) or 1

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = rows.select("*", own(blocks).alias("block"), numbers(batches).alias("batch"))
    right = queries.select("*", own(batches).alias("batch"), numbers(blocks).alias("block"))
    found = left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInArrow(
        lambda a, b: block_top(a, b, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
