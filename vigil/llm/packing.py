"""Packing token streams into fixed windows at controlled source proportions.

Sources are queues of tokens that take turns.  Every mixing window owes each queue its
share of the window; what rounding leaves unserved is carried to the next window.  Because
the carried deficit is always ``share * windows - served``, the tokens that a queue has
served after ``i`` windows have a closed form, so every task places its own documents
without waiting for earlier windows or other partitions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.vocabulary import added_token_pattern, byte_encoder
from vigil.session import materialize

SEQUENCE = 1024
WINDOW = 64 * SEQUENCE
MAX_QUEUES = 4096
SMALL_ROWS = 200_000
#: A space that starts no token of its own: white space on both sides of it.
INNER_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")
CACHED_WORDS = 400_000


class WordEncoder(dict):
    """Token ids of ``" word"`` as little-endian bytes, encoded once per distinct word.

    A space followed by another character always starts a token of the byte-level split
    pattern, so words between single spaces can be encoded apart.  The vocabulary's added
    tokens, such as an end marker quoted in a text, are one id each and part the text around them.
    """

    def __init__(self, path: str):
        super().__init__()
        self.encoder, added, self.dtype = byte_encoder(path)
        self.added = {t: np.array([i], self.dtype).tobytes() for t, i in added.items()}
        self.split = added_token_pattern(added).split

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._ids(" " + word)
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoder.encode_ordinary(text), self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        parts = self.split(text)  # every second part is an added token
        return b"".join(self.added[p] if i % 2 else self._between(p) for i, p in enumerate(parts) if p)

    def _between(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return self._ids(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return WordEncoder(path)


def shared_queues(targets: Mapping[str | None, float], other: float) -> Callable[[str | None], str]:
    """Names the queue of a source: about ``MAX_QUEUES`` in all, each for sources of equal weight only."""
    levels = {weight: i for i, weight in enumerate(sorted({other, *targets.values()}))}
    each = max(1, MAX_QUEUES // len(levels))
    return lambda source: f"{levels[targets.get(source, other)]}-{zlib.crc32((source or '').encode()) % each}"


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 0, queue_of: Callable[[str | None], str | None] = lambda source: source) -> DataFrame:
    """Whole texts as token ids, each document closed by ``end_id``.

    Result: ``doc_id``, ``source``, ``queue`` (named by ``queue_of`` the source), ``part``, ``start`` (tokens of the same queue
    before this document within the part), ``length`` and ``ids`` (binary, little-endian).  A
    null text is empty and keeps its ``end_id``.  Written once to the checkpoint folder, so
    parts and starts stay as they are when executors are lost.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, served = word_encoder(tokenizer), {}
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            texts, queues = batch.column("text"), [queue_of(s) for s in batch.column("source").to_pylist()]
            ids, starts = [], []
            for text, queue in zip(texts, queues, strict=True):
                ids.append(words.encode(text.as_py() or "") + end)
                starts.append(served.get(queue, 0))
                served[queue] = starts[-1] + len(ids[-1]) // len(end)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("source"), pa.array(queues, pa.string()), batch.column("part"), pa.array(starts, pa.int64()),
                    pa.array([len(x) // len(end) for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "source", "queue", "part", "start", "length", "ids"],
            )

    rows = docs.select("doc_id", "text", F.col("source").cast("string"), F.spark_partition_id().alias("part"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, source string, queue string, part int, start long, length long, ids binary"
    return materialize(rows.mapInArrow(encode, schema))


@dataclass(frozen=True)
class Phase:
    """A stretch of the packed stream in which the same queues take turns."""

    windows: int
    at: int  # packed tokens before this phase
    served: np.ndarray  # each queue's tokens before this phase
    tokens: np.ndarray  # each queue's tokens within it


def phases(totals: np.ndarray, targets: np.ndarray, window: int) -> list[Phase]:
    """Serve every queue at its target share until one runs dry, then go on with the others."""
    left, served, at, found = totals.copy(), np.zeros_like(totals), 0, []
    while left.any():
        weight = np.where(left > 0, targets, 0.0)
        if not weight.any():
            weight = (left > 0).astype(float)
        active = weight > 0
        rounds = (left[active] / weight[active]).min()
        now = np.minimum(left, np.rint(weight * rounds).astype(np.int64))
        dry = active & (left / np.where(active, weight, 1) <= rounds * (1 + 1e-9))
        now[dry] = left[dry]
        total = int(now.sum())
        found.append(Phase(max(1, -(-total // window)), at, served.copy(), now))
        left, served, at = left - now, served + now, at + total
    return found


class Mixture:
    """Where each token of each queue goes in the packed stream."""

    def __init__(self, totals: np.ndarray, targets: np.ndarray, window: int, sequence: int):
        self.phases = phases(totals, targets, window)
        self.total, self.sequence = int(totals.sum()), sequence
        self.window_at = lru_cache(maxsize=4096)(self._window_at)
        self.served = np.array([p.served for p in self.phases]).reshape(len(self.phases), len(totals))

    def _window_at(self, k: int, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each queue served before window ``i`` of phase ``k``, and where its run starts."""
        p = self.phases[k]
        whole, rest = np.divmod(p.tokens, p.windows)
        before, after = (whole * j + rest * j // p.windows for j in (i, i + 1))
        runs = after - before
        return before, p.at + int(before.sum()) + np.cumsum(runs) - runs

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Offset in the document, length, sequence and offset there of each piece."""
        done = 0
        for k in range(int(np.searchsorted(self.served[:, queue], start, side="right")) - 1, len(self.phases)):
            if done == length:
                break
            p = self.phases[k]
            first, own = int(p.served[queue]), int(p.tokens[queue])
            while done < length and first <= start + done < first + own:
                t = start + done - first
                i = ((t + 1) * p.windows - 1) // own
                before, at = self.window_at(k, i)
                until = own * (i + 1) // p.windows
                position = int(at[queue]) + t - int(before[queue])
                run = min(length - done, until - t)
                while run:
                    sequence, offset, room = self.locate(position)
                    piece = min(run, room)
                    yield done, piece, sequence, offset
                    done, position, run = done + piece, position + piece, run - piece

    def locate(self, position: int) -> tuple[int, int, int]:
        """Sequence, offset and room left there.  The tail fills sequences of falling powers of two."""
        sequence, offset = divmod(position, self.sequence)
        full, tail = divmod(self.total, self.sequence)
        if sequence < full:
            return sequence, offset, self.sequence - offset
        while True:
            size = 1 << (tail.bit_length() - 1)
            if offset < size:
                return sequence, offset, size - offset
            sequence, offset, tail = sequence + 1, offset - size, tail - size


def pack(
    docs: DataFrame,
    tokenizer: str,
    targets: Mapping[str | None, float] | None = None,
    other: float = 0.0,
    sequence: int = SEQUENCE,
    window: int = WINDOW,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``text``, ``source``) into sequences.

    Result, one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``source``, with
    the token ids themselves as ``ids`` if ``with_ids``.  Sequences hold ``sequence`` tokens; the
    last tokens fill sequences whose lengths are falling powers of two, so none needs padding.

    ``targets`` gives each source's weight in a window, and ``other`` that of every source it does
    not name; a source of weight 0 follows when all others have run dry.  Without targets, sources mix in proportion to their
    tokens.  More than 4,096 sources share about that many queues, each with sources of equal weight
    only; a shared queue has the weight of all its sources and serves them in the order of their rows.

    A null text is empty, a null source is a queue of its own, repeated rows are packed
    as often as they occur, other columns are ignored and an empty table gives no rows.
    """
    shared = docs.select("source").distinct().limit(MAX_QUEUES + 1).count() > MAX_QUEUES
    tokens = tokenize(docs, tokenizer, end_id, shared_queues(targets or {}, other)) if shared else tokenize(docs, tokenizer, end_id)
    parts = tokens.groupBy("queue", "part").agg(F.sum("length").alias("n"))
    parts = parts.withColumn("base", F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n"))
    totals = {r.queue: r.n for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}  # at most MAX_QUEUES rows
    queues = sorted(totals, key=lambda q: (q is None, q or ""))
    if targets is None:
        weight = totals
    elif shared:
        sources = tokens.select("queue", "source").distinct().groupBy("queue").agg(F.first("source").alias("one"), F.count("*").alias("n"))
        weight = {r.queue: r.n * targets.get(r.one, other) for r in sources.collect()}
    else:
        weight = {q: targets.get(q, other) for q in queues}
    weights = [weight[q] for q in queues]
    mixture_of = np.array([totals[q] for q in queues], np.int64), np.array(weights, float), window, sequence
    number = {q: i for i, q in enumerate(queues)}
    dtype = byte_encoder(tokenizer)[-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(*mixture_of)
        for batch in batches:
            rows, found = [], []
            columns = (batch.column(c).to_pylist() for c in ("queue", "start", "length"))
            for row, (queue, start, length) in enumerate(zip(*columns, strict=True)):
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), dtype).astype("<u4")
                for at, n, sequence_id, offset in mixture.pieces(number[queue], start, length):
                    piece = ids[at : at + n].tobytes()
                    rows.append(row)
                    found.append((at, n, zlib.crc32(piece), length, sequence_id, offset, piece if with_ids else None))
            at, n, crc, total, sequence_id, offset, ids = zip(*found, strict=True) if found else [()] * 7
            own = [pa.array(x, pa.int64()) for x in (at, n, crc, total, sequence_id, offset)]
            take = pa.array(rows, pa.int64())
            out = [batch.column("doc_id").take(take), *own, batch.column("source").take(take)]
            yield pa.RecordBatch.from_arrays(out + [pa.array(ids, pa.binary())] * with_ids, names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", *["ids"] * with_ids]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{c} long" for c in names[1:7]) + ", source string" + ", ids binary" * with_ids
    bases = parts.select(F.col("queue").alias("_queue"), F.col("part").alias("_part"), "base")
    if parts.count() <= SMALL_ROWS:  # a few bytes each; beyond that the join shuffles
        bases = F.broadcast(bases)
    placed = tokens.join(bases, F.col("queue").eqNullSafe(F.col("_queue")) & (F.col("part") == F.col("_part")))
    return placed.select("doc_id", "source", "queue", (F.col("start") + F.col("base")).alias("start"), "length", "ids").mapInArrow(place, schema)
