"""Collocations: phrases whose words stand together far more often than apart.

Each task ranks its words by frequency and counts pairs of ranks in square tiles: tiles of
frequent words by direct addressing in a dense array, the others as sorted coordinates.
The pairs are ranked in turn and paired with the next word, which counts longer phrases.

The corpus is read twice.  The first time only hashes of the phrases shorter than the longest
are counted; those that occur often enough mark a bitmap of bounded size.  The second time
phrases are counted by their words, leaving out those with an unmarked part.  Two phrases with one
mark cost a few more rows and change no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.marks import bitmap, holds
from vigil.llm.near_duplicates import BASE, BYTE_VALUES, INVERSE, LOWER, mix
from vigil.session import materialize

NO_LANGUAGE = "und"
BLOCK = 1 << 22  # bytes of text counted together
TILE = 1 << 9  # ranks along the side of a dense tile
DENSE_TILES = 2  # tiles along the side of the part that is addressed directly
SPACE = np.isin(np.arange(256), [0x20, 0x09])
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])


class Words:
    """The words of some texts in order: hashes, places in ``data``, and how many of each piece are left."""

    def __init__(self, texts: list[np.ndarray], languages: np.ndarray):
        line = np.frombuffer(b"\n", np.uint8)
        data = LOWER[np.concatenate([x for text in texts for x in (text, line)] or [line])]
        gap = SPACE[data] | BREAK[data]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
        self.start, self.end = edge[::2], edge[1::2]
        self.data = data
        ahead, back = _powers(max(BLOCK + BLOCK // 4, len(data)))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * ahead[: len(data)], out=total[1:])
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, side="right")
        self.language = languages[owner] if len(owner) else np.zeros(0, np.uint64)
        self.code = mix((total[self.end] - total[self.start]) * back[self.start] + (self.end - self.start).astype(np.uint64) + self.language)
        breaks = np.cumsum(BREAK[data])
        piece = breaks[self.start]
        ends = np.append(np.flatnonzero(np.diff(piece)) + 1, len(piece))
        self.left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(piece))
        self.ranks = _by_count(*_groups(self.code))

    def spelled(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at the words ``first``, joined by single spaces."""
        word = (first[:, None] + np.arange(size)).ravel()
        length = self.end[word] - self.start[word] + 1
        ends = np.cumsum(length)
        source = np.repeat(self.start[word] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
        text = self.data[np.minimum(source, len(self.data) - 1)]
        text[ends - 1] = 0x20
        keep = np.ones(len(text), bool)
        keep[ends[size - 1 :: size] - 1] = False
        offsets = np.append(0, ends[size - 1 :: size]) - np.arange(len(first) + 1)
        return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[keep])])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    both = []
    for base in (BASE, INVERSE):
        power = np.full(size, base)
        power[0] = 1
        both.append(np.multiply.accumulate(power))
    return both[0], both[1]


def _groups(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each place that equal codes share; each number's place of one such code and their count."""
    order = np.argsort(code)
    new = np.append(True, np.diff(code[order]) != 0)[: len(code)]
    start = np.flatnonzero(new)
    own = np.empty(len(code), np.int64)
    own[order] = np.cumsum(new) - 1
    return own, order[start], np.diff(start, append=len(code))


def _by_count(own: np.ndarray, place: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers given anew by falling count."""
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[own], place[order], count[order]


def ranked_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rank of each pair by falling count; each rank's place of one such pair and its count.

    Pairs of frequent ranks are counted in dense tiles, others as sorted coordinates.
    """
    side = TILE * DENSE_TILES
    dense = (left < side) & (right < side)
    near = np.flatnonzero(dense)
    # Cells of one tile lie together, so that counting it stays within the processor's cache.
    tile = left[near] // TILE * DENSE_TILES + right[near] // TILE
    cell = (tile * TILE + left[near] % TILE) * TILE + right[near] % TILE
    count = np.bincount(cell, minlength=side * side)
    place, number = np.zeros(side * side, np.int64), np.zeros(side * side, np.int64)
    place[cell] = near
    filled = np.flatnonzero(count)
    number[filled] = np.arange(len(filled))
    far = np.flatnonzero(~dense)
    far_own, far_place, far_count = _groups(left[far] * (int(right.max(initial=0)) + 1) + right[far])
    own = np.empty(len(left), np.int64)
    own[near], own[far] = number[cell], far_own + len(filled)
    return _by_count(own, np.concatenate([place[filled], far[far_place]]), np.concatenate([count[filled], far_count]))


def phrases(words: Words, size: int, marks: np.ndarray | None, marked: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place, the count and the hash of each distinct phrase of ``size`` words whose ``marked`` parts all have a mark."""
    code, (own, place, count) = words.code, words.ranks
    if size == 1:
        return place, count, code[place]
    alive, hashes = words.left >= size, code
    for length in range(2, size + 1):
        longer, last = np.zeros(len(code), np.uint64), code[length - 1 :]
        longer[: len(last)] = mix(hashes[: len(last)] * BASE + last)
        hashes = longer
        if marks is not None and length in marked:
            good = holds(marks, hashes)
            for part in range(size - length + 1):
                alive[: max(0, len(code) - part)] &= good[part:]
    start = np.flatnonzero(alive)
    rank = own[start]
    for length in range(1, size):
        rank, place, count = ranked_pairs(rank, own[start + length])
    return start[place], count, hashes[start[place]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of about ``BLOCK`` bytes of whole texts at a time, and the languages that their ``language`` can name."""
    texts, names, held = [], [], 0

    def block() -> tuple[Words, dict[int, str]]:
        known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(names)}
        return Words(texts, np.array([known[n] for n in names], np.uint64)), {code: name for name, code in known.items()}

    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column("text")
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1]
        for i, name in enumerate(batch.column("lang").to_pylist()):
            for part in _pieces(data[offsets[i] : offsets[i + 1]]):
                texts.append(part)
                names.append(name)
                held += len(part)
                if held >= BLOCK:
                    yield block()
                    texts, names, held = [], [], 0
    if texts:
        yield block()


def _pieces(text: np.ndarray) -> Iterator[np.ndarray]:
    """``text`` in parts of about ``BLOCK`` bytes, cut where no phrase goes on."""
    while len(text) > BLOCK:
        ends = np.flatnonzero(BREAK[text[BLOCK:]])
        cut = BLOCK + int(ends[0]) if len(ends) else len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def _marks(texts: DataFrame, sizes: range, least: int) -> np.ndarray:
    """A bitmap with a mark at the hash of every phrase of ``sizes`` words that occurs ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _blocks(batches):
            for size in sizes:
                _, n, code = phrases(words, size, None, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n, pa.int64())], names=["code", "n"])

    often = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    often = materialize(often.select("code"))
    return bitmap(often, often.count())


def phrase_counts(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` (occurrences) of all single words and of longer phrases that occur ``least`` times.

    ``docs`` has ``text`` and ``lang``; null languages count as ``und``, null texts as empty.  A-Z are
    lower-cased.  Words lie between spaces and tabs, and phrases within pieces that punctuation
    and line ends bound.  Phrases of up to ``most_words`` words are counted, overlaps included.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sizes = range(2, max(3, most_words))
    shared = docs.sparkSession.sparkContext.broadcast(_marks(texts, sizes, least) if most_words > 1 else None)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names in _blocks(batches):
            for size in range(1, most_words + 1):
                first, n, _ = phrases(words, size, shared.value, sizes)
                for at in range(0, len(first), 1 << 16):
                    part = first[at : at + (1 << 16)]
                    spelled = words.spelled(part, size).cast(pa.binary())
                    own = [names[code] for code in words.language[part].tolist()]
                    columns = [pa.array(own, pa.string()), spelled, pa.array(np.full(len(part), size, np.int32)), pa.array(n[at : at + len(part)], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase binary, words int, n long")
    total = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("f"))
    return total.where((F.col("words") == 1) | (F.col("f") >= least))


def _part(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, best: int = 2000, within: int = 50) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``most_words`` words that occur ``least`` times or more.

    A phrase that occurs ``a`` times and splits into parts that occur ``l`` and ``r`` times scores
    ``floor(1000000 * a * a / (l * r))``, taken where that is lowest (the earliest split, if equal).
    A phrase is left out when a longer one that contains it occurs ``within`` percent as often or more.

    Result: ``lang``, ``rank`` from 1 (by score, then ``a``, then phrase in byte order), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, exact for up to 10**15
    occurrences.  Other columns of ``docs`` are ignored; repeated rows count each time.
    """
    counts = materialize(phrase_counts(docs, most_words, least))
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    often = counts.where(F.col("f") >= least)
    long = often.where("words > 1").withColumnRenamed("f", "a")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("_left", _part(F.col("phrase"), F.lit(1), F.col("k"))).withColumn("_right", _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")))
    for side, name in (("_left", "l"), ("_right", "r")):
        part = often.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("f").alias(name))
        cuts = cuts.join(part, (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_phrase"))).drop("_lang", "_phrase")
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cuts = cuts.withColumn("_top", F.lit(1_000_000).cast("decimal(7,0)") * (a * a)).withColumn("_bottom", l * r)
    cuts = cuts.withColumn("score", F.expr("_top div _bottom"))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = [
        long.where(F.col("words") > size)
        .withColumn("_at", F.explode(F.sequence(F.lit(1), F.col("words") - size + 1)))
        .select("lang", "a", _part(F.col("phrase"), F.col("_at"), F.lit(size)).alias("phrase"))
        for size in range(2, most_words)
    ]
    if inner:
        longer = reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
        scored = scored.join(longer, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (100 * F.col("_longer") < within * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
