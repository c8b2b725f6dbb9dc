"""Exact repeated substrings of a whole corpus, found with run-length suffix indexes.

Equal substrings of ``length`` bytes contain equal anchors: of all 32-byte strings inside,
the one with the smallest hash.  Every text is cut into passages, each holding the
substrings that share an anchor and half of the bytes beside it.  Passages that are equal as a
whole repeat as a whole; they are found by digest, and one of them stands for all.  Different
passages around one anchor may still share a part.  They meet in shards by anchor and half, so
each shard can be judged alone.

A shard's passages form one text with a run-compressed Burrows-Wheeler transform.
The match lengths at the ends of its runs are measured; everywhere else a match is one byte
shorter than at the position before.  Streaming these statistics over the text marks every
substring that occurs elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.marks import bitmap, holds
from vigil.session import materialize

LENGTH = 200
GRAM = 32
BLOCK = 1 << 19  # bytes searched for anchors at a time
PLACE = np.uint64((1 << 20) - 1)  # low bits that hold a position within a block
COMPARED = 1 << 16  # pairs of suffixes compared at a time
SHARD_BYTES = 2 << 20
SHARD_PASSAGES = 4_096  # different passages around one anchor that fit a shard; more are divided by what surrounds it
WIDTHS = (43, 11, 3, 1)  # substrings in each part of a divided passage, step by step
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a big-endian number, zeros following the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    view = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    return np.ascontiguousarray(view).view(">u8").ravel().astype(np.uint64)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the digest's base and of its inverse."""
    both = []
    for base in (BASE, INVERSE):
        power = np.full(size, base)
        power[0] = 1
        both.append(np.multiply.accumulate(power))
    return both[0], both[1]


def digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each stretch of ``data``, the same wherever the stretch lies."""
    ahead, back = powers(max(2 * BLOCK, len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * ahead[: len(data)], out=total[1:])
    value = (total[end] - total[start]) * back[start]
    value = (value ^ (value >> np.uint64(31)) ^ (end - start).astype(np.uint64)) * FACTORS[2]
    return (value ^ (value >> np.uint64(29))).view(np.int64)


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Passages of the texts that lie at ``starts`` to ``ends`` in ``data``.

    Returns text number, first substring, number of substrings, hash of the anchor and the half
    beside it, the anchor's distance from the first substring and a digest of each.
    """
    grams = length - GRAM + 1
    count = len(data) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 6
    word = words(data)
    last = len(data) - GRAM + 1
    value = sum(word[8 * i : 8 * i + last] * f for i, f in enumerate(FACTORS))
    value ^= value >> np.uint64(29)
    value *= FACTORS[1]
    value ^= value >> np.uint64(32)
    least, size = (value & ~PLACE) | np.arange(last, dtype=np.uint64), 1
    while size * 2 <= grams:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < grams:
        least = np.minimum(least[: size - grams], least[grams - size :])
    anchor = (least & PLACE).astype(np.int64)
    inside = np.zeros(count + 1, np.int64)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside)[:count] > 0
    # Half of the bytes beside its anchor lie before or behind it in every substring, and are compared with it.
    half = grams // 2
    behind = anchor - np.arange(count) < half
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (behind[1:] != behind[:-1]))
    change[starts[long]] = True
    first = np.flatnonzero(change & inside)
    stop = np.flatnonzero(np.append(change | ~inside, True))
    run = stop[np.searchsorted(stop, first, side="right")] - first
    text = np.searchsorted(starts, first, side="right") - 1
    at, behind = anchor[first], behind[first]
    core = at - np.where(behind, 0, half), at + GRAM + np.where(behind, grams - half, 0)
    whole, shared = np.split(digests(data, np.append(first, core[0]), np.append(first + run + length - 1, core[1])), 2)
    return text, first - starts[text], run, value[at].view(np.int64) ^ shared, at - first, whole


def text_anchors(texts: list[bytes], length: int) -> list[tuple[np.ndarray, ...]]:
    """First substring, number of substrings, anchor hash, place and digest of every passage of each text."""
    pieces = [(i, at) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - length + 1), BLOCK)]
    found, block, held = [], [], 0
    for n, (i, at) in enumerate(pieces):
        block.append((i, at, texts[i][at : at + BLOCK + length - 1]))
        held += len(block[-1][2])
        if held >= BLOCK // 2 or n == len(pieces) - 1:
            ends = np.cumsum([len(x[2]) for x in block])
            starts = ends - [len(x[2]) for x in block]
            filled = np.flatnonzero(ends > starts)
            if len(filled):
                text, first, *rest = anchors(np.frombuffer(b"".join(x[2] for x in block), np.uint8), starts[filled], ends[filled], length)
                owner, shift = (np.array([block[j][k] for j in filled], np.int64) for k in (0, 1))
                found.append((owner[text], first + shift[text], *rest))
            block, held = [], 0
    owner, *fields = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(6))
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [tuple(f[a:b] for f in fields) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def suffix_order(data: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the number of bytes compared until no two suffixes tie."""
    order = np.argsort(word).astype(np.int32)
    rank = np.full(len(data) + 1, -1, np.int32)  # of each suffix, the first row of those it ties with
    rows, own, step = np.arange(len(data), dtype=np.int32), word[order], 8
    again = order
    while True:
        fresh = np.append(True, own[1:] != own[:-1])
        rank[again] = np.maximum.accumulate(np.where(fresh, rows, 0))
        # Only suffixes that still tie are sorted again, each within the rows of its group.
        tied = ~fresh | ~np.append(fresh[1:], True)
        rows, again = rows[tied], again[tied]
        if not len(rows):
            return order
        own = rank[again].astype(np.int64) << 32 | rank[np.minimum(again + step, len(data))] + 1
        sorting = np.argsort(own)
        own, again = own[sorting], again[sorting]
        order[rows] = again
        step *= 2


def common_length(word: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    lengths, padded = np.zeros(len(a), np.int32), np.append(word, np.uint64(0))
    for at in range(0, len(a), COMPARED):
        length = lengths[at : at + COMPARED]
        sides, open_ = [x[at : at + COMPARED] for x in (a, b)], np.arange(len(length))
        while len(open_):
            left, right = (padded[np.minimum(x[open_] + length[open_], len(word))] for x in sides)
            different = left ^ right
            same = different == 0
            part = different[~same]
            zeros = np.zeros(len(part), np.int32)
            for bits in (32, 16, 8):
                empty = (part >> np.uint64(64 - bits)) == 0
                zeros += np.where(empty, np.int32(bits // 8), np.int32(0))
                part = np.where(empty, part << np.uint64(bits), part)
            length[open_[~same]] += zeros
            open_ = open_[same]
            length[open_] += 8
    return lengths


def match_lengths(data: np.ndarray) -> np.ndarray:
    """For each position of ``data``, the length of its longest match that starts elsewhere."""
    word = words(data)
    order = suffix_order(data, word)
    before = data[order - 1].astype(np.int16)  # the Burrows-Wheeler transform; its runs are few in repetitive text
    before[order == 0] = -1
    turn = np.flatnonzero(before[1:] != before[:-1]) + 1
    longest, row = np.zeros(len(data), np.int32), np.arange(len(data), dtype=np.int32)
    # Matches with the row above are sampled at the first rows of runs, those with the row below at the last.
    for ends, others, outer in ((turn, turn - 1, order[0]), (turn - 1, turn, order[-1])):
        known = np.full(len(data), -1, np.int32)
        known[outer] = 0
        known[order[ends]] = common_length(word, order[ends], order[others])
        at = np.maximum.accumulate(np.where(known >= 0, row, 0))
        longest = np.maximum(longest, known[at] - (row - at))
    return longest


def repeated_starts(passages: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """In each of the distinct ``passages``, the starts of substrings that occur elsewhere.

    A passage with several copies repeats as a whole.  Separators are numbers in the eight byte
    values that UTF-8 never uses, so no match begins in one or runs past the end of its passage.
    """
    text = b"".join(p + bytes(0xF8 + (i >> shift & 7) for shift in range(21, -1, -3)) for i, p in enumerate(passages))
    match = match_lengths(np.frombuffer(text, np.uint8))
    found, at = [], 0
    for passage, n in zip(passages, copies, strict=True):
        own = len(passage) - length + 1
        found.append(np.arange(own) if n > 1 else np.flatnonzero(match[at : at + own] >= length))
        at += len(passage) + 8
    return found


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches covered by substrings of ``length`` bytes at the sorted ``starts``."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(part[0]), int(part[-1]) + length) for part in np.split(starts, cut)]


SPAN = "row long, start int, end int"


def _judge(table: pa.Table, length: int) -> pa.Table:
    """The repeated stretches of one shard's passages, those that repeat as a whole excepted."""
    copies: dict[bytes, int] = {}
    data = table.column("data").to_pylist()
    for passage, n in zip(data, table.column("copies").to_pylist(), strict=True):
        copies[passage] = copies.get(passage, 0) + n
    found = dict(zip(copies, repeated_starts(list(copies), list(copies.values()), length), strict=True))
    rows = [
        (row, start + a, start + b)
        for row, start, passage, n in zip(*(table.column(c).to_pylist() for c in ("row", "start")), data, table.column("copies").to_pylist(), strict=True)
        if n == 1
        for a, b in spans(found[passage], length)
    ]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["row", "start", "end"])


def text_key(text: Column) -> Column:
    """What identifies a text: equal texts have equal repeated spans."""
    return F.coalesce(F.unhex(F.md5(F.coalesce(text, F.lit("")))), F.lit(b""))


def divided(passages: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Passages around anchors that overfill a shard, as parts that fit, and what repeats whole among the parts.

    Substrings that hold the anchor at about the same ``place`` share a core, the bytes that all of them have.
    Different passages with a common core are divided into smaller parts until few enough share one; single
    substrings are their own cores, so this ends.  The core is the ``anchor`` of a part.
    """
    fit, whole = [], []
    for width in WIDTHS:
        run, place, at = F.octet_length("data") - length + 1, F.col("place"), F.col("part") * width
        first = place - F.least(place, at + width - 1)
        last = place - F.greatest(place - run + 1, at)
        parts = passages.withColumn("part", F.explode(F.sequence(((place - run + 1) / width).cast("int"), (place / width).cast("int")))).select(
            "row", "copies", (F.col("start") + first).alias("start"), (place - first).alias("place"),
            F.xxhash64(F.md5(F.substring("data", place - at + 1, F.lit(length - width + 1))), F.lit(width), "part").alias("core"),
            F.substring("data", first + 1, last - first + length).alias("data"),
        ).withColumn("whole", F.unhex(F.md5("data")))
        kinds = materialize(parts.groupBy("core", "whole").agg(F.sum("copies").alias("copies"), F.first(F.struct("row", "start", "place", "data")).alias("one")))
        # Parts of passages with copies repeat already.
        whole.append(parts.where("copies = 1").join(kinds.where("copies > 1").select("core", "whole"), ["core", "whole"], "left_semi").select(
            "row", "start", (F.col("start") + F.octet_length("data")).alias("end")))
        mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = materialize(kinds.join(mixed, "core").select("one.*", "copies", F.col("core").alias("anchor"), "kinds"))
        fit.append(left.where(F.col("kinds") <= SHARD_PASSAGES))
        passages = left.where(F.col("kinds") > SHARD_PASSAGES)
    return reduce(DataFrame.union, fit), reduce(DataFrame.union, whole)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key`` and ``spans`` (start and end in bytes) of what repeats anywhere in ``texts`` (``text``).

    A byte is covered if some ``length`` bytes around it, in UTF-8, start at another place too,
    in the same text or another.  ``key`` is the ``text_key`` of the text; texts without repeats have
    no row.
    """
    keyed = texts.drop("key").withColumn("key", text_key(F.col("text")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int32(), pa.int16(), pa.int64(), pa.int16(), pa.int64())
        for batch in batches:
            found = text_anchors([t.encode() for t in batch.column("text").to_pylist()], length)
            offsets = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([f[i] for f in found] or [[]]), t)) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *lists], names=["key", "start", "run", "anchor", "place", "digest"])

    long = keyed.where(F.octet_length("text") >= length).select("key", "text")
    found = long.mapInArrow(find, "key binary, start array<int>, run array<short>, anchor array<long>, place array<short>, digest array<long>")
    found = materialize(found.select(F.monotonically_increasing_id().alias("row"), "*"))  # flat arrays take a third of the space of structs
    each = found.select(F.explode("anchor").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    repeated = materialize(each.where("n > 1").select("code"))
    marks = texts.sparkSession.sparkContext.broadcast(bitmap(repeated, repeated.count()))

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per passage, without most of those whose anchor occurs once."""
        for batch in batches:
            lists = {c: batch.column(c) for c in ("start", "run", "anchor", "place", "digest")}
            row = np.repeat(batch.column("row").to_numpy(), lists["anchor"].value_lengths().to_numpy(zero_copy_only=False))
            kept = np.flatnonzero(holds(marks.value, lists["anchor"].flatten().to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(row[kept]), *(c.flatten().take(pa.array(kept)) for c in lists.values())], names=["row", *lists])

    passages = found.drop("key").mapInArrow(flat, "row long, start int, run short, anchor long, place short, digest long")
    kinds = passages.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "run", "place")).alias("one"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    kinds = materialize(kinds.join(shared, "anchor"))
    whole = passages.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi").select(
        "row", "start", (F.col("start") + F.col("run") + length - 1).alias("end"))

    # The different passages around an anchor, each cut from one text that has it.
    mixed = kinds.where("kinds > 1").select("anchor", "copies", "kinds", "one.*")
    wanted = mixed.groupBy("row").agg(F.collect_list(F.struct("start", "run", "anchor", "place", "copies", "kinds")).alias("_passages"))
    wanted = wanted.join(found.select("row", "key"), "row").select("row", F.col("key").alias("_wanted"), "_passages")
    held = keyed.select("key", "text").join(wanted, F.col("key") == F.col("_wanted")).dropDuplicates(["key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = [t.encode() for t in batch.column("text").to_pylist()], batch.column("_passages")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            passages = pa.Table.from_batches([pa.RecordBatch.from_struct_array(lists.flatten())])
            passages = passages.append_column("row", batch.column("row").take(pa.array(text)))
            for at in range(0, len(text), SHARD_PASSAGES):
                part = passages.slice(at, SHARD_PASSAGES)
                start, run = (part.column(c).to_pylist() for c in ("start", "run"))
                data = [texts[i][a : a + n + length - 1] for i, a, n in zip(text[at : at + SHARD_PASSAGES], start, run, strict=True)]
                part = part.append_column("data", pa.array(data, pa.binary())).select(["row", "start", "place", "data", "copies", "anchor", "kinds"])
                yield from part.combine_chunks().to_batches()

    # Written once, whether or not some anchors need more steps, so that texts are read alike at any size.
    pieces = materialize(held.mapInArrow(cut, "row long, start int, place short, data binary, copies long, anchor long, kinds long"))
    total, most = mixed.agg(F.count("*"), F.max("kinds")).first()
    marked = [whole]
    if (most or 0) > SHARD_PASSAGES:
        parts, same = divided(pieces.where(F.col("kinds") > SHARD_PASSAGES), length)
        pieces = pieces.where(F.col("kinds") <= SHARD_PASSAGES).unionByName(parts)
        marked.append(same)
    shards = max(1, -(-total * (length + length // 2) // SHARD_BYTES))
    dealt = pieces.select("row", "start", "data", "copies", F.pmod("anchor", F.lit(shards)).alias("shard")).repartition(shards, "shard")
    marked.append(dealt.groupBy("shard").applyInArrow(lambda t: _judge(t, length), SPAN))
    spans_of = reduce(DataFrame.union, marked).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return spans_of.join(found.select("row", "key"), "row").groupBy("key").agg(F.max_by("spans", F.size("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the bytes of ``text`` that do not repeat as ``kept``, and the merged spans ``removed``.

    ``kept_text`` is the same as text, without characters that were cut in half.

    A null text is empty and texts shorter than ``length`` bytes stay whole.  Every occurrence of
    a repeated passage goes, judged on the input as it is.  Existing columns with these names
    are replaced, and one named ``key`` is dropped; all rows, repeated ones too, and other columns are kept.
    """
    kept = docs.drop("kept", "removed", "kept_text", "key", "_spans")
    names = kept.columns
    found = repeated_spans(kept, length).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    joined = kept.withColumn("key", text_key(F.col("text"))).join(found, F.col("key") == F.col("_key"), "left").drop("key", "_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, whole = [], [], []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                data, at, parts, merged = (text or "").encode(), 0, [], []
                for mark in marks or []:
                    if merged and mark["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], mark["end"])
                    else:
                        merged.append(dict(mark))
                for mark in merged:
                    parts.append(data[at : mark["start"]])
                    at = mark["end"]
                parts.append(data[at:])
                texts.append(b"".join(parts))
                whole.append("".join(p.decode("utf-8", "ignore") for p in parts))
                removed.append(merged)
            own = [batch.column(c) for c in names]
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.binary()), pa.array(removed, spans_type), pa.array(whole, pa.string())], names=[*names, "kept", "removed", "kept_text"])

    span = T.StructType().add("start", "integer").add("end", "integer")
    added = T.StructType().add("kept", "binary").add("removed", T.ArrayType(span)).add("kept_text", "string")
    return joined.mapInArrow(cut, T.StructType(kept.schema.fields + added.fields))
