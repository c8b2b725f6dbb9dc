"""Groups of near-duplicate documents: fast similarity sketches, banding, exact verification.

A sketch has one value per bin.  In each round, every shingle of a document falls into a
hashed bin and the smallest value of the earliest round stays.  Rounds go on until no bin is
empty; after as many rounds as bins, each round fills one bin, so even a single shingle fills
them all.  Documents that agree in a band of bins are candidates, and links between
candidates are confirmed on their whole shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

BANDS, ROWS = 30, 5  # at similarity 0.8 a pair shares no band once in 150,000
MISSED = (1 - 0.8**ROWS) ** BANDS
#: Standard deviations by which a pair's one-bit bins may differ more than expected before it counts as unlike.
UNLIKE = 6.1
SMALL_BUCKET = 64  # members up to which a bucket's open pairs become rows
BLOCK_MEMBERS = 1024
BLOCK = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def banding(percent: int) -> tuple[int, int]:
    """Bands and rows with which a pair that is ``percent`` similar is missed no more often than at 80."""
    if percent >= 80:
        return BANDS, ROWS
    similar = max(percent, 1) / 100
    rows = max(1, round(ROWS * math.log(0.8) / math.log(similar)))
    return math.ceil(math.log(MISSED) / math.log(1 - similar**rows)), rows


def most_unlike(percent: int, bins: int) -> int:
    """In how many one-bit bins a pair that is ``percent`` similar may differ; half of its unequal bins do."""
    differ = (1 - min(percent, 80) / 100) / 2
    return int(bins * differ + UNLIKE * math.sqrt(bins * differ * (1 - differ)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; words are what stands between spaces and control white space."""
    gap = np.concatenate([[True], GAP[data], [True]])
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edge[::2], edge[1::2]
    power = np.full(len(data) + 1, BASE)
    power[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[LOWER[data]] * np.multiply.accumulate(power)[:-1])])
    power[1:] = INVERSE
    back = np.multiply.accumulate(power)[start]
    return start, mix((total[end] - total[start]) * back + (end - start).astype(np.uint64))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``size`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    found, block, held = [], [], 0
    for n, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "replace"))
        held += len(block[-1])
        if held < BLOCK and n < len(texts) - 1:
            continue
        start, word = word_hashes(np.frombuffer(b" ".join(block), np.uint8))
        shingle = np.zeros(max(0, len(word) - size + 1), np.uint64)
        for i in range(size):
            shingle = shingle * BASE + word[i : i + len(shingle)]
        shingle = mix(shingle)
        cuts = np.searchsorted(start, np.cumsum([0, *(len(b) + 1 for b in block)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= size:
                found.append(np.unique(shingle[a : b - size + 1]))
            else:
                found.append(mix(np.array([reduce(lambda h, w: (h * int(BASE) + w) % (1 << 64), word[a:b].tolist(), b - a)], np.uint64))[: b - a])
        block, held = [], 0
    return found


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values per non-empty set; the share of equal values estimates similarity."""
    values = np.full(len(sets) * bins, FULL)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets or [np.zeros(0, np.uint64)])
    for turn in range(2 * bins):
        code = mix(element + np.uint64((turn + 1) * int(BASE) % (1 << 64)))
        place = ((code >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        # Earlier rounds have smaller values, so a round only fills bins that are still empty.
        np.minimum.at(values, owner * bins + place, (np.uint64(turn) << np.uint64(52)) | (mix(code) >> np.uint64(12)))
        open_ = (values.reshape(-1, bins) == FULL).any(1)
        left = open_[owner]
        owner, element = owner[left], element[left]
        if not len(owner):
            break
    return values.reshape(-1, bins)


def _sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Each document's set size, a digest of the set, one key per band and the last bit of every bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, bands + 1, dtype=np.uint64) * BASE
        for whole in batches:
            for batch in (whole.slice(at, 2048) for at in range(0, whole.num_rows, 2048)):
                sets = shingle_sets(batch.column("text").to_pylist(), size)
                values = sketch(sets, bands * rows).reshape(len(sets), bands, rows)
                key = salt + np.zeros((len(sets), 1), np.uint64)
                for i in range(rows):
                    key = mix(key * BASE + values[:, :, i])
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                bits = np.zeros((len(sets), _words(bands * rows) * 64), np.uint8)
                bits[:, : bands * rows] = values.reshape(len(sets), -1) & np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                        _lists(key.view(np.int64)), _lists(np.packbits(bits, axis=1).view(np.int64)),
                    ],
                    names=["id", "n_shingles", "digest", "bands", "bits"],
                )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>, bits array<long>")


def _words(bins: int) -> int:
    """How many 64-bit numbers hold one bit per bin."""
    return -(-bins // 64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).ravel()))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 2048) for at in range(0, whole.num_rows, 2048)):
                sets = shingle_sets(batch.column("text").to_pylist(), size)
                offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, values)], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets are similar enough."""
    ends = pairs.select(F.col("a").alias("_end")).union(pairs.select("b")).distinct()
    sets = _sets(docs.join(ends, F.col("id") == F.col("_end")).select("id", "text").dropDuplicates(["id"]), size)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("_common", F.size(F.array_intersect("_a", "_b")))
    return both.where(100 * F.col("_common") >= percent * (F.size("_a") + F.size("_b") - F.col("_common"))).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every end of the links ``a``, ``b``.

    Each round takes the smallest label among the neighbours, then the label of that label.
    """
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    while True:
        labels = materialize(labels)
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("low"))
        ahead = labels.select(F.col("id").alias("_id"), F.col("component").alias("ahead"))
        found = materialize(lower.join(ahead, F.col("low") == F.col("_id")).select("id", "component", F.least("low", "ahead").alias("low")))
        if found.where("low < component").isEmpty():
            return labels
        labels = found.select("id", F.col("low").alias("component"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int | None = None, rows: int | None = None) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose word shingles overlap by ``percent`` or more.

    Result: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the document itself).  Words lie between white space, with A-Z
    lower-cased.  Null texts and texts without words have no shingles and no links.  Bands and
    rows follow from ``percent`` unless both are given.

    Documents with equal sets count as one.  In each bucket of a band, all are first compared
    with the one that has the smallest id.  Pairs of the same bucket that this leaves in
    different components are then compared too, so no candidate pair is lost; large buckets do
    so block by block.  Repeated rows stay repeated; rows with a null id have a null component and are kept; other columns are ignored.
    """
    if bands is None or rows is None:
        bands, rows = banding(percent)
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = materialize(_sketches(source, size, bands, rows))
    classes = found.where("n_shingles > 0 and id is not null").groupBy("digest", "n_shingles").agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    classes = materialize(classes)
    buckets = classes.select("first", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("first").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(buckets.join(shared, "band"))
    stars = members.where("first > pivot").select(F.col("pivot").alias("a"), F.col("first").alias("b")).distinct()
    stars = materialize(stars)
    links = materialize(_linked(stars, source, size, percent))
    component = connected(links)
    open_ = materialize(_split_buckets(members, component, classes.select(F.col("first").alias("_first"), "bits")))
    small, large = open_.where(F.col("n") <= SMALL_BUCKET), open_.where(F.col("n") > SMALL_BUCKET)
    rest = materialize(_across(small, percent, bands * rows).join(stars, ["a", "b"], "left_anti"))
    more = [_linked(rest, source, size, percent)] if not rest.isEmpty() else []
    more += [_linked_blocks(large, source, size, percent)] if not large.isEmpty() else []
    if more:
        component = connected(reduce(DataFrame.union, more, links))
    component = component.select(F.col("id").alias("_first"), "component")
    of_class = classes.select("digest", "n_shingles", "first").join(component, F.col("first") == F.col("_first"), "left").select(
        F.col("digest").alias("_digest"), F.col("n_shingles").alias("_n"), F.coalesce("component", "first").alias("component")
    )
    joined = found.select("id", "n_shingles", "digest").join(of_class, (F.col("digest") == F.col("_digest")) & (F.col("n_shingles") == F.col("_n")) & F.col("id").isNotNull(), "left")
    return joined.select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def _split_buckets(members: DataFrame, component: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members of buckets that still hold more than one component, with the bucket's size ``n``."""
    placed = members.join(component, F.col("first") == F.col("id"), "left").select("band", "first", "n_shingles", F.coalesce("component", "first").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    return placed.join(split.select("band", "n"), "band").join(sketches, F.col("first") == F.col("_first")).drop("_first")


def _across(open_: DataFrame, percent: int, bins: int) -> DataFrame:
    """Pairs of small buckets in different components, of sizes and sketches that allow a link."""
    a, b = (open_.select("band", *[F.col(c).alias(f"{c}_{x}") for c in ("first", "n_shingles", "component", "bits")]) for x in "ab")
    differ = reduce(Column.__add__, [F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(_words(bins))])
    fits = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    apart = (F.col("first_a") < F.col("first_b")) & (F.col("component_a") != F.col("component_b"))
    pairs = a.join(b, "band").where(apart & fits & (differ <= most_unlike(percent, bins)))
    return pairs.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).distinct()


def _linked_blocks(open_: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the components of large buckets, compared block by block.

    A bucket's members are dealt into blocks, and each pair of blocks is one group.  No pairs of
    documents are made; a document's links into one component count once.
    """
    ends = open_.select(F.col("first").alias("_end")).distinct()
    sets = _sets(docs.join(ends, F.col("id") == F.col("_end")).select("id", "text").dropDuplicates(["id"]), size)
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = open_.select("band", "first", "component", F.pmod(F.xxhash64("first"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("band", "first", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids, component, own = (table.column(c).to_numpy() for c in ("first", "component", "own"))
        lists = table.column("shingles").combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        found = []
        left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        for i in range(0, len(left), 256):
            for j in range(0, len(right), 256):
                a, b = left[i : i + 256], right[j : j + 256]
                if (component[a] == component[a[0]]).all() and (component[b] == component[a[0]]).all():
                    continue
                common = shared_counts([values[offsets[x] : offsets[x + 1]] for x in a], [values[offsets[x] : offsets[x + 1]] for x in b])
                union = np.diff(offsets)[a][:, None] + np.diff(offsets)[b] - common
                x, y = np.nonzero((100 * common >= percent * union) & (component[a][:, None] != component[b]))
                _, one = np.unique(np.stack([a[x], component[b[y]]]), axis=1, return_index=True)
                found.append((ids[a[x[one]]], ids[b[y[one]]]))
        columns = [np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1)]
        return pa.table({"a": pa.array(columns[0], pa.int64()), "b": pa.array(columns[1], pa.int64())})

    return dealt.join(sets, F.col("first") == F.col("id")).groupBy("band", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 1 << 15) -> np.ndarray:
    """How many elements each set on the left shares with each on the right, as products of 0/1 matrices."""
    owners = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    sides = [np.concatenate(s) for s in (left, right)]
    both = np.intersect1d(*sides)
    common = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, len(both), columns):
        part, matrices = both[at : at + columns], []
        for owner, values, sets in zip(owners, sides, (left, right), strict=True):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            known = part[place] == values
            matrix = np.zeros((len(sets), len(part)), np.float32)
            matrix[owner[known], place[known]] = 1
            matrices.append(matrix)
        common += (matrices[0] @ matrices[1].T).astype(np.int64)
    return common
