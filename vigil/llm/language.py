"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams; a linear softmax over that
mean gives the language.  Both are trained together by stochastic gradient descent in numpy
on a bounded sample of labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKETS = 1 << 16
WIDTH = 16
SAMPLE_PER_LANGUAGE = 300
BLOCK = 1 << 20  # bytes hashed at a time
WORD = re.compile(r"[^\W\d_]")
MIX = np.uint32(2654435769)


def buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each n-gram of ``size`` bytes in ``data``."""
    n = max(0, len(data) - size + 1)
    code = np.full(n, size, np.uint32)
    for i in range(size):
        code = (code * np.uint32(257)) ^ data[i : i + n]
    return (code * MIX) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numbers such as ½ or ② are none."""
    return any(found.group().isalpha() for found in WORD.finditer(text))


def normal(text: str) -> bytes:
    """Lower-cased UTF-8 between spaces, so that one letter already has every n-gram size."""
    return b" " + text.lower().encode("utf-8", "replace") + b"  "


def counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and each one's share of its n-grams."""
    total = np.zeros(BUCKETS)
    data = np.frombuffer(normal(text), np.uint8)
    for size in SIZES:
        for at in range(0, len(data), BLOCK):
            total += np.bincount(buckets(data[at : at + BLOCK + size - 1], size), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found.astype(np.uint32), (total[found] / total.sum()).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's embedding times the softmax weights, one row per language."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def logits(self, texts: list[str]) -> np.ndarray:
        """One row per text, computed over whole texts in blocks of bytes."""
        sums, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        pending, owners, held = [], [], 0

        def flush() -> None:
            nonlocal held
            starts = np.cumsum([0, *map(len, pending[:-1])])
            data = np.frombuffer(b"".join(pending), np.uint8)
            for size in SIZES:
                code = buckets(data, size)
                ends = np.minimum(np.append(starts[1:], len(data)) - size + 1, len(code))
                cuts = np.stack([starts, ends], 1).ravel()  # n-grams across two texts fall between the cuts
                for j in range(len(self.languages)):
                    values = np.append(self.table[j][code], np.float32(0))
                    np.add.at(sums[:, j], owners, np.add.reduceat(values, cuts, dtype=np.float64)[::2])
                np.add.at(grams, owners, ends - starts)
            pending.clear()
            owners.clear()
            held = 0

        longest = max(SIZES)
        for row, text in enumerate(texts):
            data = normal(text)
            for at in range(0, len(data) - longest + 1, BLOCK):
                pending.append(data[at : at + BLOCK + longest - 1])
                owners.append(row)
                held += len(pending[-1])
                if held >= BLOCK:
                    flush()
        if pending:
            flush()
        return sums / np.maximum(grams, 1)[:, None] + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of each text; ``und`` and 0 where it has no letter."""
        known = np.array([t is not None and has_letter(t) for t in texts], bool)
        if not self.languages or not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        chance = softmax(self.logits([t if k else "" for t, k in zip(texts, known, strict=True)]) / self.temperature)
        best = chance.argmax(1)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, np.where(known, chance.max(1), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8, rate: float = 2.0) -> LanguageModel:
    """Train on bucket shares.  A fifth of the rows only calibrates the probabilities.

    ``reject_below`` is the probability that all but a thousandth of the rightly predicted
    calibration rows exceed, and at most 0.5.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0, 0.0)
    target = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(7)
    order = rng.permutation(len(labels))
    held, learn = order[: len(order) // 5], order[len(order) // 5 :]
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    weights, bias = rng.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    steps, total = 0, epochs * len(learn)
    for _ in range(epochs):
        for i in rng.permutation(learn):
            index, share = features[i]
            mean = share @ embedding[index]
            slope = softmax(mean @ weights + bias)
            slope[target[i]] -= 1
            step = rate * (1 - steps / total)
            back = weights @ slope
            weights -= step * np.outer(mean, slope)
            bias -= step * 0.01 * slope
            embedding[index] -= (step * len(SIZES) * 20) * share[:, None] * back
            steps += 1
    table = (embedding @ weights).T.astype(np.float32)
    checked = held if len(held) else order
    logits = np.array([table[:, features[i][0]] @ features[i][1] for i in checked]) + bias
    truth, row = target[checked], np.arange(len(checked))
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(logits / t)[row, truth] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    chance = softmax(logits / temperature)
    right = chance.max(1)[chance.argmax(1) == truth]
    reject = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.0
    return LanguageModel(languages, np.ascontiguousarray(table), bias, temperature, reject)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, key: str = "doc_id") -> LanguageModel:
    """Fit on about ``per_language`` rows of each language, chosen by a hash of ``key``.

    Only non-null ``text`` and ``lang`` are learned from.  The driver gets the sample's bucket
    shares, whose size does not grow with the texts.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return fit([], [])
    span = 1 << 30
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(span * min(1.0, per_language / n)))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counts(t.as_py()) for t in batch.column("text")]
            shares = [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *shares], names=["lang", "bucket", "share"])

    chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(span)) < F.element_at(share, F.col("lang"))).select("text", "lang")
    sample = chosen.mapInArrow(count, "lang string, bucket binary, share binary").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.bucket), bytes(r.share)))
    features = [(np.frombuffer(r.bucket, np.uint32), np.frombuffer(r.share, np.float32)) for r in sample]
    return fit(features, [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, read from the whole ``text`` alone.

    A null text or one without a letter gives ``und``, score 0 and is rejected, as is every text
    whose calibrated probability is below the model's threshold.  Existing columns with
    these names are replaced; all rows and other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, whatever the corpus
    kept = docs.drop("lang_pred", "score", "rejected")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = shared.value.predict(batch.column("text").to_pylist())
            rejected = (np.array(names) == UNKNOWN) | (score < shared.value.reject_below)
            out = [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *out], names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    added = T.StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return kept.mapInArrow(predict, T.StructType(kept.schema.fields + added.fields))

