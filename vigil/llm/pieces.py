"""SentencePiece BPE in vectorised merge rounds.

All distinct new words of a batch lie in one flat array of symbols.  Each round finds the
best-ranked pair of every word, merges its occurrences at once from the left and closes the
gaps, until no word has a pair left.  Ids and decoded texts equal those of the library.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED_WORDS = 200_000
CACHED_LENGTH = 64  # longer words hardly come back
ROWS_AT_ONCE = 512
NO_PAIR = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a BPE model file and the merges they allow."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        texts = [model.id_to_piece(i) for i in range(size)]
        normal = {t: i for i, t in enumerate(texts) if i not in special}
        if any(SPACE in t.lstrip(SPACE) for t in normal) or any(map(model.is_unused, range(size))):
            raise ValueError("the model has pieces across words or unused ones, which are not supported")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.control = np.array([model.is_control(i) for i in range(size)])
        self.bytes_of = [
            b"" if model.is_control(i) else bytes([int(t[3:5], 16)]) if model.is_byte(i) else " ⁇ ".encode() if model.is_unknown(i) else t.encode()
            for i, t in enumerate(texts)
        ]
        # Characters inside pieces that are no pieces themselves can still take part in merges.
        symbols = dict(normal)
        for c in sorted(set(chain.from_iterable(normal))):
            symbols.setdefault(c, len(symbols) + size)
        self.size, self.span = size, max(symbols.values()) + 1
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = i
        order = {i: n for n, i in enumerate(sorted(normal.values(), key=lambda i: (-model.get_score(i), i)))}
        # Neighbours that occur in some piece: they may merge at once, or later as parts of larger symbols.
        pairs, self.one_by_one = {}, np.zeros(size, bool)
        for text in {t[a:b] for t in normal for a in range(len(t)) for b in range(a + 2, len(t) + 1)}:
            i = normal.get(text)
            for cut in range(1, len(text)):
                left, right = symbols.get(text[:cut]), symbols.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * self.span + right] = (NO_PAIR, 0) if i is None else (order[i], i)
                    for part in (left, right) if i is not None else ():  # merging ``part`` can open a pair that ranks before its own
                        if part < size and order[part] > order[i]:
                            self.one_by_one[part] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.products = (np.array([pairs[k][j] for k in self.keys.tolist()], np.int64) for j in (0, 1))
        self.words: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Words with the space marks before them; no piece crosses from one to the next."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        return WORD.findall(text) if SPACE * 2 in text else [SPACE + w for w in text[1:].split(SPACE)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set(chain.from_iterable(split)) - self.words.keys())
        self.words.update(zip(new, self.merge(new), strict=True))
        found = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.words[word]
        return found

    def merge(self, words: list[str]) -> list[bytes]:
        """Merge every word to its pieces.

        Where no piece holds two neighbours side by side, no later merge can join them, so the
        word falls into stretches that merge on their own.  That keeps the number of rounds
        small for words of any length.
        """
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(w) for w in words])
        merged, left = self.symbol_of[code].astype(np.int64), np.ones(len(code), bool)
        symbol, place, opens = merged, np.arange(len(code)), np.zeros(len(code) + 1, bool)
        opens[0] = opens[ends] = True
        rank, product = self._pairs(symbol, opens, place)
        while len(symbol):
            first = np.flatnonzero(opens[:-1])
            lengths = np.diff(np.append(first, len(symbol)))
            best = np.minimum.reduceat(rank, first)
            going = np.repeat(best < NO_PAIR, lengths)
            if not going.all():
                merged[place[~going]] = symbol[~going]
                symbol, place, rank, product = (x[going] for x in (symbol, place, rank, product))
                opens = np.append(opens[:-1][going], True)
                best, lengths = best[best < NO_PAIR], lengths[best < NO_PAIR]
                if not len(symbol):
                    break
            chosen = np.flatnonzero(rank == np.repeat(best, lengths))
            # Overlapping occurrences: every second one of a run, from the left.
            start = np.append(True, (np.diff(chosen) > 1) | opens[chosen[1:]])
            turn = np.arange(len(chosen))
            chosen = chosen[(turn - np.maximum.accumulate(np.where(start, turn, 0))) % 2 == 0]
            chosen = self._until_better(chosen, symbol, product, opens, best)
            symbol[chosen] = product[chosen]
            kept = np.ones(len(symbol), bool)
            kept[chosen + 1] = False
            left[place[chosen + 1]] = False
            symbol, place, rank, product, opens = symbol[kept], place[kept], rank[kept], product[kept], opens[np.append(kept, True)]
            # Only pairs beside a merge have changed.
            chosen = chosen - np.arange(len(chosen))
            changed = np.zeros(len(symbol) + 1, bool)
            changed[chosen] = changed[chosen - 1] = True
            beside = np.flatnonzero(changed[:-1])
            rank[beside], product[beside] = self._pairs(symbol, opens, beside)
        return self._ids(merged[left], code[left], np.append(0, np.cumsum(left))[ends])

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pairs of symbols stand in the table, and whether they do."""
        key = left * self.span + right
        near = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return near, (self.keys[near] == key) & (left >= 0) & (right >= 0)

    def _pairs(self, symbol: np.ndarray, opens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of the pairs that begin ``at``; a stretch ends where no piece can hold the pair."""
        rank, product = np.full(len(at), NO_PAIR), np.zeros(len(at), np.int64)
        inside = np.flatnonzero(~opens[at + 1])
        begin = at[inside]
        near, known = self._look_up(symbol[begin], symbol[begin + 1])
        opens[begin[~known] + 1] = True
        rank[inside[known]], product[inside[known]] = self.ranks[near[known]], self.products[near[known]]
        return rank, product

    def _until_better(self, chosen: np.ndarray, symbol: np.ndarray, product: np.ndarray, opens: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The merges of each stretch up to the first that opens a better pair, which has to come before the rest."""
        risky = np.flatnonzero(self.one_by_one[product[chosen]])
        if not len(risky):
            return chosen
        stretch = np.cumsum(opens[:-1])[chosen] - 1
        at, made, limit = chosen[risky], product[chosen[risky]], best[stretch[risky]]
        after_merge = np.append(False, np.diff(chosen) == 2)[risky]
        before = np.where(after_merge, made, symbol[at - 1])
        better = np.zeros(len(chosen), bool)
        for inside, a, b in ((~opens[at], before, made), (~opens[at + 2], made, symbol[np.minimum(at + 2, len(symbol) - 1)])):
            near, known = self._look_up(a, b)
            better[risky] |= inside & known & (self.ranks[near] < limit)
        earlier = np.cumsum(better) - better
        first = np.append(True, stretch[1:] != stretch[:-1])
        return chosen[earlier == np.maximum.accumulate(np.where(first, earlier, 0))]

    def _ids(self, symbol: np.ndarray, code: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of each word, which stop at ``ends``; characters without a piece become their UTF-8 bytes."""
        unknown = np.flatnonzero((symbol < 0) | (symbol >= self.size))
        if len(unknown):
            spelled = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in code[unknown].tolist()]
            repeat = np.ones(len(symbol), np.int64)
            repeat[unknown] = [len(s) for s in spelled]
            spells = np.zeros(len(symbol), bool)
            spells[unknown] = True
            symbol, spells = np.repeat(symbol, repeat), np.repeat(spells, repeat)
            symbol[spells] = np.concatenate(spelled)
            ends = np.append(0, np.cumsum(repeat))[ends]
        data, ends = symbol.astype("<i4").tobytes(), (ends * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character each give U+FFFD."""
        ids = ids[~self.control[ids]]
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "each_byte")
        return text.removeprefix(SPACE).replace(SPACE, " ")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small parts of the batches, so that a worker holds the symbols of few texts at a time."""
    return (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of this Python worker, kept between tasks."""
    return PieceModel(path)


def encode(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text as an ``array<int>``.

    No begin or end ids are added.  Null and empty texts give an empty array.  An existing
    column named ``ids`` is replaced; all rows and other columns are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = piece_model(model).encode([t or "" for t in batch.column(text).to_pylist()])
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)])
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    kept = docs.drop(ids)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that each array of piece ids stands for; null arrays give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in slices(batches):
            column = batch.column(ids)
            values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            found = [pieces.decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, text])

    kept = rows.drop(text).withColumn(ids, F.coalesce(ids, F.array().cast("array<int>")))
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))
