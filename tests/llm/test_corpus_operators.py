"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows."""

import base64
import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vigil.llm import jobs, near_duplicates, packing, repeats
from vigil.llm.exact_search import top_k
from vigil.llm.graph_search import build_index, search
from vigil.llm.language import identify, train
from vigil.llm.packing import Mixture, pack
from vigil.llm.perspectives import rotate_perspectives
from vigil.llm.pieces import PieceModel
from vigil.llm.url_rules import judge_urls
from vigil.llm.web_archive import read_archives, write_archives

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string"


def words(seed, n):
    """Made-up words for the tests."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeioutnsrlé") for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200).split()
    near = [" ".join(w if i != 20 * k else "changed" for i, w in enumerate(base)) for k in range(1, 6)]
    texts = [None, "", "x", " ", " ".join(base), " ".join(base), *near, words(2, 3000), words(3, 60), "  a   b \n\n c  ", "aaaa" * 300]
    return spark.createDataFrame([(i, t, "aa" if i % 2 else None, None if i == 3 else f"s{i % 3}") for i, t in enumerate(texts)], DOCS)


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://A.NET/en/x?y": ("a.net/en/", "allow"), "https://b.a.net/enx": ("net/", "block"), "http://anet/": (None, "allow"),
        "http://x.net": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    urls = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    found = judge_urls(urls, rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == cases
    assert {r.verdict for r in judge_urls(urls, rules.limit(0)).collect()} == {"allow"}


def test_perspectives_mask_only_the_own_speaker(spark):
    # Made-up turns; the last one is delivered twice.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, "ann", "bye"), (1, 3, "ann", "bye"), (2, 0, None, "lost")]
    found = {r.perspective: r for r in rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {"ann", "bob"}
    cut = [found["ann"].text[m.start : m.start + m.length] for m in found["ann"]["mask"]]
    assert cut == ["hi<|im_end|>", "bye<|im_end|>"]
    assert [m.role for m in found["bob"].messages] == ["system", "user", "assistant", "user"]


def test_perspectives_keep_repeated_remarks_without_a_number(spark):
    # Made-up turns.
    rows = [(1, None, "ann", "ok"), (1, None, "bob", "sure?"), (1, None, "ann", "ok")]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [sorted(m.content for m in r.messages) for r in found] == [["ok", "ok", "sure?"]] * 2


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(BYTES)
    # Made-up texts that quote the end marker.
    quoted = ["a \n <|endoftext|>  b <|endoftext|><|endoftext|>c", "<|endoftext|>", "x  <|endoftext|> <|endoftext"]
    docs = docs.union(docs.sparkSession.createDataFrame([(100 + i, t, None, "s1") for i, t in enumerate(quoted)], DOCS))
    for targets in (None, {"s0": 3.0, "s1": 1.0}):
        pieces = pack(docs, BYTES, targets, sequence=64, window=256).toPandas()
        for row in docs.collect():
            ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
            own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
            assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
            assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(own.start, own.length, own.ids_crc32, strict=True))
        pieces = pieces.sort_values(["sequence_id", "offset"])
        filled = pieces.groupby("sequence_id").length
        assert all(n & (n - 1) == 0 and n <= 64 for n in filled.sum())
        assert (pieces.offset == filled.cumsum() - pieces.length).all()


def test_many_sources_keep_their_names_and_targets(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 4)
    docs = spark.createDataFrame([(i, words(i, 40), None, f"s{i % 8}") for i in range(80)], DOCS)
    pieces = pack(docs, BYTES, {"s0": 3.0, "s1": 1.0, "s2": 1.0}, sequence=64, window=64).toPandas()
    assert (pieces.source == "s" + (pieces.doc_id % 8).astype(str)).all()
    served = pieces[pieces.sequence_id < 20].groupby("source").length.sum()
    assert set(served.index) <= {"s0", "s1", "s2"} and abs(served["s0"] / served.sum() - 0.6) < 0.03


def test_jobs_mix_sources_evenly_whatever_their_sizes(spark, tmp_path):
    text = words(4, 1000)
    docs = spark.createDataFrame([(i, text, None, "small" if i % 4 == 0 else "large") for i in range(160)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for pieces in (jobs.packed_sequences(spark, str(tmp_path)), corpus_pipeline.training_sequences(spark, docs, str(tmp_path))):
        served = {r.source: r.n for r in pieces.where("sequence_id < 64").groupBy("source").agg(F.sum("length").alias("n")).collect()}
        assert abs(served["small"] / (64 * packing.SEQUENCE) - 0.5) < 0.1


def test_windows_hold_the_target_shares():
    mixture = Mixture(np.array([60_000, 30_000, 10_000]), np.array([6.0, 3.0, 1.0]), 1000, 100)
    for i in range(100):
        before, after = (mixture.window_at(0, j)[0] for j in (i, i + 1))
        assert np.abs(after - before - [600, 300, 100]).max() <= 1


def test_pieces_equal_the_library():
    library, model = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceModel(PIECES)
    rnd = random.Random(5)
    texts = ["", " ", "  a  b ", "▁x ▁▁y", "a" * 500, "\x00\n\t é", "日本語 𝔘", "<s> <0x0A>"]
    texts += ["".join(rnd.choice("abcdei tnsrh\n") for _ in range(200)) for _ in range(200)]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        ids = np.frombuffer(ids, "<i4")
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == library.decode(ids.tolist())


def test_pieces_of_long_texts_without_spaces():
    # Made-up texts of one word each: random letters and base64, Chinese characters, and repeated syllables.
    library, model = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceModel(PIECES)
    rnd = random.Random(6)
    texts = ["".join(rnd.choices("etaoinshr", k=300_000)), base64.b64encode(rnd.randbytes(200_000)).decode(),
             "".join(chr(rnd.randrange(0x4E00, 0x5800)) for _ in range(50_000)), "he" * 100_000, "xthe" * 50_000, "=" * 100_001]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert np.array_equal(np.frombuffer(ids, "<i4"), library.encode(text))


def test_searches_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = search(build_index(table, shard_rows=250), table.where("id % 20 = 0"), 10).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(own.vec_id))
        assert np.allclose(own.score, score[own.vec_id])
    assert hits >= 0.9 * 10 * 30

    whole = np.floor(vectors * 2).astype(int)
    sparse = spark.createDataFrame([(i, np.flatnonzero(v).tolist(), v[v != 0].tolist()) for i, v in enumerate(whole)], "id long, terms array<int>, weights array<long>")
    for q, own in top_k(sparse, sparse.where("id % 50 = 0"), 5).toPandas().groupby("query_id"):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        assert own.sort_values("rank").vec_id.tolist() == best and own.sort_values("rank").score.tolist() == score[best].tolist()


def test_search_with_a_third_of_the_rows_equal(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[rng.permutation(1500)[:500]] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>").repartition(4)
    found = search(build_index(table, shard_rows=600), table.where("id % 10 = 7"), 10).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        score = np.einsum("nd,d->n", vectors, vectors[q])
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score.round(9)))[:10]
        assert len(own) == 10
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.95 * 10 * 150


@pytest.mark.parametrize("small", [near_duplicates.SMALL_BUCKET, 1])
def test_near_duplicates_group_by_whole_sets(docs, monkeypatch, small):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size=2).collect()}
    assert {i for i, r in found.items() if r.component_id == 4} == set(range(4, 11))
    assert [i for i, r in found.items() if not r.kept] and all(r.kept == (i == r.component_id) for i, r in found.items())
    assert [found[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 1, 0]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_at_half_similarity(spark):
    # Each pair shares 40 of 60 words, so 40 of 80 distinct ones, half; the third text of each group links to the second only.
    rows = []
    for g in range(100):
        w = [f"w{g}x{i}" for i in range(100)]
        rows += [(3 * g, " ".join(w[:60])), (3 * g + 1, " ".join(w[20:80])), (3 * g + 2, " ".join(w[40:100]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1, percent=50).collect()
    assert all(r.component_id == r.doc_id // 3 * 3 for r in found)
    assert near_duplicates.banding(80) == (30, 5) and near_duplicates.most_unlike(80, 150) == 37


@pytest.mark.parametrize("most", [repeats.SHARD_PASSAGES, 1])
def test_repeats_against_brute_force(docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", most)
    rows = repeats.remove_repeats(docs).collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row, text in zip(rows, data, strict=True):
        gone = {j for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_languages_of_held_out_rows(spark):
    # Two made-up languages that differ in their letters.
    rnd = random.Random(2)
    rows = [(i, " ".join("".join(rnd.choice("aeklm" if i % 2 else "ourst") for _ in range(5)) for _ in range(30)), f"l{i % 2}", "s") for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, "l1", "s"), (901, "12 34", "l1", "s")], DOCS)
    found = identify(table, train(table.where("doc_id < 150"))).where("doc_id >= 150").toPandas().set_index("doc_id")
    assert found.lang_pred[[900, 901]].tolist() == ["und", "und"]
    assert (found.lang_pred == found.lang)[:50].mean() > 0.95
    assert identify(table, train(table.limit(0))).select(F.countDistinct("lang_pred")).first()[0] == 1


def test_archives_round_trip(spark):
    same = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/", same), (2, None, same), (3, "u", None), (4, "u", "short"), (5, "u", "short")], "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages, most=100)).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 1200)
    assert bytes(found[2].payload).decode() == same and found[1].payload_digest == found[2].payload_digest
    assert {found[i].record_type for i in (2, 3, 4, 5)} == {"response"} and found[3].payload_bytes == 0


def test_repeated_passages_job_with_a_line_in_a_third_of_the_documents(spark, tmp_path, monkeypatch):
    """One made-up line of 150 bytes and one of 400 stand in a third of the documents each, between different words."""
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", 8)
    line, passage = words(20, 40)[:140], words(21, 100)[:400]
    texts = [words(i, 60) + (line if i % 3 == 0 else passage if i % 3 == 1 else "") + words(1000 + i, 60) for i in range(90)]
    texts += [texts[0], texts[4][30:], None, "", "ab" * 300]
    spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = {r.doc_id: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, d in enumerate(data):
        gone = sorted({k for j in range(len(d) - 199) if seen[d[j : j + 200]] > 1 for k in range(j, j + 200)})
        spans = sum(a + 1 != b for a, b in zip(gone, gone[1:], strict=False)) + bool(gone)
        kept = bytes(b for k, b in enumerate(d) if k not in set(gone))
        assert tuple(found[i])[1:] == (len(d), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_short_common_lines_alone_bring_no_passages_together():
    # Made-up texts; the first ones have a line in common that is shorter than half a passage, the last two a long one.
    line, long = "a line of some sixty bytes that stands in many texts of a site", words(70, 60)
    texts = [words(i, 60) + line + words(100 + i, 60) for i in range(50)] + [words(60, 60) + long, long + words(61, 60)]
    codes = [set(found[2].tolist()) for found in repeats.text_anchors([t.encode() for t in texts], 200)]
    assert sum(map(len, codes[:50])) == len(set().union(*codes[:50]))
    assert codes[50] & codes[51]


def test_index_of_a_shard_takes_little_memory():
    # Made-up passages, each followed by one that shares most of its bytes.
    whole = [words(i, 60).encode()[:280] for i in range(2000)]
    passages = [p for w in whole for p in (w[:260], w[20:])]
    tracemalloc.start()
    found = repeats.repeated_starts(passages, [1] * len(passages), 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(len(f) == 41 for f in found)
    assert peak < 75 * sum(map(len, passages))
