"""Near vectors, whitening and collocations against brute force on small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vigil.llm import collocations, jobs, near_vectors, whitening

NAN = float("nan")


def linked(ids, vectors, similarity):
    """Links per vector and the smallest id that each one reaches."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link = units @ units.T >= similarity
    np.fill_diagonal(link, False)
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(link, low, ids.max()).min(1))
        if (new == low).all():
            return link.sum(1), low
        low = new


@pytest.fixture(scope="module")
def vectors():
    """Unrelated vectors, pairs around the threshold, a chain, and a third of all rows near one another or equal."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * rng.uniform(0.1, 0.6, (60, 1))
    chain = base[60] + np.cumsum(rng.normal(size=(12, 16)) * 0.25, axis=0)
    hot = base[61] + rng.normal(size=(100, 16)) * 0.1
    return np.vstack([base, near, chain, hot, np.repeat(base[62:63], 60, 0), 3 * base[62:63]])


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 16])
def test_near_vectors_against_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    odd = [(None, [1.0] * 16), (9000, None), (9001, [0.0] * 16), (9002, [NAN] * 16), (9003, [None] * 16), (9004, []), (9005, [1.0])]
    ids = np.random.default_rng(5).permutation(len(vectors)).astype(np.int64)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)] + odd
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<double>, n_links string").repartition(5)
    found = near_vectors.near_vectors(table, 0.9).collect()
    n, low = linked(ids, vectors, 0.9)
    assert len(found) == len(rows)
    by_id = {r.id: r for r in found}
    assert [by_id[i].n_links for i in ids.tolist()] == n.tolist()
    assert [by_id[i].component_id for i in ids.tolist()] == low.tolist()
    assert all(r.kept == (r.id is None or r.id == r.component_id) for r in found)
    assert all(by_id[i].n_links == 0 and by_id[i].component_id == i for i, _ in odd)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "id long, vector array<float>")).count() == 0


def test_tables_and_projections_grow_slowly():
    small, large = near_vectors.layout(10_000, 0.9), near_vectors.layout(10_000_000, 0.9)
    assert large[0] <= small[0] + 14 and large[1] < 20 * small[1]
    near = near_vectors.same_step(np.sqrt(0.2))
    assert (1 - near ** large[0]) ** large[1] <= near_vectors.MISSED


def test_directions_equal_eigenvectors():
    rng = np.random.default_rng(6)
    square = np.vstack([np.eye(6), -np.eye(6)])
    cases = [rng.normal(size=(400, 24)), rng.normal(size=(400, 24)) * np.geomspace(1, 1e-4, 24), square, square @ np.linalg.qr(rng.normal(size=(6, 6)))[0],
             rng.normal(size=(3, 9)), rng.normal(size=(40, 2)) @ rng.normal(size=(2, 9)), rng.normal(size=(30, 1))]
    for x in cases:
        x = x - x.mean(0)
        values, directions = whitening.principal_directions(np.linalg.qr(x, mode="r"), x.shape[1])
        want = np.linalg.eigvalsh(x.T @ x)[::-1]
        assert np.allclose(values, want[: len(values)], rtol=1e-10) and (want[len(values) :] < 1e-12 * want[0]).all()
        assert np.abs(directions @ directions.T - np.eye(len(values))).max() < 1e-10
        assert np.abs(x.T @ (x @ directions.T) - directions.T * values).max() < 1e-12 * want[0]


def test_whitened_job_against_brute_force(spark, tmp_path):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 8)) @ rng.normal(size=(8, 8))
    x[50:120] = x[3]  # a third of the rows are copies
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)] + [(900, None, 1), (901, [NAN] * 8, 1), (902, [None] * 8, 1), (903, [], 1), (None, x[0].tolist(), 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(20).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_vectors(spark, str(tmp_path)).toPandas()
    whole = np.floor(256 * x).astype(int)
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * 201 and (found.n == n).all() and (found.identity_error < 1e-9).all()
    for k in range(1, 5):
        own = found[(found.component == k) & found.vec_id.notna()].sort_values("vec_id")
        want = (whole - total / n) @ vector[:, -k] / np.sqrt(value[-k])
        assert np.allclose(own.whitened, want * np.sign(want @ own.whitened.to_numpy()))
        assert np.allclose(own.explained, value[-k] / value.sum())
        assert own.deviation.tolist() == ((n * whole - total) ** 2).sum(1).tolist()


def test_whitening_without_directions(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    assert [r.whitened for r in whitening.whiten(table, "v", 4).collect()] == [[], []]
    assert whitening.whiten(table.limit(0), "v", 4).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(table.union(spark.createDataFrame([(3, [1.0])], table.schema)), "v", 4)


def phrases_by_hand(rows, most, least, best):
    lower = {65 + i: chr(97 + i) for i in range(26)}
    f, n, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for m in range(1, most + 1):
                f[lang or "und"].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    for lang, count in f.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for part in {p[i : i + m] for m in range(2, len(p)) for i in range(len(p) - m + 1)}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in often.items():
            if 2 * longer[p] < a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("most,block", [(3, collocations.BLOCK), (2, 50), (4, 2000)])
def test_collocations_against_brute_force(spark, monkeypatch, most, block):
    monkeypatch.setattr(collocations, "BLOCK", block)
    rng = np.random.default_rng(8)
    known = ["New", "york", "city", "été", "a", "the", "of", "日本", "x=1", "\x00", "hall"]
    texts = [(" ".join(rng.choice(known, 60, p=np.array([5, 5, 4, 1, 8, 9, 7, 1, 1, 1, 2]) / 44)), lang) for lang in ("aa", "bb", None, "und") for _ in range(12)]
    texts += [(None, "aa"), ("", "aa"), (" \t ", None), ("new york, city\nnew\tYORK  city. ", "aa"), ("new york city " * 300, "cc"), ("word " * 20, "dd"), ("?", "ee")]
    table = spark.createDataFrame([(t, lang, 1) for t, lang in texts], "text string, lang string, phrase int").repartition(3)
    found = sorted(tuple(r) for r in collocations.collocations(table, most, least=5, best=40).collect())
    assert found == phrases_by_hand(texts, most, 5, 40)
    assert collocations.collocations(table.limit(0)).count() == 0
