"""Whitening, periodic runs and shingle sets against plain versions, on rows made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import minhash, periodic_runs, whitening


# ---------------------------------------------------------------- whitening

def test_whitened_vectors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 60)) * np.linspace(3, 1, 60) + 50
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(-1, None), (-2, []), (-3, [1.0, None]), (-4, [float("nan")] * 60)]
    df = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("whitened", F.lit("clash"))
    model = whitening.fit(df, components=4)
    found = {r.id: r.whitened for r in whitening.whiten(df, model).collect()}
    assert model.n == 400 and model.identity_error < 1e-9 and len(found) == 404
    assert all(found[i] is None for i in (-1, -2, -3, -4))
    variances, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ turn[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    got = np.array([found[i] for i in range(400)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(model.explained, variances[:-5:-1] / variances.sum())


@pytest.mark.parametrize("rows, n, components", [([], 0, 0), ([[1.0, 2.0]], 1, 0), ([[1.0, 2.0], [3.0, 4.0]] * 3, 6, 1)])
def test_directions_without_variance_are_no_components(spark, rows, n, components):
    df = spark.createDataFrame([(r,) for r in rows], "vector array<double>")
    model = whitening.fit(df)
    assert (model.n, len(model.variances)) == (n, components)
    assert [len(r.whitened) for r in whitening.whiten(df, model).collect()] == [components] * n


# ---------------------------------------------------------------- periodic runs

def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_texts():
    rng = np.random.default_rng(4)
    texts = [None, "", " \t", "one", "a " * 23, "a " * 24, "a b " * 500, "x" * 100_000]
    for _ in range(60):
        words = []
        while len(words) < rng.integers(1, 900):
            part = [f"w{k}" for k in rng.integers(0, rng.integers(1, 9), rng.integers(1, 70))]
            words += part * int(rng.integers(1, 7)) + part[:int(rng.integers(0, len(part)))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile", [64, 1 << 16])
def test_fragments_of_all_tiles_make_up_the_runs(tile, monkeypatch, spark):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    rows = []
    for i, text in enumerate(periodic_texts()):
        words = (text or "").split()
        ids = np.unique(words, return_inverse=True)[1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(5)
        rows += [(i, 7, *map(int, f[1:])) for f in periodic_runs.fragments(ids, np.array([0, len(words)]), 24, 3)]
    found = spark.createDataFrame(rows, "doc_id long, digest long, period long, start long, end long")
    got = sorted((r.doc_id, r.start, r.length, r.period) for r in periodic_runs._stitched(found, 24, 3).collect())
    assert got == [(i, *r) for i, text in enumerate(periodic_texts()) for r in plain_runs((text or "").split())]


def test_runs_of_repeated_ids_and_collapsed_texts(spark):
    texts = periodic_texts()
    rows = [(i // 2 if i < 20 else None, t) for i, t in enumerate([*texts, texts[9]])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("period", F.lit(1))
    found = periodic_runs.find_runs(df).withColumn("kept", periodic_runs.collapse(F.col("text"), F.col("runs"))).collect()
    assert len(found) == len(rows) and not periodic_runs.find_runs(df.limit(0)).take(1)
    for r in found:
        words = (r.text or "").split()
        assert [tuple(x) for x in r.runs] == plain_runs(words)
        dropped = {k for s, n, q in plain_runs(words) for k in range(s + q, s + n)}
        assert r.kept == " ".join(w for k, w in enumerate(words) if k not in dropped)


# ---------------------------------------------------------------- shingle sets

def plain_components(rows, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"\S+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    members = {r: [rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None] for r in root}
    return sorted((rows[i][0] or -1, len(sets[i]), min(members[root[i]], default=-1)) for i in range(len(rows)))


def near_copies():
    rng = np.random.default_rng(5)
    rows = [(900, None), (901, ""), (902, "Two words"), (903, "two WORDS"), (904, "two"), (905, "two"), (None, "two"), (905, "x" * 50_000)]
    for group in range(6):
        base = [f"g{group}w{k}" for k in range(int(rng.integers(5, 200)))]
        for copy in range(40):
            words = list(base)
            for at in rng.integers(0, len(words), int(rng.integers(0, 1 + len(words) // 25))):
                words[at] = f"new{rng.integers(1000)}"
            rows.append((group * 100 + copy, " ".join(words)))
    return rows


@pytest.mark.parametrize("block", [1000, 7])
def test_components_of_similar_sets_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    df = spark.createDataFrame(near_copies(), "doc_id long, text string").withColumn("node", F.lit("clash"))
    found = minhash.near_duplicates(df).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found) == plain_components(near_copies(), 85)
    assert not minhash.near_duplicates(df.limit(0)).take(1)


def test_signatures_estimate_the_common_share_better_than_independent_hashes():
    rng = np.random.default_rng(6)
    errors = []
    for _ in range(100):
        values = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
        a, b = minhash.signatures(np.concatenate([values[:120], values[30:]]), np.array([0, 120, 240]))
        errors.append((a == b).mean() - 0.6)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < np.sqrt(0.6 * 0.4 / minhash.SIZE)
    places = [minhash._place(r, np.array([[7], [900], [54321], [3]], dtype=np.uint16))[0] for r in range(minhash.SIZE)]
    assert sorted(places) == list(range(minhash.SIZE))
