"""Vector codes, whitening and repeated passages against brute force in plain
Python, on small invented rows with NULLs, ties, repeats and odd lengths."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import vector_codes, whitening, word_windows
from tests.llm.test_text_operators import DOCS, ODD, prose, words

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def vectors(spark, rows, size=32):
    odd = [(9001, None, 1, ""), (9002, [None] * size, 1, ""), (9003, [float("inf")] * size, 2, ""),
           (9004, [float("nan")] * size, 2, ""), (9005, [], 2, ""), (9006, [1.0], 2, "")]
    return spark.createDataFrame([(k, [float(c) for c in v], None if k % 5 == 0 else k % 3, "x") for k, v in rows] + odd, VECTORS)


def brute_codes(rows):
    """rows: (vec_id, label, vector); the codes, errors and codebooks by the plain definition."""
    x = np.floor(256 * np.array([v for _, _, v in rows], "f4").astype(float)).astype(int)
    parts = x.reshape(len(x), 16, -1).swapaxes(0, 1)
    seed = np.argsort([k for k, *_ in rows], kind="stable")[:64]
    books = [p[seed] for p in parts]
    for turn in range(3):
        far = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(parts, books)]
        codes = [f.argmin(1) for f in far]
        if turn < 2:
            books = [np.array([p[c == k].sum(0) // max(1, (c == k).sum()) if (c == k).any() else b[k] for k in range(len(b))])
                     for p, b, c in zip(parts, books, codes)]
    errors = sum(f.min(1) for f in far)
    by_label = Counter()
    for (_, label, _), e in zip(rows, errors):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(c) for b in books for entry in b for c in entry).encode()).hexdigest()
    return {(k, "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), by_label[label], digest) for i, (k, label, _) in enumerate(rows)}


@pytest.mark.parametrize("n, spread", [(700, 1.0), (300, 0.004), (20, 1.0)])
def test_codes_equal_brute_force(spark, n, spread):
    rng = np.random.default_rng(n)
    x = (spread * rng.standard_normal((n, 32))).astype("f4")
    x[n // 2:n // 2 + 5] = x[0]  # equal vectors, so ties and unused entries
    df = vectors(spark, list(enumerate(x)))
    got = {tuple(r) for r in vector_codes.encode(df).collect()}
    assert got == brute_codes([(k, None if k % 5 == 0 else k % 3, v) for k, v in enumerate(x)])


def test_remembered_cells_are_bounded(monkeypatch):
    monkeypatch.setattr(vector_codes, "REMEMBERED", 40)
    rng = np.random.default_rng(2)
    book = vector_codes.Codebook(rng.integers(-300, 300, (64, 3)))
    for _ in range(20):
        points = rng.integers(-900, 900, (30, 3))
        codes, far = book.nearest(points)
        every = ((points[:, None] - book.entries) ** 2).sum(axis=2)
        assert (codes == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()
        assert len(book.cells) <= 40


def test_no_vectors_no_codes(spark):
    assert vector_codes.encode(vectors(spark, []).where("vec_id < 9006")).count() == 0
    assert vector_codes.encode(vectors(spark, []).limit(0)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode(vectors(spark, [(1, [0.5] * 15)]))


def test_whitening_equals_exact_sums(spark):
    rng = np.random.default_rng(4)
    v = (rng.standard_normal((500, 40)) @ rng.standard_normal((40, 40))).astype("f4")
    v[7] = v[8]
    out = whitening.whiten(vectors(spark, list(enumerate(v)), 40)).toPandas()
    x = np.floor(64 * v.astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert len(out) == n * 32 and (out.n == n).all() and out.identity_error.max() < 1e-9
    deviation = {k: sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, total)) for k, row in enumerate(x)}
    assert {(r.vec_id, int(r.deviation)) for r in out.itertuples()} == set(deviation.items())
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    got = out.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(n, 32)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(out[out.vec_id == 0].sort_values("component").explained, values[::-1][:32] / values.sum(), rtol=1e-9)


def test_deviation_beyond_64_bits_and_flat_components(spark):
    far = [(k, [1e9 * k, 3.0]) for k in range(4)]
    out = whitening.whiten(vectors(spark, far, 2)).collect()
    x = [[64 * int(np.float32(1e9 * k)) + 10 ** 6, 192 + 10 ** 6] for k in range(4)]
    total = [sum(c) for c in zip(*x)]
    assert {(r.vec_id, int(r.deviation)) for r in out} == {(k, sum((4 * c - s) ** 2 for c, s in zip(row, total))) for k, row in enumerate(x)}
    assert all((r.whitened is None) == (r.component == 2) for r in out)
    assert whitening.whiten(vectors(spark, []).limit(0)).count() == 0
    alone = whitening.whiten(vectors(spark, [(1, [0.5, 2.0])], 2)).collect()
    assert [(r.whitened, r.identity_error, int(r.deviation)) for r in alone] == [(None, None, 0)] * 2


@pytest.mark.parametrize("gap", [0, 1e-12, 1e-7, 1e-3])
def test_eigenvectors_of_clustered_eigenvalues(gap):
    rng = np.random.default_rng(5)
    q = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    values = np.sort(np.concatenate([[5.0, 5 + gap, 5 + 2 * gap, 2.0, 2 + gap], rng.random(25)]))[::-1]
    a = (q.astype(np.longdouble) * values) @ q.T
    a = (a + a.T) / 2
    found, axes = whitening.eigenvectors(a)
    assert np.allclose(found, np.linalg.eigvalsh(a.astype(float))[::-1], atol=1e-13)
    assert abs(axes.T @ axes - np.eye(30)).max() < 1e-14
    assert abs(a @ axes - axes * found).max() < 1e-14


def brute_removed(rows, length):
    first = {}
    order = [(float("inf") if i is None else i, words(t)) for i, t, *_ in rows]
    for i, w in order:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(i, first.get(key, i))
    out = Counter()
    for (i, w), (doc_id, text, *_) in zip(order, rows):
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        out[doc_id, None if text is None else " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)] += 1
    return out


@pytest.mark.parametrize("settled", [word_windows.SETTLED, 300])
def test_repeated_windows_equal_brute_force(spark, monkeypatch, settled):
    monkeypatch.setattr(word_windows, "SETTLED", settled)
    shared = words(prose(999, 60))
    rows = [(100 - k, prose(k, 40 + 9 * k), "en", "s") for k in range(30)]
    rows += [(200 + k, " ".join([*words(prose(50 + k, 30)), *shared[k % 12:], *words(prose(80 + k, 20))]), "en", "s") for k in range(40)]
    rows += [(300, prose(9, 121).upper(), "en", "s"), (301, prose(9, 121), "en", "s"), (301, prose(9, 121) + " more", "en", "s"),
             (None, prose(9, 121), None, None), (None, prose(9, 121), None, None), (302, " ".join(["again"] * 300), "en", "s"),
             (303, " ".join(shared) + " " + " ".join(["again"] * 70), "en", "s"), *ODD]
    df = spark.createDataFrame([(*r, "x", 5) for r in rows], DOCS + ", _id string, n_words int").repartition(3)
    out = word_windows.drop_repeated_windows(df)
    assert out.columns == ["doc_id", "text", "lang", "source", "_id", "n_words", "n_removed"]
    got = Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in out.collect())
    assert got == brute_removed(rows, 50)
    assert word_windows.drop_repeated_windows(df.limit(0)).count() == 0


def test_long_words_differ_by_the_place_of_their_letters(spark):
    from marquee.llm import jaccard
    rows = [(1, "A" * 256 + "B" * 256), (2, "B" * 256 + "A" * 256), (3, "a" * 256 + "b" * 256)]
    out = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in out} == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("step", [3, 256])
def test_verified_links_connect_what_all_pairs_connect(step):
    from marquee.llm import jaccard
    rng = np.random.default_rng(8)
    members = []
    for k in range(6):
        w = words(prose(k, 60))
        for n in range(25):
            changed = [f"w{n}" if rng.random() < 0.02 else x for x in w]
            members.append((len(members), n % 2, jaccard.shingles(" ".join(changed), 4)))
    members = [members[k] for k in rng.permutation(len(members))]
    for block in (False, True):
        some = [(i, b if block else 0, s) for i, b, s in members]
        group = {i: i for i, *_ in some}
        found = {i: i for i, *_ in some}

        def join(label, a, b):
            old, new = label[a], label[b]
            for k, v in label.items():
                label[k] = new if v == old else v

        for i, b, s in some:
            for j, c, t in some:
                common = len(np.intersect1d(s, t))
                if i < j and (b != c or not block) and 100 * common >= 85 * (len(s) + len(t) - common):
                    join(group, i, j)
        links = jaccard.linked(some, 85, step)
        for a, b in links:
            assert group[a] == group[b]
            join(found, a, b)
        assert len(links) < len(some) and len(set(found.values())) == len(set(group.values())) < len(some)
