"""Text operators against brute force, round trips and planted cases, on small
invented rows: NULLs, empty and long texts, repeats, and clashing column names."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (jaccard, language, licenses, line_runs, mixing, neighbours, quality, quotes, tokens,
                         url_filter)

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "ba de fi go hu".split()]


def prose(seed: int, n: int) -> str:
    """Invented words in lines of ten."""
    w = np.random.default_rng(seed).choice(WORDS, n)
    return "\n".join(" ".join(w[i:i + 10]) for i in range(0, n, 10))


ODD = [(None, None, None, None), (1, "", "en", None), (2, " \n\t", None, "s"), (2, " \n\t", None, "s")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 + k, prose(k, 80 + 7 * k), "en", f"s{k % 3}") for k in range(12)] + ODD
    rows += [(40, prose(3, 101) + " extra", "en", "s1"), (41, prose(3, 101), "en", None), (None, prose(3, 101), "en", "s1")]
    rows += [(50, " ".join(["again"] * 200), "en", "s1"), (51, prose(77, 30_000), "en", "s0")]
    return spark.createDataFrame(rows, DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_and_rules(spark, docs):
    def counts(text):
        w = words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        twice = {k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)

    found = quality.quality_report(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((r.doc_id, *counts(r.text)) for r in docs.collect())
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)


def test_repeats_count_whatever_stands_between(spark):
    # the hashes of the two different windows agree in their low 36 bits
    text = "one two w214944 x one two w1257171 y one two w214944"
    (row,) = quality.with_counts(spark.createDataFrame([(text,)], "text string")).collect()
    assert row.n_repeat_words == 6


def test_quality_rejects_what_is_unusual_for_its_source(spark):
    rows = [(k, prose(k, 100), "en", "plain", 1) for k in range(150)]
    rows += [(200 + k, prose(k, 100).replace(" ", "# "), "en", "marked", 1) for k in range(150)]
    rows += [(900, prose(5, 100).replace(" ", "# "), "en", "plain", 1)]
    kept = quality.keep_good(spark.createDataFrame(rows, DOCS + ", n_words int"))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_words"]
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {900}


def test_mixture_meets_its_targets(spark):
    rows = [(k, prose(k, 40 + k % 50), "en", "abcd"[min(3, k % 7)]) for k in range(400)] + ODD
    out = mixing.mix(spark.createDataFrame(rows, DOCS), shard_words=3000, block_words=500).collect()
    assert len(out) == len(rows)
    total = sum(r["size"] for r in out)
    targets = {(r.source_size, r.target) for r in out}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    for size, target in targets:
        taken = sum(r.taken for r in out if r.source_size == size)
        assert abs(taken - target) <= 90 and target <= 2 * size
    assert all(r.taken == r["size"] * len(r.shards) <= 2 * r["size"] for r in out)
    shards = Counter(s for r in out for s in r.shards)
    assert len(shards) == -(-int(1.5 * total) // 3000)


def test_mixed_documents_repeat_rows_whole(spark, docs):
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} <= {tuple(r) for r in docs.collect()}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    urls = ["https://A.Example.org/es/1", "http://example.org/en/12?x", "http://x.org", None, "no url", "http://com/fr/a"]
    urls += [f"http://h{k}.com/{'fr' if k % 2 else 'de'}/{k}" for k in range(300)] + ["http://z.net/de/7", "http://z.net/fr/7"]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert len(out) == len(urls)
    assert (out[0].host, out[0].path, out[0].rule, out[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert out[1].rule == "example.org/en/1" and out[2].rule is None and out[2].path == "" and out[5].rule == "com/fr/"
    assert (out[3].host, out[4].host) == ("", "")
    assert (out[306].verdict, out[307].verdict) == ("block", "allow")


def test_language_shares(spark):
    made = {"aa": "kalo mine pura sito", "bb": "wexy zuvq dwyx qevz"}
    train = spark.createDataFrame([(t, k) for k, t in made.items()] * 50 + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.Model(language.count_trigrams(train))
    rows = [(1, made["aa"] * 9), (2, made["bb"]), (3, None), (4, "12 !?"), (5, (made["aa"] + " ") * 60 + (made["bb"] + " ") * 30)]
    out = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [out[k].lang_pred for k in range(1, 6)] == ["aa", "bb", "und", "und", "aa"]
    assert out[5].score == pytest.approx(2 / 3, abs=0.05) and len(out[5].languages) == 2


def test_tokens_equal_the_library(spark, docs):
    ranks = tokens.default_ranks()
    enc = tokens.encoding(tokens.read_ranks(ranks))
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(90, "é" * 3000 + "  \n\n  it's 12"), (91, " " * 700 + "a" * 900 + "\n" * 500 + "b")], "doc_id long, text string"))
    got = Counter((r.doc_id, tuple(r.ids), r.decoded_sha256) for r in tokens.encode_documents(more, ranks, chunk=300, overlap=40).collect())
    want = Counter((r.doc_id, tuple(enc.encode_ordinary(r.text or "")), hashlib.sha256((r.text or "").encode()).hexdigest())
                   for r in more.collect())
    assert got == want


def test_pieces_split_as_the_whole_text_after_a_blank_line():
    text = "a" * 8 + "\n\n" + "more words here and there"
    parts = [(start, part, tokens.boundaries(part, tokens.PATTERN)) for start, part in tokens.cut(text, 10, 12)]
    split = tokens.splitter(tokens.PATTERN).findall
    assert [w for piece in tokens.stitch(parts, tokens.PATTERN) for w in split(piece)] == split(text)


def test_repeated_runs_go_but_for_the_first(spark):
    passage = prose(1, 60)
    rows = [(1, f"one line\n{passage}\nan end"), (2, f"other\n{passage}\nlast"), (3, prose(2, 60)), (4, None), (5, ""),
            (6, "one line\nan end"), (7, passage)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int")
    out = {r.doc_id: r.text for r in line_runs.drop_repeats(df).collect()}
    assert out == dict(rows) | {2: "other\nlast", 7: ""}
    assert {r.doc_id for r in line_runs.drop_repeats(df, drop_empty=True).collect()} == {1, 2, 3, 4, 5, 6}


def test_license_notices_with_spans(spark):
    text = "Some words first. Licensed under the Apache  License, version 2.0. More words."
    df = spark.createDataFrame([(1, text), (2, "The license of the house"), (3, None), (4, "")], "doc_id long, text string")
    (hit,) = licenses.scan(df).collect()
    assert (hit.doc_id, hit.license, hit.coverage) == (1, "Apache-2.0", 1.0)
    assert text[hit.start:hit.end] == "Licensed under the Apache  License, version 2.0"


@pytest.mark.parametrize("text, names", [
    ("Released under the BSD License.", ["BSD"]), ("Released under the House License.", []),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]), ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("Licensed under the GNU Affero General Public License v3.", ["AGPL-3.0"]),
    ("Licensed under the Mozilla Public License, Version 2.0.", ["MPL-2.0"]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("SPDX-License-Identifier: House", []),
    ("# SPDX-License-Identifier: LGPL-3.0-only", ["LGPL-3.0"]), ("SPDX-License-Identifier: EPL-2.0", ["EPL-2.0"]),
    ("Name: x\nLicense: GPL-3.0-or-later\nSummary: y", ["GPL-3.0"]), ("License: AGPL-3.0", ["AGPL-3.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright", ["GPL-3.0"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["LGPL-3.0"]),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", ["Apache-2.0"]),
    ("The GNU General Public License, version 3, came out in June 2007.", []),
])
def test_sibling_licenses_are_told_apart(text, names):
    assert [hit["license"] for hit in licenses.Index(licenses.TEMPLATES).find(text, 0.8)] == names


def test_each_template_is_found_as_itself():
    index = licenses.Index(licenses.TEMPLATES)
    for name, forms in licenses.TEMPLATES.items():
        for form in forms.split("\n"):
            assert [(hit["license"], hit["coverage"]) for hit in index.find(form, 0.8)] == [(name, 1.0)]


def test_quotes_of_parts(spark):
    # made-up messages for the test
    first = "The first paragraph is here\n\nA second one follows it\nand has another line\nthen ends with this\n\nThe third one closes"
    rows = [(1, 1, 11, first), (1, 2, 12, "> The first paragraph is here\n>\n> A second one follows it\n> and has another line\n"
                                         "> then ends with this\nTwo of three"),
            (1, 3, 13, "> and has another line\n> then ends with this\nSome lines"),
            (1, 4, 14, "and has another line\nbut a different end"),
            (1, 5, 15, "> and has another line\n> but a different end\nFrom the later one")]
    out = quotes.conversations(spark.createDataFrame(rows, "channel long, sent long, message long, text string")).collect()
    assert {r.message: r.parent for r in out} == {11: None, 12: 11, 13: 11, 14: None, 15: 14}


def test_quotes_link_to_the_latest_earlier_message(spark):
    # made-up messages for the test: the same words are said again and again, and quoted in between
    rng = np.random.default_rng(2)
    rows, latest, parents = [], {}, {}
    for n in range(1, 600):
        said = f"Words number {min(int(rng.exponential(1.5)), 4)} of this talk"
        quote = rng.random() < 0.5
        rows.append((None if n % 7 == 0 else 1, n, n, f"> {said}\nAnswer {n}" if quote else said))
        key = (rows[-1][0], said)
        parents[n] = latest.get(key) if quote else None
        if not quote:
            latest[key] = n
    rows.append((1, 1000, 1000, "> Only here\nOnly here"))  # its own words are no earlier message
    df = spark.createDataFrame(rows, "channel long, sent long, message long, text string")
    assert {r.message: r.parent for r in quotes.conversations(df).collect()} == parents | {1000: None}


def test_quotes_make_conversations(spark):
    # made-up messages for the test
    rows = [(1, 1, 11, "Hello there"), (1, 2, 12, "> hello there\n\nFine day"), (1, 3, 13, ">> Hello there\n> Fine  day!\nYes"),
            (1, 4, 14, "> never said\nAlone"), (1, 5, 15, None), (1, 6, None, "x"), (1, 2, 12, "> hello there\n\nFine day")]
    out = {r.message: r for r in quotes.conversations(
        spark.createDataFrame(rows, "channel long, sent long, message long, text string")).collect()}
    assert {k: (r.conversation, r.depth, r.parent) for k, r in out.items()} == {
        11: (11, 0, None), 12: (11, 1, 11), 13: (11, 2, 12), 14: (14, 0, None), 15: (15, 0, None)}
    assert out[13].text == "Yes"


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = list(ODD)
    for k in range(60):
        w = (words(rows[rng.integers(4, len(rows))][1]) if k > 5 and k % 3 else words(prose(k, int(rng.integers(3, 150)))))
        w[rng.integers(len(w))] = f"w{k}"
        rows.append((100 + k, " ".join(w), "en", "s"))
    sets = []
    for _, text, *_ in rows:
        w = [x.lower() for x in words(text)]
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    least = {k: r[0] for k, r in enumerate(rows)}
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    df = spark.createDataFrame(rows, DOCS)
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_texts(df, 4, 85).collect())
    assert len(links) > 10 and got == Counter((r[0], len(s), least[k]) for k, (r, s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("step", [4, 256])
def test_close_sketches_connect_what_all_pairs_connect(step):
    rng = np.random.default_rng(5)
    texts = []
    for k in range(3):  # originals, each with many variants that change one word
        w = words(prose(k, 60))
        texts += [" ".join(w), *(" ".join(w[:at] + [f"w{n}"] + w[at + 1:]) for n, at in enumerate(rng.integers(0, 60, 400)))]
    sets = [jaccard.shingles(texts[k], 4) for k in rng.permutation(len(texts))]
    sizes = np.array([len(s) for s in sets])
    bits = np.array([np.unpackbits(np.frombuffer(jaccard.bit_sketch(s), np.uint8)) for s in sets], "f4")
    apart = bits @ (1 - bits.T) + (1 - bits) @ bits.T
    everything = np.argwhere(apart <= jaccard.differing(sizes[:, None] + sizes, 85))

    def groups(pairs):
        label = np.arange(len(sets))
        for a, b in pairs:
            if label[a] != label[b]:
                label[label == label[a]] = label[b]
        return {frozenset(np.flatnonzero(label == x).tolist()) for x in set(label)}

    pairs = jaccard.plausible(sizes, [jaccard.bit_sketch(s) for s in sets], 85, step)
    assert len(pairs) < len(sets) and groups(pairs) == groups(everything)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    v = [(k, [float(x) for x in rng.standard_normal(8)]) for k in range(300)]
    v += [(300 + k, v[0][1]) for k in range(9)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (None, v[1][1])]
    df = spark.createDataFrame(v, "vec_id long, embedding array<float>")
    out = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert [x for _, x in sorted(out[0])] == [300, 301, 302, 303, 304]
    x = np.array([e for k, e in v if e and k is not None and k < 309])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = sum(len({i for _, i in out[q]} & set([i for i in np.argsort(-(x @ x[q]), kind="stable") if i != q][:5])) for q in (50, 100, 150, 200, 250))
    assert found >= 23
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_nearest_of_vectors_of_different_lengths(spark, monkeypatch, sent):
    monkeypatch.setattr(neighbours, "SENT_BYTES", sent)  # vectors are shuffled, or sent to all executors
    rng = np.random.default_rng(4)
    rows = [(k, rng.standard_normal(int(rng.integers(3, 9))).tolist()) for k in range(120)]
    unit = np.array([np.pad(v, (0, 8 - len(v))) / np.linalg.norm(v) for _, v in rows])
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 10).collect()
    want = {(q, n, int(i)) for q in range(10) for n, i in enumerate([i for i in np.argsort(-(unit @ unit[q])) if i != q][:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == want


def test_nearest_among_near_copies_and_far_from_all(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal(64)
    x = (base + 0.01 * rng.standard_normal((1700, 64))).astype("f4")
    x[0] = -base  # opposite to all others
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    out = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect():
        out.setdefault(r.query_id, set()).add(r.vec_id)
    assert {q: len(ids) for q, ids in out.items()} == dict.fromkeys(range(0, 1700, 50), 5)
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    found = [len(out[q] & set([i for i in np.argsort(-(unit @ unit[q])) if i != q][:5])) for q in out]
    assert np.mean(found) >= 4.5
