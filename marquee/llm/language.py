"""Language shares of whole texts by expectation-maximisation.

Every language has a distribution over hashed letter trigrams, counted over
all labelled training texts. A text is a mixture of languages: its shares are
fitted by expectation-maximisation, for the likeliest language alone, then
the two likeliest and so on, as long as one more language raises the
likelihood by more than its penalty.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
#: Log-likelihood that one more language must gain, for each log of the number
#: of trigrams; above 1/2, as neighbouring trigrams overlap.
PENALTY = 4.0


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the trigrams around each letter of a text;
    none if it has no letter."""
    c = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    letter = _letters()[c]
    c = np.where(letter, c, 32)
    h = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    n = np.bincount(h[letter[1:-1]], minlength=BUCKETS)
    at = np.flatnonzero(n)
    return at, n[at]


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all rows of ``labelled`` (lang, text)."""

    def counted(batches):
        sums: dict[str, np.ndarray] = {}

        def rows():
            for lang, n in sums.items():
                at = np.flatnonzero(n)
                yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                       pa.array(n[at], pa.int64())], names=["lang", "bucket", "n"])

        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text")):
                at, n = trigrams(text.as_py())
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))[at] += n
                if len(sums) >= 256:
                    yield from rows()
                    sums.clear()
        yield from rows()

    return (labelled.where("lang is not null").select("lang", "text")
            .mapInArrow(counted, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


class Model:
    """Log-probabilities of trigram buckets by language."""

    def __init__(self, counts: DataFrame):
        """``counts`` has one row per language and bucket: its size is bounded by
        the number of languages, whatever the number of texts."""
        found = counts.toPandas()
        self.languages = sorted(found.lang.unique())
        n = np.zeros((len(self.languages), BUCKETS))
        n[[self.languages.index(x) for x in found.lang], found.bucket.to_numpy(int)] = found.n
        usual = (n.sum(0) + 0.5) / (n.sum() + 0.5 * BUCKETS)
        self.p = ((n + 1000 * usual) / (n.sum(1, keepdims=True) + 1000)).astype("f4")
        self.log = np.log(self.p)

    def shares(self, at: np.ndarray, n: np.ndarray, rounds: int = 50) -> list[tuple[str, float]]:
        """The languages of a text and their shares, largest first."""
        alone = self.log[:, at] @ n
        order = np.argsort(-alone, kind="stable")
        chosen, best = [order[0]], alone[order[0]]
        weights = np.ones(1)
        cost = PENALTY * np.log(n.sum() + 1)
        p, size = self.p[:, at], n.sum()
        while len(chosen) < len(self.languages):
            # the likelihood is concave in the shares, so its slope towards a
            # language bounds what that language can gain
            slope = (p / (weights @ p[chosen])) @ n - size
            slope[chosen] = -np.inf
            if slope.max() <= cost:
                break
            trial = [*chosen, int(slope.argmax())]
            some, w = p[trial], np.append(weights * 0.7, 0.3)
            for _ in range(rounds):
                before, w = w, w * (some @ (n / (w @ some))) / size
                if np.abs(w - before).max() < 1e-4:
                    break
            reached = np.log(w @ some) @ n
            if reached - best <= cost:
                break
            chosen, weights, best = trial, w, reached
        return sorted(((self.languages[k], float(w)) for k, w in zip(chosen, weights)), key=lambda x: (-x[1], x[0]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, lang_pred, score, languages.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``und`` and 0 if the text is NULL or has no letter, or if nothing
    was learned. ``languages`` lists all languages found with their shares.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def judged(batches):
        known = shared.value
        for b in batches:
            found = []
            for text in b.column("text"):
                at, n = trigrams(text.as_py())
                found.append(known.shares(at, n) if len(at) and known.languages else [])
            yield pa.record_batch([
                b.column("doc_id"), pa.array([x[0][0] if x else "und" for x in found], pa.string()),
                pa.array([min(1.0, x[0][1]) if x else 0.0 for x in found], pa.float64()),
                pa.array([[{"lang": a, "share": w} for a, w in x] for x in found], kind),
            ], names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, "doc_id bigint, lang_pred string, score double, languages array<struct<lang: string, share: double>>")
