"""Near-duplicate texts: an exact Jaccard join over word n-grams.

Every text's set of shingles is XOR-hashed into a parity sketch of cells: one
differing shingle changes one cell at most, so the number of differing cells
is a lower bound of the symmetric difference. Sets that are similar enough
differ in fewer cells than a sketch has, hence share a whole cell, and texts
are joined on their cells. Sketches are made per band of set sizes, as the
difference that a pair may have depends on its sizes.

Pairs that share a cell are sifted by the Hamming distance of longer bit
sketches, which bounds the difference in the same way; what is left forms
candidate families. Inside a family, pairs are verified on the sets; pairs that are connected already are not looked at, so only the
links of a spanning forest leave a task. Large families are split into blocks
and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import held, lookup, mixed, word_hashes
from marquee.operators.graph import component_labels

BITS = 1024
#: Shingles in a block of a family.
BLOCK = 250_000
#: Sets that share a cell are sifted in blocks of this many.
SIFTED = 8192

_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted set of hashed n-word shingles, A-Z lower-cased; a shorter text is one shingle."""
    w = word_hashes((text or "").encode().lower())
    if not len(w):
        return w
    n = min(n, len(w))
    total = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        total += w[k:len(w) - n + 1 + k] * _PLACES[k]
    total = np.sort(mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


@cache
def bands(percent: int, most: int) -> list[int]:
    """First sizes of the bands up to ``most``; similar sets lie in the same
    band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def differing(sizes, percent: int):
    """The largest symmetric difference of two similar sets with ``sizes`` members together."""
    return sizes * (100 - percent) // (100 + percent)


def cell_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: its cells in the sketches of its own and the next band.

    A sketch has some cells more than may differ. A set with no more empty
    cells than these shares a cell that isn't empty with each similar set; only
    sets with more of them use empty cells as keys.
    """
    size = len(found)
    edges = bands(percent, 1 << max(4, size.bit_length() + 1))
    own = int(np.searchsorted(edges, size, side="right")) - 1
    keys = []
    for band in (own, own + 1):
        most = differing(2 * (edges[band + 1] - 1), percent)
        if not most:
            continue  # only equal sets are similar
        spare = 1 + most // 16
        cells = most + 1 + spare
        cell = ((found >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        value, at = np.bitwise_xor.reduceat(found, starts), cell[starts]
        if cells - len(starts) > spare:
            empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), at)
            value, at = np.concatenate([value, np.zeros(len(empty), np.uint64)]), np.concatenate([at, empty])
        keys.append(mixed(value + mixed(at * np.uint64(1 << 20) + np.uint64(band))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def set_id(found: np.ndarray) -> int:
    """A number for the whole set."""
    return int(mixed(mixed(found + np.uint64(11)).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def bit_sketch(found: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each of two to four bits per shingle."""
    bits = 1 << max(8, (2 * len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _apart(bits: np.ndarray, signs: np.ndarray | None, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Hamming distances between two choices of rows."""
    if signs is not None:
        return (signs.shape[1] - signs[some] @ signs[others].T) / 2
    return np.stack([np.bitwise_count(bits[others] ^ bits[k]).sum(axis=1) for k in some])


def plausible(sizes: np.ndarray, sketches: list[bytes], percent: int, step: int = 256) -> list[tuple[int, int]]:
    """Pairs whose sketches are close enough: a forest that connects all that
    such pairs connect. Longer sketches are folded to the shortest. Only what is
    connected already isn't compared, so a group of close copies takes linear time."""
    least = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, least // 8), axis=0) for x in sketches])
    signs = 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype("f4") if len(sizes) > 8 and least <= 256 else None
    left, group, pairs = np.arange(len(sizes)), np.arange(len(sizes)), []
    while len(left):
        now, left = left[:step], left[step:]
        for others in (now, left):
            if (group[now] == group[now[0]]).all():
                others = others[group[others] != group[now[0]]]
            if not len(others):
                continue
            close = _apart(bits, signs, now, others) <= differing(sizes[now][:, None] + sizes[others], percent)
            for k, row in zip(now, close):
                hits = others[row]
                hits = hits[group[hits] != group[k]]
                if len(hits):
                    joined = np.full(len(sizes), -1)  # one member of each group that k is close to
                    joined[group[hits]] = hits
                    pairs += [(k, h) for h in joined[joined >= 0]]
                    group[joined[group] >= 0] = group[k]
        # members of a group side by side, so that most steps hold one group only
        left = left[np.argsort(group[left], kind="stable")]
    return pairs


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    return int((both[1:] == both[:-1]).sum())


def linked(members: list[tuple[int, int, np.ndarray]], percent: int, step: int = 256) -> list[tuple[int, int]]:
    """Links of similar sets that connect all that are connected. What is connected
    already isn't compared, so a group of close copies takes linear time.

    ``members`` are (id, block, set). Members of one block are compared with
    each other only if there is no second block.
    """
    if len(members) < 2:
        return []
    sizes = np.array([len(s) for _, _, s in members])
    block = np.array([b for _, b, _ in members])
    signs = np.stack([(np.bincount((s & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1) for _, _, s in members])
    signs = (1 - 2 * signs).astype("f4")
    across = block.min() != block.max()
    left, group, links = np.arange(len(members)), np.arange(len(members)), []
    while len(left):
        now, left = left[:step], left[step:]
        for others in (now, left):
            if (group[now] == group[now[0]]).all():
                others = others[group[others] != group[now[0]]]
            if not len(others):
                continue
            apart = (BITS - signs[now] @ signs[others].T) / 2
            near = apart <= differing(sizes[now][:, None] + sizes[others], percent)
            if across:
                near &= block[now][:, None] != block[others]
            for k, row, far in zip(now, near, apart):
                hits = np.flatnonzero(row & (group[others] != group[k]))
                joined = np.zeros(len(members), bool)
                for h in others[hits[np.argsort(far[hits], kind="stable")]]:
                    if not joined[group[h]]:
                        both, common = sizes[k] + sizes[h], _common(members[k][2], members[h][2])
                        if 100 * common >= percent * (both - common):
                            joined[group[h]] = True
                            links.append((members[k][0], members[h][0]))
                if joined.any():
                    group[joined[group]] = group[k]
        # members of a group side by side, so that most steps hold one group only
        left = left[np.argsort(group[left], kind="stable")]
    return links


def _columns(names: list[str], kinds: list[pa.DataType], values: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(v, t) for v, t in zip(values, kinds)], names=names)


def _block_pairs(blocked: DataFrame) -> DataFrame:
    """Each row of a block once for every block of its group: (i, j) names the pair."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (blocked.select("*", other.alias("other"))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))


def _families(docs: DataFrame, n: int, percent: int, every: DataFrame) -> DataFrame:
    """(_set, family, doc_id, block, blocks) of all sets that share a cell with another."""

    def keyed(batches):
        seen: set[int] = set()  # copies of a text give their keys once per task
        for b in batches:
            for start in range(0, b.num_rows, 512):
                ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for text in b.column("text").slice(start, 512):
                    found = shingles(text.as_py(), n)
                    if len(found) and (s := set_id(found)) not in seen:
                        seen.add(s)
                        keys.append(cell_keys(found, percent))
                        ids.append(np.full(len(keys[-1]), s, np.int64))
                yield _columns(["key", "_set"], [pa.int64()] * 2, [np.concatenate(keys).view(np.int64), np.concatenate(ids)])

    def rows(batches):
        for b in batches:
            yield from zip(zip(*(b.column(c).to_pylist() for c in ("key", "i", "j"))),
                           *(b.column(c).to_pylist() for c in ("_set", "size", "sketch")))

    def sifted(batches):
        a, z = [], []
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            _, ids, sizes, sketches = zip(*group)
            for x, y in plausible(np.array(sizes), sketches, percent):
                a.append(ids[x])
                z.append(ids[y])
            if len(a) > 50_000:
                yield _columns(["group", "vertex"], [pa.int64()] * 2, [a, z])
                a, z = [], []
        yield _columns(["group", "vertex"], [pa.int64()] * 2, [a, z])

    sets = every.where("n_shingles > 0").groupBy("_set").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch"))
    sets = held(sets)
    cells = docs.select("text").mapInArrow(keyed, "key bigint, _set bigint")
    by_key = Window.partitionBy("key")
    shared = held(cells.withColumns({"least": F.min("_set").over(by_key), "most": F.max("_set").over(by_key)})
                  .where("least <> most").select("key", "_set").distinct())
    counts = shared.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / SIFTED).cast("int").alias("blocks"))
    groups = _block_pairs(shared.join(counts, "key").withColumn("block", F.pmod(F.xxhash64("_set"), "blocks").cast("int")))
    stars = held(groups.join(sets, "_set").select("key", "i", "j", "_set", "size", "sketch")
                 .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                 .mapInArrow(sifted, "group bigint, vertex bigint").distinct())
    members = stars.unionByName(stars.select("group", F.col("group").alias("vertex")))
    found = held(component_labels(members).select(F.col("vertex").alias("_set"), F.col("component").alias("family"))
                 .join(sets.drop("sketch"), "_set"))
    blocks = found.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    return found.join(blocks, "family").select(
        "_set", "family", "doc_id", F.pmod(F.xxhash64("_set"), "blocks").cast("int").alias("block"), "blocks")


def _links(docs: DataFrame, n: int, percent: int, families: DataFrame) -> DataFrame:
    """(a, b): verified links between sets, enough to connect all that are connected."""

    def whole(batches):
        for b in batches:
            for start in range(0, b.num_rows, 256):
                found = [shingles(t.as_py(), n) for t in b.column("text").slice(start, 256)]
                yield _columns(["_set", "shingles"], [pa.int64(), pa.binary()],
                               [[set_id(s) for s in found], [s.tobytes() for s in found]])

    def rows(batches):
        for b in batches:
            for *key, s, block, found in zip(*(b.column(c) for c in ("family", "i", "j", "_set", "block", "shingles"))):
                yield tuple(k.as_py() for k in key), (s.as_py(), block.as_py(), np.frombuffer(found.as_py(), np.uint64))

    def verified(batches):
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            links = linked([member for _, member in group], percent)
            yield _columns(["a", "b"], [pa.int64()] * 2, [[a for a, _ in links], [b for _, b in links]])

    wanted = lookup(families.select(F.col("doc_id").alias("_id")).distinct(), 500_000)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("text")
    sets = texts.mapInArrow(whole, "_set bigint, shingles binary").dropDuplicates(["_set"])
    pairs = _block_pairs(families.select("_set", "family", "block", "blocks"))
    return (sets.join(pairs, "_set").select("family", "i", "j", "_set", "block", "shingles")
            .repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
            .mapInArrow(verified, "a bigint, b bigint"))


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_shingles, component_id, _hash, _group.

    Two texts are linked when their sets of ``n``-word shingles have a Jaccard
    similarity of ``percent`` or more; component_id is the smallest doc_id that
    links reach and _group a number for all that they reach. NULL texts and
    texts without words have no shingles and no links.
    """

    def sets(batches):
        for b in batches:
            found = [shingles(t.as_py(), n) for t in b.column("text")]
            out = _columns(["_set", "n_shingles", "sketch"], [pa.int64(), pa.int64(), pa.binary()],
                           [[set_id(s) for s in found], [len(s) for s in found], [bit_sketch(s) for s in found]])
            yield pa.record_batch([b.column("doc_id"), b.column("_hash"), *out.columns],
                                  names=["doc_id", "_hash", *out.schema.names])

    rows = docs.select("doc_id", "text")
    every = held(rows.select("doc_id", F.xxhash64("text").alias("_hash"), "text")
                 .mapInArrow(sets, "doc_id bigint, _hash bigint, _set bigint, n_shingles bigint, sketch binary"))
    families = held(_families(rows, n, percent, every))
    links = held(_links(rows, n, percent, families))
    members = links.select(F.explode(F.array("a", "b")).alias("vertex"), F.xxhash64("a", "b").alias("group"))
    joined = component_labels(members).select(F.col("vertex").alias("_set"), F.col("component").alias("_to"))
    groups = held(every.where("n_shingles > 0").groupBy("_set").agg(F.min("doc_id").alias("first"))
                  .join(joined, "_set", "left").select("_set", "first", F.coalesce("_to", "_set").alias("_group")))
    first = groups.groupBy("_group").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "_group").select(F.col("_set").alias("_s"), "_group", "component_id")
    return (every.join(named, (F.col("_set") == F.col("_s")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "_hash", "_group"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with
    the smallest doc_id stays, once. Texts without words all stay."""
    found = similar_texts(docs, n, percent).where("_group is not null")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_hash")
    chosen = lookup(found.groupBy("_group").agg(F.min(place).alias("m")).select(F.col("m.doc_id").alias("_id"), F.col("m._hash").alias("_h")), 500_000)
    rows = docs.select("doc_id", F.xxhash64("text").alias("_hash"), F.struct("*").alias("_row"),
                       F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)).alias("_words"))
    kept = (rows.where("_words").join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_h")), "left_semi")
            .dropDuplicates(["doc_id", "_hash"]))
    return kept.unionByName(rows.where("not _words")).select("_row.*")
