"""Approximate nearest neighbours by cosine: NN-descent and greedy graph search.

The neighbour graph starts from blocks of vectors on the same side of random
planes. Each round of NN-descent then brings together the neighbours of every
vector, in both directions, compares them with each other and keeps what is
nearer than before: neighbours of neighbours are likely neighbours. Queries
walk this graph, opening their nearest unopened vectors in each round.

The graph works on vectors rounded to two bytes a component, fine enough to
order near copies; all that a search finds is ranked by the cosine of the
original vectors in double precision. Equal vectors are
one vertex, so copies don't crowd each other's lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import held, lookup

#: Neighbours kept per vector, and as many that have it as a neighbour.
NEIGHBOURS = 40
LEAF = 800
TREES = 4
#: Vectors in a random block, which gives those far from all others neighbours too.
MIXED = 64
#: Vectors that every search looks at besides the query's own neighbours.
ENTRIES = 16
#: Packed vectors that are sent whole to every executor, in bytes; more are shuffled.
SENT_BYTES = 32 << 20
EDGES = "a bigint, b bigint, sim float"


def _matrix(column: pa.Array) -> np.ndarray:
    """Packed vectors as unit rows."""
    m = np.frombuffer(b"".join(column.to_pylist()), np.int16).reshape(len(column), -1).astype("f4")
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _groups(batches, key: str, *columns: str) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with equal keys, from sorted batches."""
    rest = None
    for b in batches:
        if not b.num_rows:
            continue
        now = [_matrix(b.column(c)) if c == "vec" else b.column(c).to_numpy(zero_copy_only=False) for c in (key, *columns)]
        now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
        ends = np.flatnonzero(now[0][1:] != now[0][:-1]) + 1
        for a, z in zip([0, *ends[:-1]], ends):
            yield [x[a:z] for x in now]
        rest = [x[ends[-1] if len(ends) else 0:] for x in now]
    if rest is not None:
        yield rest


def _batches(rows: Iterator[tuple[np.ndarray, ...]], names: list[str], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    kept, n = [], 0
    for r in rows:
        kept.append(r)
        n += len(r[0])
        if n >= size:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*kept)], names=names)
            kept, n = [], 0
    if kept:
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*kept)], names=names)


def _nearer(groups) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of a group that are nearer than the furthest neighbour kept so far."""
    for _, ids, least, vec in groups:
        sim = vec @ vec.T
        np.fill_diagonal(sim, -9)
        i, j = np.nonzero(sim > least[:, None])
        yield ids[i], ids[j], sim[i, j]


def _vector_table(nodes: DataFrame) -> DataFrame:
    """A held table to look vectors up in: broadcast up to ``SENT_BYTES``, however long they are."""
    table = held(nodes)
    size = table.agg(F.sum(F.octet_length("vec") + F.lit(32))).first()[0] or 0
    return F.broadcast(table) if size <= SENT_BYTES else table


def _best(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest different neighbours of each vector."""

    def best(batches):
        def rows():
            for a, b, sim in _groups(batches, "a", "b", "sim"):
                _, first = np.unique(b, return_index=True)
                top = first[np.lexsort((b[first], -sim[first]))[:keep]]
                yield a[top], b[top], sim[top]
        yield from _batches(rows(), ["a", "b", "sim"])

    return edges.repartition("a").sortWithinPartitions("a").mapInArrow(best, EDGES)


def vertices(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, vec) of different vectors, packed, and (vec_id, id, embedding) of all.

    Vectors that are NULL, zero or hold a NULL or non-finite component take no
    part, nor do NULL ids. A repeated id counts once, with its least vector.
    Shorter vectors than the longest count as if they ended in zeros.
    """
    fine = F.expr("""embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))
                     and exists(embedding, x -> x <> 0)""")
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    same = rows.groupBy(F.xxhash64("embedding").alias("_h")).agg(F.min("vec_id").alias("id"))
    every = held(rows.withColumn("_h", F.xxhash64("embedding")).join(same, "_h").select("vec_id", "id", "embedding"))
    longest = every.agg(F.max(F.size("embedding"))).first()[0] or 0

    def packed(batches):
        for b in batches:
            out = []
            for v in b.column("embedding"):
                x = np.array(v.values, "f8")
                x = np.rint(x / np.abs(x).max() * 32767).astype(np.int16)
                out.append(np.pad(x, (0, longest - len(x))).tobytes())
            yield pa.record_batch([b.column("id"), pa.array(out, pa.binary())], names=["id", "vec"])

    return held(every.where("vec_id = id").select("id", "embedding").mapInArrow(packed, "id bigint, vec binary")), every


def _first_graph(nodes: DataFrame, keep: int) -> DataFrame:
    n = nodes.count()
    bits = max(0, math.ceil(math.log2(max(1, n / LEAF))))

    def sides(batches):
        for b in batches:
            vec = _matrix(b.column("vec"))
            for tree in range(TREES):
                planes = np.random.default_rng(tree).standard_normal((vec.shape[1], bits)).astype("f4")
                leaf = (vec @ planes > 0) @ (1 << np.arange(bits)) if bits else np.zeros(len(vec), np.int64)
                yield pa.record_batch([pa.array(leaf * TREES + tree), b.column("id"), b.column("vec")],
                                      names=["leaf", "id", "vec"])

    def near(batches):
        def rows():
            for _, ids, vec in _groups(batches, "leaf", "id", "vec"):
                for at in range(0, len(ids), 512):
                    sim = vec[at:at + 512] @ vec.T
                    sim[np.arange(len(sim)), np.arange(at, at + len(sim))] = -9
                    n = min(keep // 2, len(ids) - 1)
                    if n > 0:
                        j = np.argpartition(-sim, n - 1, axis=1)[:, :n]
                        yield np.repeat(ids[at:at + 512], n), ids[j].ravel(), np.take_along_axis(sim, j, 1).ravel()
        yield from _batches(rows(), ["a", "b", "sim"])

    mixed = nodes.select((-1 - F.pmod(F.xxhash64("id"), F.lit(max(1, n // MIXED)))).alias("leaf"), "id", "vec")
    leaves = held(nodes.mapInArrow(sides, "leaf bigint, id bigint, vec binary").unionByName(mixed))
    # a leaf with too many vectors is split at random, in each tree differently
    parts = lookup(leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * LEAF)).alias("parts")))
    split = leaves.join(parts, "leaf").select(
        F.xxhash64("leaf", F.pmod(F.xxhash64("id", "leaf"), "parts")).alias("leaf"), "id", "vec")
    return _best(split.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(near, EDGES), keep)


def _both_ways(edges: DataFrame, keep: int) -> DataFrame:
    """(center, id): each vector's neighbours and the nearest that it is a neighbour of."""
    rank = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("sim"), "a"))
    back = edges.withColumn("rank", rank).where(F.col("rank") <= keep).select(F.col("b").alias("center"), F.col("a").alias("id"))
    return edges.select(F.col("a").alias("center"), F.col("b").alias("id")).unionByName(back).distinct()


def neighbour_graph(nodes: DataFrame, keep: int = NEIGHBOURS, rounds: int = 2) -> DataFrame:
    """(center, id): the neighbour graph of ``nodes`` (id, vec), in both directions."""

    def joined(batches):
        yield from _batches(_nearer(_groups(batches, "center", "id", "least", "vec")), ["a", "b", "sim"])

    edges = held(_first_graph(nodes, keep))
    for _ in range(rounds):
        furthest = edges.groupBy(F.col("a").alias("id")).agg(
            F.when(F.count(F.lit(1)) >= keep, F.min("sim")).otherwise(F.lit(-1.0)).cast("float").alias("least"))
        members = _both_ways(edges, keep).join(_vector_table(nodes.join(furthest, "id")), "id")
        found = (members.select("center", "id", "least", "vec").repartition("center").sortWithinPartitions("center")
                 .mapInArrow(joined, EDGES))
        edges = held(_best(edges.unionByName(found), keep))
    return held(_both_ways(edges, keep))


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, rounds: int = 4, opened: int = 40,
           pool: int = 200) -> DataFrame:
    """(query, id, sim): the ``pool`` nearest vectors that greedy search finds for
    each vertex in ``queries`` (query). Each round opens the ``opened`` nearest
    vectors of a query that aren't open yet. A few vectors that all searches share
    lead out of a query's surroundings where these are far from it."""

    def ranked(batches):
        def rows():
            for query, ids, seen, vec in _groups(batches, "query", "id", "seen", "vec"):
                sim = vec @ vec[np.flatnonzero(ids == query[0])[0]]
                top = np.lexsort((ids, -sim))[:pool]
                top = top if query[0] in ids[top] else np.append(top, np.flatnonzero(ids == query[0]))
                fresh = ~seen[top].astype(bool)
                yield query[top], ids[top], sim[top], fresh & (np.cumsum(fresh) <= opened), ~fresh
        yield from _batches(rows(), ["query", "id", "sim", "open", "seen"])

    near = queries.select("query", F.col("query").alias("id"), F.lit(0.0).cast("float").alias("sim"),
                          F.lit(True).alias("open"), F.lit(False).alias("seen"))
    entries = F.broadcast(nodes.select("id").orderBy(F.xxhash64("id")).limit(ENTRIES))
    near = near.unionByName(queries.crossJoin(entries).where("id <> query").select(
        "query", "id", F.lit(0.0).cast("float").alias("sim"), F.lit(False).alias("open"), F.lit(False).alias("seen")))
    table = _vector_table(nodes)
    for _ in range(rounds + 1):
        front = lookup(near.where("open").select("query", F.col("id").alias("center")), 500_000)
        more = graph.join(front, "center").select("query", "id", F.lit(False).alias("seen"))
        both = (near.select("query", "id", (F.col("seen") | F.col("open")).alias("seen")).unionByName(more)
                .groupBy("query", "id").agg(F.max("seen").alias("seen")))
        near = held(both.join(table, "id").select("query", "id", "seen", "vec")
                    .repartition("query").sortWithinPartitions("query")
                    .mapInArrow(ranked, "query bigint, id bigint, sim float, open boolean, seen boolean"))
    return near.select("query", "id", "sim")


def dot(a: str, b: str) -> Column:
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> coalesce(double(x) * double(y), 0D)), 0D, (s, x) -> s + x)")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` picks:
    query_id, rank, vec_id, score. Ties go to the smaller vec_id."""
    nodes, every = vertices(vectors)
    asked = every.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"), F.col("embedding").alias("q"),
                                     F.sqrt(dot("embedding", "embedding")).alias("q_length"))
    found = search(nodes, neighbour_graph(nodes), asked.select("query").distinct())
    # of equal vectors, the smallest ids are enough for any query
    copies = Window.partitionBy("id").orderBy("vec_id")
    members = every.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
    members = members.select("id", "vec_id", "embedding", F.sqrt(dot("embedding", "embedding")).alias("length"))
    scored = (found.select("query", "id").join(members, "id").join(asked, "query").where("vec_id <> query_id")
              .select("query_id", "vec_id", (dot("q", "embedding") / F.col("q_length") / F.col("length")).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
