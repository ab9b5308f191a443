"""Mixing sources to target weights, in words, over output shards.

Every source is dealt into blocks of about equal size by a hash of its
documents, which is its permuted order. A source gives whole passes over its
blocks plus the first part of one more pass, cut where its target is reached.
A splitting tree then hands the blocks to the shards: a node's blocks are
split between its two halves by drawing without replacement, so the counts
per source follow the multivariate hypergeometric distribution and add up
exactly. A source's blocks go to the shards in permuted order, each block
once, and rows are shuffled inside a shard.

Only per-source and per-block sums leave the document rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import held, lookup, words
from marquee.operators.ranking import global_dense_rank

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
#: Words of a shard and of a block; a block holds some hundred documents.
SHARD_WORDS = 5_000_000
BLOCK_WORDS = 250_000


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with _size (words) and _u, a fixed place in [0, 1) by id and text."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 11)
    return docs.withColumns({"_size": F.size(words("text")).cast("long"),
                             "_u": place * F.lit(2.0 ** -53)})


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """One row per source: source_size, target, _rank.

    ``sizes`` has source and source_size. Sources take ``weights`` in turn, by
    code point, NULL last. A target stops at ``most`` times its source's size;
    the excess goes to the others by weight until none is above.
    """
    ranked = global_dense_rank(sizes, "source", "_rank", descending=False)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") - 1) % len(weights) + 1)
    table = held(ranked.select("source", "source_size", "_rank", weight.alias("_weight"),
                               (F.lit(most) * F.col("source_size")).alias("_cap")))
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, None
    while True:
        capped = F.col("_cap") <= F.lit(rate) * F.col("_weight")
        given, left, n = table.agg(F.sum(F.when(capped, F.col("_cap"))), F.sum(F.when(~capped, F.col("_weight"))),
                                   F.count_if(capped)).first()
        if left is None or n == full:
            break
        full, rate = n, (budget - (given or 0.0)) / left
    return table.withColumn("target", F.least("_cap", F.lit(rate) * F.col("_weight"))).drop("_weight", "_cap")


def _halve(nodes: DataFrame, slots: Column, draws: str) -> DataFrame:
    """Split each node [lo, hi) of shards in two. ``_left`` is drawn block by
    block: one goes left with the share of free places there."""
    place = "(pmod(xxhash64('split', lo, hi, a.rest), 1L << 40) / double(1L << 40))"
    left = f"""aggregate({draws},
        named_struct('need', _need, 'rest', aggregate({draws}, 0L, (n, x) -> n + x), 'left', cast(array() as array<bigint>)),
        (s, q) -> transform(array(aggregate(if(q > 0, sequence(1L, q), cast(array() as array<bigint>)),
            named_struct('need', s.need, 'rest', s.rest, 'hits', 0L),
            (a, i) -> if({place} * a.rest < a.need,
                named_struct('need', a.need - 1, 'rest', a.rest - 1, 'hits', a.hits + 1),
                named_struct('need', a.need, 'rest', a.rest - 1, 'hits', a.hits)))),
            r -> named_struct('need', r.need, 'rest', r.rest, 'left', array_append(s.left, r.hits)))[0]).left"""
    out = (nodes.withColumn("_mid", F.expr("int((lo + hi) div 2)")).withColumn("_need", slots)
           .withColumn("_left", F.expr(left)))
    return out.select(F.explode(F.expr(f"""if(hi - lo = 1,
        array(named_struct('lo', lo, 'hi', hi, 'draws', {draws})),
        array(named_struct('lo', lo, 'hi', _mid, 'draws', _left),
              named_struct('lo', _mid, 'hi', hi, 'draws', zip_with({draws}, _left, (a, b) -> a - b))))""")).alias("n")
                      ).select("n.*")


def deal_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """(_rank, _draw, shard): the shard of each of the ``_draws`` blocks of a source.

    The tree's nodes hold one count per source, not the blocks.
    """
    total = quotas.agg(F.sum("_draws")).first()[0] or 0
    root = quotas.agg(F.array_sort(F.collect_list(F.struct("_rank", "_draws"))).alias("q"))
    nodes = root.select(F.lit(0).alias("lo"), F.lit(shards).alias("hi"), F.col("q._draws").alias("draws"))
    places = F.expr(f"(_mid * {total}L) div {shards} - (lo * {total}L) div {shards}")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        nodes = _halve(nodes, places, "draws")
    ranks = F.posexplode(F.arrays_zip(F.col("q._rank").alias("r")))
    order = root.select(ranks.alias("_pos", "r")).select("_pos", F.col("r.*")).toDF("_pos", "_rank")
    parts = held(nodes.select(F.col("lo").alias("shard"), F.posexplode("draws").alias("_pos", "n")).where("n > 0"))
    w = Window.partitionBy("_pos").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("_from", F.coalesce(F.sum("n").over(w), F.lit(0)))
            .join(order, "_pos")
            .select("_rank", "shard", F.explode(F.expr("sequence(_from, _from + n - 1)")).alias("_draw")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
        shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, shards,
    and the columns ``keep`` of ``docs``.

    ``shards`` lists the shard of each copy taken (none, one or two with
    ``most`` = 2). NULL and empty texts have size 0 and take no words; a NULL
    source is a source. Rows alike in id and text share one fate. Everything
    follows from hashes of the rows, so reruns agree.
    """
    rows = _sized(docs.select("doc_id", "source", "text")).select("doc_id", "source", "_size", "_u")
    small = held(rows)
    sizes = small.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    plan = held(targets.withColumns({
        "_blocks": F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)).cast("long"),
        "_passes": F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"),
    }).withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size")))

    def placed(df: DataFrame, table: DataFrame) -> DataFrame:
        t = lookup(table.withColumnRenamed("source", "_source"))
        return (df.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("_block", F.floor(F.col("_u") * F.col("_blocks"))))

    # the block in which a source's last pass ends, then the place inside it
    blocks = placed(small, plan).groupBy("_rank", "_block", "_rest").agg(F.sum("_size").alias("_words"))
    w = Window.partitionBy("_rank").orderBy("_block")
    edges = (blocks.withColumn("_end", F.sum("_words").over(w))
             .where("_end > _rest and _end - _words <= _rest")
             .select(F.col("_rank").alias("_r"), F.col("_block").alias("_edge"),
                     (F.col("_rest") - F.col("_end") + F.col("_words")).alias("_room")))
    plan = held(plan.join(edges, F.col("_rank") == F.col("_r"), "left").drop("_r"))
    inside = Window.partitionBy("_rank").orderBy("_u", "doc_id")
    cuts = (placed(small, plan).where("_block = _edge")
            .withColumn("_end", F.sum("_size").over(inside)).where("_end - _size / 2 <= _room and _room > 0")
            .groupBy(F.col("_rank").alias("_r")).agg(F.max("_u").alias("_cut")))
    plan = held(plan.join(cuts, F.col("_rank") == F.col("_r"), "left").drop("_r")
                .withColumn("_cut", F.coalesce("_cut", F.col("_edge") / F.col("_blocks") - F.lit(1e-12), F.lit(-1.0)))
                .withColumn("_draws", F.expr("_passes * _blocks + if(_cut >= 0, int(_edge) + 1, 0)")))
    taken = plan.agg(F.sum("target")).first()[0] or 0.0
    deal = lookup(deal_blocks(plan, max(1, math.ceil(taken / shard_words))), 500_000)

    copies = F.when(F.col("_size") > 0, F.col("_passes") + (F.col("_u") <= F.col("_cut")).cast("long")).otherwise(0)
    base = small if not keep else _sized(docs.select("doc_id", "source", "text", *keep))
    out = placed(base, plan).withColumn("_copies", copies)
    shards = []
    for p in range(math.ceil(most)):
        d = deal.select(F.col("_rank").alias(f"_r{p}"), F.col("_draw").alias(f"_d{p}"), F.col("shard").alias(f"_s{p}"))
        # only draws that are taken look for a shard
        draw = F.when(F.col("_copies") > p, F.col("_block") + p * F.col("_blocks"))
        out = out.join(d, (F.col("_rank") == F.col(f"_r{p}")) & (draw == F.col(f"_d{p}")), "left")
        shards.append(F.col(f"_s{p}"))
    return out.select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                      (F.col("_size") * F.col("_copies")).alias("taken"),
                      F.array_compact(F.array(*shards)).alias("shards"), *keep)


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mixture itself: the rows of ``docs`` as often as they are taken, in
    shards, shuffled inside each shard, with the columns of ``docs``."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    out = mix(rows, keep=["_row"], **how).select("_row", F.explode("shards").alias("_shard"))
    key = F.xxhash64("_shard", "_row.doc_id", "_row.text")
    return (out.withColumn("_key", key).repartitionByRange(F.col("_shard"), F.col("_key"))
            .sortWithinPartitions("_shard", "_key").select("_row.*"))
