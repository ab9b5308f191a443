"""Ridge regression with very many sparse terms, by conjugate gradients over blocks of rows and terms."""

from __future__ import annotations

import pickle
import sys
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import checkpoint_root

# Blocks are handled in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms of rows that one block holds; a task has a few times their 16 bytes in memory.
BLOCK_TERMS = 1_000_000


def _packer(blocks: int):
    """Turn a partition of (row, term, value, label) into one block of rows.

    Its different terms are listed by home block, then number: what a home sends
    or gets is one slice of the list.
    """
    def pack(batches):
        parts = [b for b in batches if b.num_rows]
        if parts:
            row, term, value, label = (c.to_numpy() for c in pa.Table.from_batches(parts).columns)
            names, at = np.unique(term, return_inverse=True)
            order = np.argsort(names % blocks, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            names, at = names[order], place[at]
            homes, starts = np.unique(names % blocks, return_index=True)
            row = np.unique(row, return_inverse=True)[1].astype(np.int32)
            facts = np.stack([np.bincount(at, w) for w in (np.ones(len(at)), value, value ** 2, value * label)])
            block = {"row": row, "at": at, "value": value, "homes": homes.tolist(), "starts": starts[1:]}
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((block, names, facts))], pa.binary())], ["block"])
    return pack


def _slices(block: dict, number: int, values: np.ndarray):
    """(home, (number, its part of ``values``)) for each home of the block's terms."""
    return ((h, (number, v)) for h, v in zip(block["homes"], np.split(values, block["starts"], axis=-1)))


def _facts(item):
    """Send each home the numbers of its terms and what the block of rows has of them."""
    (block, names, facts), number = item
    for (home, (_, t)), (_, (_, f)) in zip(_slices(block, number, names), _slices(block, number, facts)):
        yield home, (number, t, f)


def _first_state(found, n: int, penalty: float) -> dict:
    """The terms of one home block, from what the blocks of rows found."""
    found = sorted(found, key=itemgetter(0))
    names = np.unique(np.concatenate([t for _, t, _ in found]))
    places = [(i, np.searchsorted(names, t).astype(np.int32)) for i, t, _ in found]
    rows, total, squares, gradient = facts = np.zeros((4, len(names)))
    for (_, at), (_, _, f) in zip(places, found):
        facts[:, at] += f
    zero = np.zeros(len(names))
    return {"names": names, "places": places, "rows": rows, "total": total, "spread": squares - total ** 2 / n + penalty,
            "gradient": gradient, "effect": zero, "way": zero, "bend": zero}


def _step(s: dict) -> np.ndarray:
    return np.divide(s["gradient"], s["spread"], out=np.zeros(len(s["names"])), where=s["spread"] > 0)


def _ask(item):
    """Send each block of rows the steps of its terms."""
    home, s = item
    step = _step(s)
    return ((i, (home, step[at])) for i, at in s["places"])


def _answer(item):
    """Sum the steps over each row's terms, and these sums over each term's rows."""
    number, ((block,), steps) = item
    steps = np.concatenate([v for _, v in sorted(steps, key=itemgetter(0))])
    sums = np.bincount(block["row"], steps[block["at"]] * block["value"])
    return _slices(block, number, np.bincount(block["at"], sums[block["row"]] * block["value"]))


def _with_product(pair) -> dict:
    (s,), answers = pair
    product, places = np.zeros(len(s["names"])), dict(s["places"])
    for i, v in sorted(answers, key=itemgetter(0)):
        product[places[i]] += v
    return s | {"product": product}


def _totals(penalty: float):
    def totals(item):
        s = item[1]
        step = _step(s)
        return np.array([s["gradient"] @ step, (s["product"] + penalty * step) @ step, s["total"] @ step])
    return totals


def _moved(keep: float, length: float, shift: float, penalty: float):
    def move(s: dict) -> dict:
        step = _step(s)
        way = step + keep * s["way"]
        bend = s["product"] - s["total"] * shift + penalty * step + keep * s["bend"]
        return s | {"way": way, "bend": bend, "effect": s["effect"] + length * way, "gradient": s["gradient"] - length * bend}
    return move


def ridge_effects(terms: DataFrame, labels: DataFrame, penalty: float, tolerance: float = 1e-10,
                  max_steps: int = 2000) -> DataFrame:
    """The effect of each term on the label: (term, rows, effect), ``rows`` with the term.

    ``labels`` holds (row, label), each row once; ``terms`` holds (row, term, value), a
    term at most once a row; rows and terms are bigints. A label is a free constant plus
    effect times value over the row's terms. The sum of squared errors plus ``penalty``
    times the sum of squared effects is least.

    Rows and terms are dealt to blocks. In a step, blocks exchange one number for each
    different term of a block of rows, so a term of very many rows costs no more than
    others; the driver gets three totals. Steps end when the gradient, scaled by the
    terms' spread, is ``tolerance`` times the first.
    """
    spark = terms.sparkSession
    checkpoint_root(spark)
    n, mean = labels.agg(F.count(F.lit(1)), F.avg("label")).first()
    centred = labels.select("row", (F.col("label") - F.lit(mean)).alias("label"))
    held = terms.count()
    if not n or not held:
        return terms.limit(0).selectExpr("term", "0L AS rows", "0D AS effect")
    blocks = max(spark.sparkContext.defaultParallelism, -(-held // BLOCK_TERMS))
    packed = (terms.join(centred, "row").select("row", "term", "value", "label").repartition(blocks, "row")
              .mapInArrow(_packer(blocks), "block binary").checkpoint().rdd.map(lambda r: pickle.loads(r.block)).zipWithIndex())
    rows = packed.map(lambda p: (p[1], p[0][0])).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    state = packed.flatMap(_facts).groupByKey(blocks).mapValues(lambda f: _first_state(f, n, penalty))
    first = before = length = last = None
    for number in range(max_steps):
        answers = rows.cogroup(state.flatMap(_ask).partitionBy(blocks)).flatMap(_answer).partitionBy(blocks)
        state = state.cogroup(answers).mapValues(_with_product).persist(StorageLevel.MEMORY_AND_DISK)
        if number % 10 == 9:
            state.checkpoint()  # lets Spark forget the steps before
        size, curve, shift = (float(x) for x in state.map(_totals(penalty)).sum())
        if last is not None:
            last.unpersist()
        last, first = state, size if first is None else first
        if size <= tolerance ** 2 * first:
            break
        curve -= shift ** 2 / n
        keep = size / before if before else 0.0
        length = size / (curve - keep * size / length if before else curve)
        before = size
        state = state.mapValues(_moved(keep, length, shift / n, penalty))
    found = state.flatMap(lambda item: zip(*(item[1][c].tolist() for c in ("names", "rows", "effect"))))
    out = (spark.createDataFrame(found, "term bigint, rows double, effect double")
           .select("term", F.col("rows").cast("bigint").alias("rows"), "effect").checkpoint())
    last.unpersist()
    rows.unpersist()
    return out
