"""Reply-ordered conversations from messages that quote each other.

Quoted lines start with ``>`` signs, one for each level. Quoted passages and
their parts are normalised and hashed, and joined to the latest earlier message
of the channel that said the same. Of the messages quoted at the lowest level, the
one that most of the quoted words come from is the one replied to, the latest if
several tie. Following these links gives each message its conversation and depth.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import held

#: Words that a line needs to count by itself; shorter ones are said by many.
LINE_WORDS = 4
QUOTED = re.compile(r"((?:[ \t]*>)+)[ \t]?(.*)", re.S)


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The own words of a message, and its quoted passages with their levels."""
    own, passages, level = [], [], 0
    for line in (text or "").split("\n"):
        if m := QUOTED.fullmatch(line):
            now, said = m[1].count(">"), m[2]
            if now == level:
                passages[-1][1].append(said)
            else:
                passages.append((now, [said]))
            level = now
        else:
            own.append(line)
            level = 0
    return "\n".join(own).strip(), [(n, "\n".join(x)) for n, x in passages]


def part_hashes(text: str) -> dict[int, int]:
    """Number of words by hash, of a passage, its paragraphs, lines and pairs of
    neighbouring lines. Hashes are equal for parts that differ in case,
    punctuation or white space only."""
    found = {}

    def add(words: list[str], least: int = 1) -> None:
        if len(words) >= least:
            found[xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)] = len(words)

    whole = []
    for paragraph in re.split(r"\n\s*\n", text.lower()):
        lines = [w for line in paragraph.split("\n") if (w := re.findall(r"\w+", line))]
        for k, line in enumerate(lines):
            add(line, LINE_WORDS)
            add(line + lines[k + 1] if k + 1 < len(lines) else [], LINE_WORDS)
        add([w for line in lines for w in line])
        whole += [w for line in lines for w in line]
    add(whole)
    return found


def _parsed(messages: DataFrame) -> DataFrame:
    def parsed(batches):
        for b in batches:
            both = [split_quotes(t.as_py()) for t in b.column("text")]
            # a reply may quote a whole message, some of its paragraphs or some lines
            said = [sorted(part_hashes(own)) for own, _ in both]
            quoted = [[{"level": n, "hash": h, "words": w} for n, h, w in sorted(
                {(n, h, w) for n, p in found for h, w in part_hashes(p).items()})] for _, found in both]
            yield pa.record_batch([
                *(b.column(c) for c in ("channel", "sent", "message")), pa.array([own for own, _ in both], pa.string()),
                pa.array(said, pa.list_(pa.int64())),
                pa.array(quoted, pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())]))),
            ], names=["channel", "sent", "message", "own", "said", "quoted"])

    return messages.select("channel", "sent", "message", "text").mapInArrow(
        parsed, "channel bigint, sent bigint, message bigint, own string, said array<bigint>, "
                "quoted array<struct<level: int, hash: bigint, words: int>>")


def _latest_said(parsed: DataFrame) -> DataFrame:
    """(place, level, words, origin): each quoted part with the latest message before
    it that said the same.

    Parts are sorted by hash and time over all partitions, so that one that very
    many messages say covers several; each then passes on its last message.
    """
    place = F.struct("sent", "message")
    said = parsed.select("channel", F.explode("said").alias("hash"), place.alias("place"),
                         F.lit(None).cast("int").alias("level"), F.lit(None).cast("int").alias("words"))
    asked = parsed.select("channel", F.explode("quoted").alias("q"), place.alias("place")).select(
        "channel", "q.hash", "place", "q.level", "q.words")
    rows = held(said.unionByName(asked).repartitionByRange("channel", "hash", "place").withColumn("part", F.spark_partition_id()))
    origin = F.when(F.col("level").isNull(), F.col("place"))
    # a message doesn't quote itself, so what it says comes after what it quotes
    inside = Window.partitionBy("channel", "hash", "part").orderBy("place", F.col("level").desc_nulls_last())
    before = Window.partitionBy("channel", "hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("channel", "hash", "part").agg(F.max(origin).alias("last"))
             .select(F.col("channel").alias("_channel"), F.col("hash").alias("_hash"), F.col("part").alias("_part"),
                     F.max("last").over(before).alias("earlier")).where("earlier is not null"))
    same = (F.col("part") == F.col("_part")) & (F.col("hash") == F.col("_hash")) & F.col("channel").eqNullSafe(F.col("_channel"))
    found = rows.withColumn("origin", F.last(origin, ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("level is not null")
    return (found.join(parts, same, "left")
            .select("place", "level", "words", F.coalesce("origin", "earlier").alias("origin")).where("origin < place"))


def conversations(messages: DataFrame) -> DataFrame:
    """``messages`` (channel, sent, message, text) in reply order, without quotes.

    ``message`` identifies a message; rows that repeat it are dropped but for
    the earliest, and NULL ids take no part. Returns conversation (the id of
    its first message), depth, message, parent, channel, sent and text, a
    parent always before its replies. A message that quotes nothing, or only
    what no earlier message said, begins a conversation.
    """
    one = (messages.where("message is not null").groupBy("message")
           .agg(F.min(F.struct("sent", "channel", "text")).alias("m")).select("message", "m.*"))
    parsed = held(_parsed(one))
    later = F.struct((-F.col("level")).alias("near"), "shared", "origin")
    parents = (_latest_said(parsed)
               .groupBy("place", "level", "origin").agg(F.sum("words").alias("shared"))
               .groupBy(F.col("place.message").alias("message")).agg(F.max(later).alias("p"))
               .select("message", F.col("p.origin.message").alias("parent")))
    # each round doubles how far up a message has followed its parents
    linked = held(parsed.select("message").join(parents, "message", "left"))
    ends = linked.where("parent is null").select("message", F.col("message").alias("conversation"), F.lit(0).alias("depth"))
    open_ = held(linked.where("parent is not null").select("message", F.col("parent").alias("up"), F.lit(1).alias("steps")))
    done = held(ends)
    while not open_.isEmpty():
        root = done.select(F.col("message").alias("up"), "conversation", "depth")
        jump = open_.select(F.col("message").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"))
        met = held(open_.join(root, "up", "left").join(jump, "up", "left").select(
            "message", "conversation", (F.col("depth") + F.col("steps")).alias("depth"),
            F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps")))
        done = held(done.unionByName(met.where("conversation is not null").select("message", "conversation", "depth")))
        open_ = met.where("conversation is null").select("message", "up", "steps")
    return (parsed.join(linked, "message").join(done, "message")
            .select("conversation", "depth", "message", "parent", "channel", "sent", F.col("own").alias("text"))
            .repartitionByRange("conversation", "depth", "sent", "message")
            .sortWithinPartitions("conversation", "depth", "sent", "message"))
