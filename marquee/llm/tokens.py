"""Byte-level BPE over whole texts, in overlapping chunks.

A text longer than a chunk is cut into chunks that overlap, and the chunks are
pre-tokenised and encoded in parallel. A split pattern that never looks back
goes on alike from any common boundary, so two neighbouring chunks are
stitched at the first boundary that both have in their overlap. Shorter texts
are one chunk and need no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 1_024


@cache
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's contents; built once in each process."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@cache
def splitter(pattern: str) -> regex.Pattern:
    """The pattern for Python, where white space is the Unicode property, as in tiktoken."""
    return regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                         .replace(r"\s", r"\p{White_Space}"))


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def cut(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str]]:
    """(start, part) of overlapping chunks."""
    for start in range(0, max(len(text), 1), chunk):
        yield start, text[start:start + chunk + overlap]


def boundaries(part: str, pattern: str) -> list[int]:
    return [0, *(m.end() for m in splitter(pattern).finditer(part))]


def stitch(parts: list[tuple[int, str, list[int]]], pattern: str) -> Iterator[str]:
    """Pieces of text, each cut at true pre-token boundaries, from a text's
    chunks in order with the boundaries found in each.

    Chunks whose overlap has no common boundary (one pre-token may fill it)
    are joined and split again as one.
    """
    start, part, ends = parts[0]
    begin = 0
    for later, more, its in parts[1:]:
        shift = later - start
        # the last two ends of a chunk may differ from those of the whole text
        common = set(ends[:-2]).intersection(e + shift for e in its if e + shift >= begin)
        # white space at the end of a piece is split differently from white space before a word
        common = {e for e in common if not part[e - 1].isspace()}
        if common:
            at = min(common)
            yield part[begin:at]
            start, part, ends, begin = later, more, its, at - shift
        else:
            part = part[:shift] + more
            ends = [begin + e for e in boundaries(part[begin:], pattern)]
    yield part[begin:]


def _digests(ids: list[int], enc: tiktoken.Encoding) -> tuple[int, str, str]:
    said = ",".join(map(str, ids)).encode()
    return len(ids), hashlib.sha256(said).hexdigest(), hashlib.sha256(enc.decode_bytes(ids)).hexdigest()


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, chunk: int = CHUNK,
                     overlap: int = OVERLAP, ids: bool = True) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_tokens, ids_sha256, decoded_sha256
    and, unless ``ids`` is false, ids.

    NULL is encoded as an empty text. The digests are of the decimal ids
    joined by commas and of the bytes that decoding the ids gives. Long texts
    are encoded once, however many rows have them.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids
    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    fields += [("ids", pa.list_(pa.int32()))] * ids
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def result(name: str, keys: pa.Array, found: list[list[int]]) -> pa.RecordBatch:
        enc = encoding(ranks.value, pattern)
        columns = [*zip(*(_digests(x, enc) for x in found))] or [[], [], []]
        columns += [found] * ids
        return pa.record_batch([keys, *(pa.array(c, t) for c, (_, t) in zip(columns, fields))],
                               names=[name, *(n for n, _ in fields)])

    def whole(batches):
        enc = encoding(ranks.value, pattern)
        for b in batches:
            for part in (b.slice(i, 256) for i in range(0, b.num_rows, 256)):
                yield result("doc_id", part.column("doc_id"), [enc.encode_ordinary(t.as_py()) for t in part.column("text")])

    def chunks(batches):
        for b in batches:
            for key, text in zip(b.column("key").to_pylist(), b.column("text")):
                for start, part in cut(text.as_py(), chunk, overlap):
                    yield pa.record_batch([pa.array([key]), pa.array([start], pa.int64()), pa.array([part])],
                                          names=["key", "start", "part"])

    def split(batches):
        for b in batches:
            ends = [boundaries(p.as_py(), pattern) for p in b.column("part")]
            yield b.append_column("ends", pa.array(ends, pa.list_(pa.int32())))

    def stitched(batches):
        enc = encoding(ranks.value, pattern)
        for b in batches:
            for key, parts in zip(b.column("key").to_pylist(), b.column("parts")):
                pieces = stitch([(p["start"], p["part"], p["ends"]) for p in parts.as_py()], pattern)
                yield result("key", pa.array([key]), [[i for p in pieces for i in enc.encode_ordinary(p)]])

    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"doc_id bigint, {kind}")
    long = rows.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256))
    cuts = long.select("key", "text").mapInArrow(chunks, "key string, start bigint, part string")
    spread = cuts.groupBy("key", "start").agg(F.first("part").alias("part"))
    parts = spread.mapInArrow(split, "key string, start bigint, part string, ends array<int>")
    texts = parts.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "part", "ends"))).alias("parts"))
    encoded = texts.mapInArrow(stitched, f"key string, {kind}")
    return short.unionByName(long.select("doc_id", "key").join(encoded, "key").drop("key"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
