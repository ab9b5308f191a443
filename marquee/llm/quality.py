"""Quality rules whose thresholds follow each language and source.

A first rule drops texts that are too short or mostly repeat themselves. For
all others, mergeable quantile sketches of five measures are gathered per
language and source; a text is rejected when a measure lies far outside the
range that is usual there. Sources with few texts borrow the sketch of their
language, merged from the same sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import held, lookup, words
from marquee.sources.storage import new_work_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Measure: (expression, least spread). The least spread keeps a source whose
#: texts are all alike from rejecting what differs by a trifle.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.4),
    "symbols": ("try_divide(n_symbols, n_words)", 0.03),
    "line_repeats": ("try_divide(n_dup_lines, n_lines)", 0.1),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.03),
}


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines and n_capitals of each whole text.

    Windows of three words are compared within the row. Where hashes of them
    are equal, they are sorted together with their positions, so equal windows
    are neighbours, and neighbours are confirmed by their words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    out = docs.withColumns({"_words": words(text), "_lines": lines})
    out = out.withColumns({
        "_windows": F.expr("""transform(if(size(_words) >= 3, sequence(0, size(_words) - 3), array()),
            i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))"""),
    })
    out = out.withColumn("_keys", F.expr("""if(size(array_distinct(_windows)) < size(_windows),
        sort_array(transform(_windows, (h, i) -> struct(h as hash, i as at))), cast(array() as array<struct<hash: bigint, at: int>>))"""))
    same = """({a}.hash = {b}.hash
        and _words[{a}.at] = _words[{b}.at]
        and _words[{a}.at + 1] = _words[{b}.at + 1]
        and _words[{a}.at + 2] = _words[{b}.at + 2])"""
    out = out.withColumn("_hits", F.expr(f"""sort_array(transform(filter(_keys, (x, i) ->
        (i > 0 and {same.format(a='x', b='_keys[i - 1]')})
        or (i < size(_keys) - 1 and {same.format(a='x', b='_keys[i + 1]')})), x -> x.at))"""))
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr("""aggregate(transform(_hits, (x, i) ->
            if(i < size(_hits) - 1, least(3L, _hits[i + 1] - x), 3L)), 0L, (n, x) -> n + x)"""),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")).cast("long"),
    }
    # a filter isn't pushed below a generator, where it would count anew for each use
    return out.select(*docs.columns, F.inline(F.array(F.struct(*[c.alias(n) for n, c in counts.items()]))))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def thresholds(counted: DataFrame, width: float = 4.0, min_rows: int = 100) -> DataFrame:
    """The usual range of every measure per (lang, source): columns <measure>_range.

    A range reaches ``width`` interquartile distances beyond the quartiles.
    Sketches are built map-side and merged, so a source with a third of all
    rows costs one sketch per task. Groups of fewer than ``min_rows`` texts
    take the range of their language.
    """
    usable = counted.where(~base_failed())
    groups = held(usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.expr(e)).alias(m) for m, (e, _) in MEASURES.items()]))
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES])

    def usual(m: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= min_rows, F.col(m)).otherwise(F.col(f"_{m}"))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
        reach = width * F.greatest(high - low, F.lit(least))
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{m}_range")

    return (groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
            .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                    *[usual(m, least) for m, (_, least) in MEASURES.items()]))


def judge(counted: DataFrame, ranges: DataFrame) -> DataFrame:
    """``counted`` with base_failed and kept.

    Texts without words, NULL texts included, fail the first rule. NULL
    languages and sources form groups of their own.
    """
    out = counted.join(lookup(ranges), F.col("lang").eqNullSafe(F.col("_lang"))
                       & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for m, (e, _) in MEASURES.items():
        usual &= F.coalesce(F.expr(e).between(F.col(f"{m}_range.low"), F.col(f"{m}_range.high")), F.lit(True))
    return (out.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & usual)
            .drop("_lang", "_source", *[f"{m}_range" for m in MEASURES]))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its counts and the verdict of the rules."""
    counted = held(with_counts(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return judge(counted, thresholds(counted))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the columns of ``docs``.

    The counted rows are written once, as the ranges and the verdicts need them.
    """
    rows = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    folder = new_work_dir(docs.sparkSession, "counted")
    with_counts(rows).drop("text").write.parquet(f"{folder}/rows")
    counted = docs.sparkSession.read.parquet(f"{folder}/rows")
    return judge(counted, thresholds(counted)).where("kept").select("_row.*")
