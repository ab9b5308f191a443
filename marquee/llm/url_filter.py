"""URL filter: explicit rules first, then a character language-model ratio.

URLs that the rules allow or block train two smoothed variable-order Markov
models. Any other URL is judged by the mean log-likelihood difference per
character, against a threshold calibrated on ruled URLs that the models have
not seen.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import held, lookup

#: Host and path prefix: verdict. A rule holds for its host and all subdomains.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ORDER = 4
CALIBRATION_FOLDS = 5


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(whole, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(whole, parts, 2)


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the columns host and path, else NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """Each character of each URL with the ``order`` characters before it."""
    chars = F.split(F.concat(F.lit("\x02" * order), F.regexp_replace("url", r"(?s)^.*?://", "")), "")
    rows = urls.withColumn("_chars", F.array_remove(chars, ""))
    grams = F.expr(f"""transform(if(size(_chars) > {order}, sequence(1, size(_chars) - {order}), array()),
        i -> array_join(slice(_chars, i, {order + 1}), ''))""")
    return rows.select("_url", "_good", "_bad", F.explode(grams).alias("gram"))


def gram_ratios(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, ratio): log P(last character | those before) for accepted minus rejected URLs.

    Both models interpolate all context lengths from none to ``order``: a
    context counts as much as it was seen against the number of different
    characters that followed it. ``_good`` and ``_bad`` mark training rows.
    """
    full = held(grams.groupBy("gram").agg(F.sum("_good").alias("g"), F.sum("_bad").alias("b")))
    tails = F.expr(f"transform(sequence(1, {order + 1}), n -> named_struct('n', n, 'tail', substring(gram, -n, n)))")
    each = full.select("gram", "g", "b", F.explode(tails).alias("t")).select("gram", "g", "b", "t.*")
    counts = each.groupBy("tail", "n").agg(F.sum("g").alias("g"), F.sum("b").alias("b"))
    counts = held(counts.withColumn("context", F.expr("substring(tail, 1, n - 1)")))
    after = counts.groupBy("context", "n").agg(
        F.sum("g").alias("gs"), F.sum("b").alias("bs"),
        F.count_if(F.col("g") > 0).alias("gk"), F.count_if(F.col("b") > 0).alias("bk"))
    known = counts.join(after, ["context", "n"]).drop("context")
    steps = (each.select("gram", "tail", "n").join(known, ["tail", "n"])
             .groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("n", "g", "gs", "gk", "b", "bs", "bk"))).alias("s")))

    def chance(seen: str, total: str, kinds: str) -> str:
        return (f"aggregate(s, 1D / 256, (p, x) -> if(x.{total} > 0, "
                f"(x.{seen} + x.{kinds} * p) / (x.{total} + x.{kinds}), p))")

    return steps.select("gram", F.expr(f"ln({chance('g', 'gs', 'gk')}) - ln({chance('b', 'bs', 'bk')})").alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected rows, both classes
    weighing the same, halfway between the scores on its two sides. Scores are counted in hundredths, a few thousand at most."""
    bins = scored.groupBy(F.round("score", 2).alias("at")).agg(
        F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad"))
    below = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lost = F.try_divide(F.coalesce(F.sum("good").over(below), F.lit(0)), F.sum("good").over(every))
    caught = F.try_divide(F.coalesce(F.sum("bad").over(below), F.lit(0)), F.sum("bad").over(every))
    cost = F.coalesce(lost, F.lit(0)) - F.coalesce(caught, F.lit(0))
    middle = (F.col("at") + F.coalesce(F.lag("at").over(Window.orderBy("at")), F.col("at") - 0.01)) / 2
    best = (bins.select(cost.alias("cost"), middle.alias("middle"))
            .agg(F.min(F.struct("cost", F.abs("middle"), "middle")).alias("m")).first())
    return best["m"]["middle"] if best["m"] else 0.0


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, order: int = ORDER) -> DataFrame:
    """``pages`` (page_id, url) as page_id, host, path, rule, verdict, score.

    Different URLs are scored once, however many pages have them. A NULL or
    empty URL has no score; nothing speaks against it, so it is allowed.
    """
    host, path = host_and_path("url")
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    ruled = ruled.withColumn("verdict", verdict)
    unseen = F.pmod(F.xxhash64(F.lit("fold"), "url"), F.lit(CALIBRATION_FOLDS)) == 0
    urls = held(ruled.where("url is not null").select("url", "verdict").distinct()
                .withColumns({"_url": F.xxhash64("url"), "_unseen": unseen}))
    train = F.when(~F.col("_unseen"), F.col("verdict"))
    grams = _grams(urls.withColumns({"_good": F.coalesce((train == "allow").cast("long"), F.lit(0)),
                                     "_bad": F.coalesce((train == "block").cast("long"), F.lit(0))}), order)
    ratios = lookup(gram_ratios(grams, order), 500_000)
    scores = grams.join(ratios, "gram").groupBy("_url").agg(F.avg("ratio").alias("score"))
    scored = held(urls.join(scores, "_url"))
    least = threshold(scored.where("_unseen and verdict is not null"))
    return (ruled.join(scored.select(F.col("url").alias("_of"), "score"), F.col("url") == F.col("_of"), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("score") < least, "block").otherwise("allow")).alias("verdict"),
                    "score"))
