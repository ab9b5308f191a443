"""Iterative graph algorithms as joins and grouped aggregates.

Graphs here are bipartite memberships: a vertex (person, company) belongs to
groups (movies). Two vertices are linked when they share a group. Working
on memberships instead of vertex pairs keeps every step linear in the
number of memberships: no step lists the pairs inside a group.

Each iteration's state is checkpointed to the session's checkpoint
directory, which cuts the lineage (so a lost executor recomputes one step,
not the whole loop) and keeps plans small.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import checkpoint_root


def component_labels(members: DataFrame, vertex: str = "vertex", group: str = "group") -> DataFrame:
    """Connected components over shared groups: (vertex, component), where the
    component is the smallest vertex id in it.

    Each round every vertex moves to the least vertex of its groups, by a
    hashed order, and the graph shrinks to the vertices moved to, until no
    group links two. The hashed order keeps long paths from shrinking one end
    at a time, so the rounds grow with the logarithm of the vertices. Grouped
    minimums combine map-side: a very large group costs one partial row per
    task.
    """
    checkpoint_root(members.sparkSession)
    m = members.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct().checkpoint()
    every, moves = m.select("v").distinct(), []
    while True:
        order = F.struct(F.xxhash64("v").alias("h"), F.col("v").alias("v"))
        least = (m.groupBy("g").agg(F.min(order).alias("least"), F.max(order).alias("most"))
                  .where("least <> most").select("g", "least"))
        move = m.join(least, "g").groupBy("v").agg(F.min("least").alias("to")).select("v", F.col("to.v").alias("to")).checkpoint()
        if move.isEmpty():
            break
        moves.append(move)
        m = m.join(move, "v").select(F.col("to").alias("v"), "g").distinct().checkpoint()
    label = every.select("v", F.col("v").alias("root")) if not moves else None
    for move in reversed(moves):
        if label is None:
            label = move.select("v", F.col("to").alias("root"))
        else:
            above = label.select(F.col("v").alias("to"), "root")
            label = move.join(above, "to", "left").select("v", F.coalesce("root", "to").alias("root")).checkpoint()
    label = every.join(label, "v", "left").select("v", F.coalesce("root", "v").alias("root"))
    first = label.groupBy("root").agg(F.min("v").alias("component"))
    return label.join(first, "root").select(F.col("v").alias(vertex), "component")


def bfs_distances(members: DataFrame, source, vertex: str = "vertex", group: str = "group") -> DataFrame:
    """Least number of shared-group links from ``source`` to every reachable vertex.

    Each step expands the frontier through groups not expanded before, so
    every membership is joined at most once over the whole search.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    m = members.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct().checkpoint()
    frontier = (m.where(F.col("v") == F.lit(source)).select("v").distinct()
                 .withColumn("distance", F.lit(0)).checkpoint())
    visited = frontier
    seen_groups = m.select("g").limit(0)
    for step in count(1):
        if frontier.limit(1).count() == 0:
            break
        groups = (frontier.join(m, "v").select("g").distinct()
                          .join(seen_groups, "g", "left_anti").checkpoint())
        seen_groups = seen_groups.unionByName(groups).checkpoint()
        reached = (groups.join(m, "g").select("v").distinct()
                         .join(visited.select("v"), "v", "left_anti")
                         .withColumn("distance", F.lit(step)).checkpoint())
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    return visited.select(F.col("v").alias(vertex), F.col("distance").cast("int").alias("distance"))


def pagerank(members: DataFrame, vertex: str = "vertex", group: str = "group", damping: float = 0.85,
             tolerance: float = 1e-8) -> DataFrame:
    """PageRank over the simple graph that links vertices sharing a group:
    (vertex, rank), ranks sum to 1.

    What a vertex receives is the total of its groups, less what these count too
    often: the vertex itself, and neighbours that share several groups with it. Only
    those pairs are kept, so an iteration doesn't read the links one by one.

    Rank of a vertex without neighbours is spread evenly over all vertices. Iterates
    until a step would change no rank by more than ``tolerance`` times the least
    possible rank; the remaining error is then below about six times that. State is
    checkpointed in each iteration, to keep the plan from doubling.
    """
    checkpoint_root(members.sparkSession)
    m = members.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct().checkpoint()
    groups = m.groupBy("v").agg(F.count(F.lit(1)).alias("extra")).checkpoint()
    n = groups.count()
    if n == 0:
        return groups.select(F.col("v").alias(vertex), F.lit(None).cast("double").alias("rank"))
    several = m.join(groups.where("extra > 1").select("v"), "v", "left_semi")
    pairs = (several.join(several.select("g", F.col("v").alias("w")), "g").where("v < w")
             .groupBy("v", "w").agg((F.count(F.lit(1)) - 1).alias("extra")).where("extra > 0").checkpoint())
    repeats = (pairs.unionByName(pairs.select(F.col("w").alias("v"), F.col("v").alias("w"), "extra"))
               .unionByName(groups.select("v", F.col("v").alias("w"), "extra")).checkpoint())

    def over_neighbours(values: DataFrame) -> DataFrame:
        """(v, total): the sum of ``c`` over the neighbours of each vertex."""
        sums = m.join(values, "v").groupBy("g").agg(F.sum("c").alias("c"))
        less = repeats.join(values.withColumnRenamed("v", "w"), "w").select("v", (-F.col("extra") * F.col("c")).alias("c"))
        return m.join(sums, "g").select("v", "c").unionByName(less).groupBy("v").agg(F.sum("c").alias("total"))

    degrees = over_neighbours(groups.select("v", F.lit(1).cast("bigint").alias("c"))).checkpoint()
    alone = degrees.where("total = 0").count()
    # what every vertex gets; all without neighbours have just that, and share it out again
    least = (1.0 - damping) / (n - damping * alone)
    state = degrees.where("total > 0").select("v", F.col("total").alias("deg"), F.lit(least / (1.0 - damping)).alias("rank"))
    while True:
        inflow = over_neighbours(state.select("v", (F.col("rank") / F.col("deg")).alias("c")))
        state = state.join(inflow, "v").select("v", "deg", "rank", (F.lit(least) + F.lit(damping) * F.col("total")).alias("next")).checkpoint()
        change = state.agg(F.max(F.abs(F.col("next") - F.col("rank")))).first()[0]
        if change is None or change < tolerance * (1.0 - damping) / n:
            break
        state = state.select("v", "deg", F.col("next").alias("rank"))
    return state.select(F.col("v").alias(vertex), F.col("next").alias("rank")).unionByName(
        degrees.where("total = 0").select(F.col("v").alias(vertex), F.lit(least).alias("rank")))


def label_propagation(members: DataFrame, vertex: str = "vertex", group: str = "group") -> DataFrame:
    """Community labels by label propagation over shared groups.

    A group takes the most common label among its vertices, then each vertex
    takes the most common label among its groups; ties are broken by a hash
    of (label, key), so a low id does not win every tie. Repeated
    collaboration therefore pulls people into one community. Every
    step is a grouped count followed by a grouped arg-max, so no vertex pairs
    are listed. Runs until the labels settle or return to an earlier state,
    which a digest of all labels tells.
    """
    checkpoint_root(members.sparkSession)
    m = members.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct().checkpoint()
    labels = m.select("v").distinct().withColumn("label", F.col("v")).checkpoint()

    def most_common(df, key, value):
        counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
        tie = F.xxhash64(F.col(value), F.col(key))
        best = F.min(F.struct((-F.col("n")).alias("neg"), tie.alias("tie"), F.col(value).alias("lab")))
        return counted.groupBy(key).agg(best.alias("b")).select(key, F.col("b.lab").alias(value))

    def digest(df):
        # two sums of hashes, each cut to 40 bits so that no sum overflows
        parts = [F.sum(F.pmod(F.xxhash64("v", "label", F.lit(k)), F.lit(1 << 40))) for k in range(2)]
        return tuple(df.agg(*parts).first())

    seen = set()
    while (state := digest(labels)) not in seen:
        seen.add(state)
        group_labels = most_common(m.join(labels, "v"), "g", "label")
        labels = most_common(m.join(group_labels, "g"), "v", "label").checkpoint()
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("community"))
