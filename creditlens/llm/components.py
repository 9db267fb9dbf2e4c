"""Connected components by alternating stars, and groups of nodes that share keys.

Each round points every node at the smallest node it can see; minima are
pre-aggregated and joined back, so a node with very many links is never
gathered into one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import materialize

#: Nodes of one side of a block that are compared at once.
BLOCK = 1024


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    hung = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` (longs; either order, repeats allowed) to one row per
    linked node: ``node`` and ``root``, the smallest node it can reach.

    Runs until a round changes nothing. Self-links and null ends are ignored;
    no links give an empty table."""
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), spark, "links")
    seen = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), spark, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003),
                          F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def spanning_links(left: np.ndarray, right: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Positions of links between groups 0 to ``n`` - 1 that connect all that the given links
    connect, without a ring and the heaviest first."""
    order = np.argsort(-weight, kind="stable")
    group, everyone, chosen = np.arange(n), np.arange(n), []
    while len(order := order[group[left[order]] != group[right[order]]]):
        # Each group takes its best link, and the groups that it joins become one.
        ends = np.column_stack([group[left[order]], group[right[order]]])
        own, first = np.unique(ends, return_index=True)
        parent = everyone.copy()
        parent[own] = ends[first // 2].sum(axis=1) - own
        parent = np.where((parent[parent] == everyone) & (everyone < parent), everyone, parent)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        chosen.append(order[np.unique(first // 2)])
        group = parent[group]
    return np.concatenate(chosen) if chosen else np.empty(0, np.int64)


def linked_groups(spark: SparkSession, keyed: DataFrame, confirmed: Callable[[DataFrame], DataFrame],
                  sketches: DataFrame, close: Callable[[list, list, int], np.ndarray]) -> DataFrame:
    """Components of the links between nodes that share a key.

    ``keyed`` has ``key`` and ``node`` (longs) and ``slot``, a number of the kind of key;
    ``confirmed`` keeps the real links of a
    table of pairs ``a``, ``b``. Nodes are first compared with the smallest node under
    the key. Where a key then still holds nodes of different components, these are
    compared by their ``sketch`` (``sketches`` has one per ``node``) in blocks of bounded
    size. ``close`` takes the sketches of two blocks and the key's slot, and returns a matrix of
    expected similarities, zero wherever there is no link that no other key finds.

    Of the possible links of a block, only as many are confirmed as it takes to connect its
    nodes. If all are real, the others could connect nothing more. Keys for which one
    was not are compared again, and pass on every possible link between nodes that are still
    apart. A phrase that many different texts share thus costs comparisons of sketches, but
    no pairs. Returns ``node`` and ``root`` of linked nodes."""
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    met = materialize(keyed.join(hubs.select("key", "hub"), "key").distinct(), spark, "met")
    tried = materialize(met.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
                        .distinct(), spark, "stars")
    links = materialize(confirmed(tried), spark, "confirmed")
    for everything in (False, True):
        roots = connected_components(spark, links)
        found = materialize(_across(spark, met, roots, sketches, close, everything), spark, "across")
        pairs = materialize(found.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), spark, "pairs")
        real = materialize(confirmed(pairs), spark, "confirmed")
        links, tried = links.unionByName(real), tried.unionByName(pairs)
        doubtful = found.join(real, ["a", "b"], "left_anti").select("key").distinct()
        if everything or doubtful.isEmpty():
            return connected_components(spark, links)
        met = met.join(doubtful, "key", "left_semi")


def _across(spark: SparkSession, met: DataFrame, roots: DataFrame, sketches: DataFrame, close: Callable,
            everything: bool) -> DataFrame:
    """Possible links (``a``, ``b`` and their ``key``) between nodes that share a key but no
    component yet: all, or enough to connect what they connect. A key with many nodes is cut
    into blocks of its own; keys with few share a group."""
    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("members"), F.min("root").alias("least"), F.max("root").alias("most"))
    mixed = materialize(placed.join(sizes.where("least < most").select("key", "members"), "key"), spark, "mixed")
    groups = 1 + mixed.count() // BLOCK
    blocks = F.ceil(F.col("members") / BLOCK)
    homes = (mixed.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(groups))).alias("home"),
                     F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "key", "slot", "hub", "node", "root")
             .join(sketches, "node"))

    def compare(table: pa.Table) -> pa.Table:
        key, own, node, hub, slot = (table[c].to_numpy() for c in ("key", "own", "node", "hub", "slot"))
        names, root = np.unique(table["root"].to_numpy(), return_inverse=True)
        sketch, x, y = table["sketch"].to_pylist(), table["x"][0].as_py(), table["y"][0].as_py()
        order = np.argsort(key, kind="stable")
        found = [np.empty((0, 3), np.int64)]
        for same in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            same = same[node[same] != hub[same]]  # compared with all others already
            left, right = same[own[same] == x], same[own[same] == y]
            if len(left) and len(right):
                likely = close([sketch[k] for k in left], [sketch[k] for k in right], int(slot[same[0]]))
                i, j = np.nonzero((likely > 0) & (root[left][:, None] != root[right]))
                if not everything:
                    enough = spanning_links(root[left[i]], root[right[j]], likely[i, j], len(names))
                    i, j = i[enough], j[enough]
                ends = np.sort(np.column_stack([node[left[i]], node[right[j]]]), axis=1)
                found.append(np.column_stack([ends, np.full(len(ends), key[same[0]])]))
        a, b, keys = np.unique(np.concatenate(found), axis=0).T
        return pa.table({"a": a, "b": b, "key": keys})

    return homes.groupBy("home", "x", "y").applyInArrow(compare, "a long, b long, key long")
