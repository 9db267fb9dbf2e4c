"""The prefix tree of all conversations, by intersecting bitsets of conversation ids.

Conversations are dealt into blocks and long ones are cut into bands of positions, so
that a task has a bounded number of turns. There, every (position, turn) has the bitset
of the conversations that have it. A walk from the top intersects a node's bitset with
these postings: what comes out are its children, popcounts are their sizes, and the
conversations of a node lie side by side in the order of the walk.

A node is known by its depth and a 128-bit hash of its turns, so the blocks' parts of it
meet in an ordinary aggregation. Sums over a node's subtree need no walk at all. Every
node belongs to its smallest conversation, and a conversation owns the lower end of its
own path. So each conversation has one weight, and a sum over a node's conversations, a
difference of running sums in the order of the walk, is the sum over its subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.session import materialize

#: Conversations of a block and positions of a band, about.
BLOCK, BAND = 2048, 256
#: Range of ids whose list is put together at once.
ID_RANGE = 1 << 16

_WALK = ("block long, band long, depth long, a long, b long, parent_a long, parent_b long, n long, conv long, "
         "bytes long, before long, first long")


def numbered_turns(spark: SparkSession, turns: DataFrame, id_col: str, turn_col: str, role_col: str,
                   text_col: str) -> DataFrame:
    """``conv``, ``pos`` (from 1), a hash of role and text (``a``, ``b``) and the text's
    ``bytes``. All turns are sorted as one table, so a long conversation spreads over
    tasks; each task's part of a conversation then moves up by the parts before it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    rows = materialize(
        rows.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
        .select("conv", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
                F.octet_length("text").cast("long").alias("bytes"), F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().alias("row")), spark, "turns")
    parts = rows.groupBy("conv", "part").agg(F.min("row").alias("least"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("conv").alias("c"), F.col("part").alias("p"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("least") + 1).alias("shift"))
    return rows.join(parts, F.col("conv").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))).select(
        "conv", (F.col("row") + F.col("shift")).alias("pos"), "a", "b", "bytes")


def _walk(table: pa.Table) -> pa.Table:
    """All nodes of one block and band, and one row per conversation (without ``n``) with its
    place in the walk and, if it ends here, its last node."""
    block, band = table["block"][0].as_py(), table["band"][0].as_py()
    columns = {c: table[c].to_numpy() for c in ("conv", "pos", "a", "b", "bytes", "last", "start_a", "start_b", "start_bytes")}
    order = np.lexsort((columns["pos"], columns["conv"]))
    conv, pos, a, b, size, last, start_a, start_b, start_bytes = (columns[c][order] for c in columns)
    begins = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
    ids, top = conv[begins].tolist(), int(pos[0])
    member = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(conv))))
    _, shown, posting = np.unique(np.column_stack([pos, a, b]), axis=0, return_index=True, return_inverse=True)
    posting = posting.ravel()
    bits, reach = [0] * len(shown), [0] * (int(pos.max()) - top + 2)
    for row, (turn, who, at) in enumerate(zip(posting.tolist(), member.tolist(), (pos - top).tolist())):
        bits[turn] |= 1 << who
        reach[at] |= 1 << who
    a, b, size = (x[shown].tolist() for x in (a, b, size))
    posting, begins, length = posting.tolist(), begins.tolist(), last[begins].tolist()
    above: dict[tuple, int] = {}
    for who, row in enumerate(begins):
        key = int(start_a[row]), int(start_b[row]), int(start_bytes[row])
        above[key] = above.get(key, 0) | 1 << who
    out, walked = [], 0
    waiting = [(held, 0, *key) for key, held in above.items()]
    while waiting:
        held, at, up_a, up_b, before = waiting.pop()
        least = (held & -held).bit_length() - 1
        turn = posting[begins[least] + at]
        node = held & bits[turn]
        if held != node:
            waiting.append((held ^ node, at, up_a, up_b, before))
        key = up_a ^ a[turn], up_b ^ b[turn]
        out.append((block, band, top + at, *key, up_a, up_b, node.bit_count(), ids[least], size[turn], before, walked))
        deeper = node & reach[at + 1]
        ended = node ^ deeper
        while ended:
            who = (ended & -ended).bit_length() - 1
            ended &= ended - 1
            stops = length[who] == top + at
            out.append((block, band, top + at if stops else None, *(key if stops else (None, None)), None, None, None, ids[who], None, None, walked))
            walked += 1
        if deeper:
            waiting.append((deeper, at + 1, *key, before + size[turn]))
    names = [c.split()[0] for c in _WALK.split(", ")]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*out))})


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksums of the joined id lists, whose parts arrive in order."""
    key, sha = None, None
    names, types = ["depth", "a", "b", "ends_sha256"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        out = []
        for depth, a, b, ids in zip(*(batch[c].to_pylist() for c in ("depth", "a", "b", "ids"))):
            if key != (depth, a, b):
                if key:
                    out.append((*key, sha.hexdigest()))
                key, sha = (depth, a, b), hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, types)], names)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*key, sha.hexdigest()), types)], names)


def prefix_trie(spark: SparkSession, turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", known: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Turns are taken by number, those without one first, equal numbers by role and text;
    null roles and texts count as empty. ``known`` names conversations (in ``id_col``) that
    count even without turns. Returns ``conv_id`` (smallest conversation that starts so),
    ``depth``, ``parent_conv_id`` (the same of the node above; null at the top), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself included),
    ``saved_tokens`` (UTF-8 bytes of text that the subtree's nodes spare by storing each
    turn once) and ``ends_sha256`` (of the comma-joined ids of the conversations that end
    there, ascending). Rows without an id are left out; repeated rows are turns of their
    own; other columns are not read. No conversations give no rows."""
    ta.small_batches(spark)
    rows = numbered_turns(spark, turns.where(F.col(id_col).isNotNull()), id_col, turn_col, role_col, text_col)
    ids = rows.select("conv")
    if known is not None:
        ids = ids.union(known.select(F.col(id_col).cast("long")).where(F.col(id_col).isNotNull()))
    zero = F.lit(0).cast("long")
    step = [F.xxhash64("a", "b", "pos").alias("a"), F.xxhash64("b", "pos", "a").alias("b")]
    rows = rows.select("conv", "pos", *step, "bytes").unionByName(
        ids.distinct().select("conv", zero.alias("pos"), zero.alias("a"), zero.alias("b"), zero.alias("bytes")))
    rows = materialize(rows.withColumn("band", F.floor(F.col("pos") / BAND)), spark, "numbered")
    # What lies above each band of a conversation: few rows, however long it is.
    bands = rows.groupBy("conv", "band").agg(F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"), F.sum("bytes").alias("xn"),
                                             F.max("pos").alias("last"))
    whole = Window.partitionBy("conv")
    above = whole.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = materialize(bands.select(
        "conv", "band", F.coalesce(F.bit_xor("xa").over(above), zero).alias("start_a"),
        F.coalesce(F.bit_xor("xb").over(above), zero).alias("start_b"), F.coalesce(F.sum("xn").over(above), zero).alias("start_bytes"),
        F.max("last").over(whole).alias("last"), F.sum("xn").over(whole).alias("total")), spark, "bands")
    blocks = max(1, bands.where("band = 0").count() // BLOCK)
    walk = materialize(rows.join(bands.drop("total"), ["conv", "band"]).withColumn("block", F.pmod(F.xxhash64("conv"), F.lit(blocks)))
                       .groupBy("block", "band").applyInArrow(_walk, _WALK), spark, "walk")
    parts = walk.where("n is not null")

    node, up = ["depth", "a", "b"], [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    nodes = materialize(parts.groupBy(*node).agg(
        F.sum("n").alias("n_convs"), F.min("conv").alias("conv_id"), F.first("bytes").alias("bytes"), F.first("before").alias("before"),
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b")), spark, "nodes")
    nodes = nodes.join(nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children")), node, "left").fillna(0, ["n_children"])
    # A conversation's weights: text bytes above the part of its path that it owns, and
    # whether it owns a leaf. Without such a part, all its bytes.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"))
    weights = (bands.where("band = 0").select(F.col("conv").alias("conv_id"), "total").join(owned, "conv_id", "left")
               .select(F.col("conv_id").alias("conv"), F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")))
    so_far = Window.partitionBy("block", "band").orderBy("first")
    placed = materialize(walk.where("n is null").select("block", "band", "conv", "first").join(weights, "conv").select(
        "block", "band", F.col("first").alias("place"), "shared", "leaf", F.sum("shared").over(so_far).alias("shared_up_to"),
        F.sum("leaf").over(so_far).alias("leaves_up_to")), spark, "placed")
    at_first = placed.select("block", "band", F.col("place").alias("first"), (F.col("shared_up_to") - F.col("shared")).alias("shared_0"),
                             (F.col("leaves_up_to") - F.col("leaf")).alias("leaves_0"))
    at_last = placed.select("block", "band", F.col("place").alias("final"), "shared_up_to", "leaves_up_to")
    sums = (parts.withColumn("final", F.col("first") + F.col("n") - 1).join(at_first, ["block", "band", "first"])
            .join(at_last, ["block", "band", "final"]).groupBy(*node)
            .agg(F.sum(F.col("shared_up_to") - F.col("shared_0")).alias("shared"),
                 F.sum(F.col("leaves_up_to") - F.col("leaves_0")).alias("n_leaves")))

    ends = (walk.where("n is null and depth is not null").groupBy(*node, F.floor(F.col("conv") / ID_RANGE).alias("range"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
            .repartition(*node).sortWithinPartitions(*node, "range")
            .mapInArrow(_id_lists, "depth long, a long, b long, ends_sha256 string"))
    owner = owned.select("conv_id", F.col("shared").alias("own"))
    parents = nodes.select(*node, F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")
    return (nodes.join(sums, node).join(ends, node, "left").join(owner, "conv_id")
            .select("conv_id", "depth", "parent_a", "parent_b", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
            .join(parents.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                 "parent_conv_id"), ["depth", "parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
