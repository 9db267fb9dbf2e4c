"""Near-duplicate embeddings by cross-polytope hashing.

A vector's signs are flipped at random and a fast Hadamard transform turns it,
three times over. The axis it then lies nearest to, with its sign, is its hash;
``HASHES`` of them make a bucket of one of ``TABLES`` tables. A vector also goes
to the buckets it nearly fell into: those where one hash takes the second-nearest
axis. Vectors under a common bucket are candidates, and only a cosine computed in
double precision makes a link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.components import linked_groups
from creditlens.session import materialize

TABLES, HASHES = 16, 3
#: Vectors of one side of a block that are compared at once.
BLOCK = 512


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of rows whose width is a power of two."""
    rng = np.random.default_rng(seed)
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """Keys of unit vectors (rows): per table their bucket and one more per hash."""
    wide = np.zeros((len(x), 1 << max(1, (x.shape[1] - 1).bit_length())))
    wide[:, :x.shape[1]] = x
    keys, rows = [], np.arange(len(x))
    for table in range(TABLES):
        nearest, second = [], []
        for k in range(HASHES):
            turned = rotate(wide, 40_000 + table * HASHES + k)
            size = np.abs(turned)
            for out in (nearest, second):
                axis = size.argmax(axis=1)
                out.append((axis * 2 + (turned[rows, axis] < 0)).astype(np.uint64))
                size[rows, axis] = -1
        for swapped in range(-1, HASHES):
            key = np.full(len(x), table * 1_000_003 + x.shape[1], np.uint64)
            for k in range(HASHES):
                key = ta.mix(key * np.uint64(0x9E3779B97F4A7C15) + (second if k == swapped else nearest)[k])
            keys.append(key)
    return np.column_stack(keys)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, float) for v in column])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        for _, same in frame.groupby(frame["vector"].map(len)):
            yield pd.DataFrame({"node": same["node"], "keys": list(bucket_keys(_matrix(same["vector"])).view(np.int64))})


def near_duplicate_vectors(spark: SparkSession, table: DataFrame, *, id_col: str = "vec_id",
                           vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and ``kept``
    (whether that is the row's id). Vectors that are null, empty or zero or hold a
    null or non-finite component link with nothing, nor do vectors of different
    length. Equal vectors, repeated rows too, are one node with a count. Other columns
    are not read."""
    ta.small_batches(spark)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.size("vector") > 0) & F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) \
        & F.exists("vector", lambda v: v != 0)
    rows = materialize(rows.withColumn("vector", F.when(F.coalesce(sound, F.lit(False)), F.col("vector"))), spark, "vectors")
    nodes = materialize(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("least_id"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()),
        spark, "nodes")
    keyed = materialize(nodes.select("node", "vector").mapInPandas(_keys, "node long, keys array<long>"), spark, "keys") \
        .select("node", F.lit(0).alias("slot"), F.explode("keys").alias("key"))

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                for _, same in frame.groupby(frame["u"].map(len)):
                    close = (_matrix(same["u"]) * _matrix(same["v"])).sum(axis=1) >= cosine
                    yield same.loc[close, ["a", "b"]]

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(nodes.select(F.col("node").alias("a"), F.col("vector").alias("u")), "a")
                .join(nodes.select(F.col("node").alias("b"), F.col("vector").alias("v")), "b")
                .where(F.size("u") == F.size("v")).mapInPandas(alike, "a long, b long"))

    def close(left: list, right: list, slot: int) -> np.ndarray:
        out = np.zeros((len(left), len(right)))
        for width in {len(v) for v in left}:
            i, j = ([k for k, v in enumerate(side) if len(v) == width] for side in (left, right))
            if j:
                cosines = _matrix([left[k] for k in i]) @ _matrix([right[k] for k in j]).T
                out[np.ix_(i, j)] = np.where(cosines >= cosine - 1e-9, cosines + 2, 0)
        return out

    linked = linked_groups(spark, keyed, confirmed, nodes.select("node", F.col("vector").alias("sketch")), close)
    groups = nodes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"), F.min("least_id").alias("component_id"))
    groups = materialize(groups.join(sizes, "root"), spark, "groups")
    counted = groups.join(_link_counts(groups.where("members > 1"), cosine), "node", "left")
    found = counted.select("vector", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(found, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _link_counts(groups: DataFrame, cosine: float) -> DataFrame:
    """Linked vectors of each node, copies counted. All its links lie in its own
    component, which is compared block by block; only counts leave a block. Small
    components share blocks of about as many vectors as one side of a large one's."""
    blocks = F.ceil(F.col("members") / BLOCK)
    shared = 1 + groups.where(blocks == 1).count() // BLOCK
    placed = (groups.withColumn("home", F.when(blocks > 1, F.col("root")).otherwise(-F.pmod(F.xxhash64("root"), F.lit(shared)) - 1))
              .withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("home", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own",
                      "node", "root", "copies", "vector"))

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        out = np.zeros(len(frame), np.int64)
        x, y = frame["x"].iloc[0], frame["y"].iloc[0]
        own, root, copies = (frame[c].to_numpy() for c in ("own", "root", "copies"))
        width = frame["vector"].map(len)
        for size in width.unique():
            of = (width == size).to_numpy()
            left, right = np.flatnonzero(of & (own == x)), np.flatnonzero(of & (own == y))
            u, v = _matrix(frame["vector"].iloc[left]), _matrix(frame["vector"].iloc[right])
            for at in range(0, len(left), BLOCK):
                part = left[at:at + BLOCK]
                close = (u[at:at + BLOCK] @ v.T >= cosine) & (root[part][:, None] == root[right]) & (part[:, None] != right)
                out[part] += close @ copies[right]
                if x != y:
                    out[right] += copies[part] @ close
        return pd.DataFrame({"node": frame["node"], "linked": out})

    return (placed.groupBy("home", "x", "y").applyInPandas(count, "node long, linked long")
            .groupBy("node").agg(F.sum("linked").alias("linked")))


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all embeddings, at a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark, spark.read.parquet(f"{base_dir}/embeddings.parquet"))
