"""Mixing text sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, and that
line is cut into blocks. The mix is a row of slots. A source gets as many slots as
its target takes blocks, side by side on a line of all slots, and the van der Corput
sequence visits that line. The k-th slot of a source takes its k-th block, beginning
anew after the last one; its last slot takes only the words that are left to the
target. Any stretch of the schedule thus follows the weights closely, each source
ends at its target, and the same input always gives the same mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one window task numbers, about.
STRIPE_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: float) -> DataFrame:
    """Target words of each source. ``sizes`` has ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``passes`` times its source's
    size; what is over goes to the others by weight."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                      (place % len(weights) + 1).cast("int")).cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(passes)))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share))))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    taken, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    level = (F.col("wanted") - taken) / (F.sum("weight").over(everything) - used)
    full = ranked.withColumn("full", F.col("most") / F.col("weight") <= level)
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("most"))
                       .otherwise(F.try_divide(left * F.col("weight"), open_weight)).alias("target"))


def _running(rows: DataFrame, order: list[Column | str], value: Column) -> DataFrame:
    """Add ``place`` (number within source and stripe) and ``start`` (sum of the
    value over the source's earlier rows). Stripes keep a large source from
    meeting in one task; only their totals are summed per source."""
    inside = Window.partitionBy("source_no", "stripe").orderBy(*order)
    totals = rows.groupBy("source_no", "stripe").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy("source_no").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "stripe", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return (rows.withColumn("place", F.row_number().over(inside))
            .withColumn("start", F.sum(value).over(inside) - value)
            .join(offsets, ["source_no", "stripe"])
            .withColumn("start", F.col("start") + F.col("offset")).drop("offset"))


def mix_sources(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                passes: int = 2, block_words: int = 64) -> DataFrame:
    """Choose how many words of every document the mix takes.

    Returns one row per input row: the id, ``text_key`` (xxhash64 of the text),
    ``size`` (words; null text: 0), ``source_size``, ``target`` (see
    `source_targets`) and ``taken``, at most ``passes`` times the size. A source's
    taken words are its target, rounded. Rows without a source form
    one of their own; repeated rows count each; other columns are not read."""
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), spark, "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = source_targets(per_source, weights, share, passes)
    up_to = Window.orderBy(F.col("source").asc_nulls_last())
    sources = materialize(
        targets.join(per_source.select(F.col("source").alias("s"), "n_rows"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("source_no", F.row_number().over(up_to))
        .withColumn("words", F.coalesce(F.round("target"), F.lit(0)).cast("long"))
        .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("n_slots", F.when(F.col("words") > 0, F.expr("words div source_size") * F.col("n_blocks")
                                      + F.ceil(F.col("words") % F.col("source_size") / block_words)).otherwise(0))
        .withColumn("first_slot", F.sum("n_slots").over(up_to) - F.col("n_slots")), spark, "sources")

    # The schedule: a slot's turn is its place on the line with the binary digits reversed.
    # A source's turns, in order, take its blocks.
    n_slots = sources.agg(F.sum("n_slots")).first()[0] or 0
    digits = max(1, (n_slots - 1).bit_length())
    turn = F.conv(F.reverse(F.lpad(F.bin("slot"), digits, "0")), 2, 10).cast("long")
    slots = (sources.where("n_slots > 0")
             .select("source_no", "source_size", "words", "n_blocks", "n_slots", "first_slot",
                     F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1, F.lit(STRIPE_ROWS))).alias("part"))
             .repartition(1 + n_slots // (10 * STRIPE_ROWS), "source_no", "part")
             .withColumn("slot", F.explode(F.sequence(
                 F.col("first_slot") + F.col("part"),
                 F.col("first_slot") + F.least(F.col("part") + STRIPE_ROWS, F.col("n_slots")) - 1)))
             .withColumn("id", turn).withColumn("stripe", F.floor(F.col("id") / STRIPE_ROWS)))
    is_last = F.col("start") == F.col("n_slots") - 1
    left = F.col("words") - F.expr("start div n_blocks") * F.col("source_size") - F.col("block") * block_words
    uses = (_running(slots, ["id"], F.lit(1)).withColumn("block", F.col("start") % F.col("n_blocks"))
            .groupBy("source_no", "block").agg(F.count(F.when(~is_last, 1)).alias("uses"),
                                               F.sum(F.when(is_last, left).otherwise(0)).alias("left")))

    # The documents on their source's line, in pieces that end where a block ends.
    key = F.xxhash64("id", "text_key")
    stripes = F.ceil(F.col("n_rows") / STRIPE_ROWS)
    named = (sized.join(F.broadcast(sources.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
             .withColumn("key", key).withColumn("stripe", F.pmod(F.shiftright("key", 20), stripes)))
    laid = _running(named, ["key", "size"], F.col("size")).select(
        "source_no", "stripe", "place", "id", "text_key", "size", "source_size", "target", "start")
    laid = materialize(laid, spark, "laid")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = (laid.where("size > 0").select("source_no", "stripe", "place", "start", "size",
                                         F.explode(F.sequence(first, last)).alias("block"))
           .withColumn("from", F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)))
           .withColumn("to", F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))))
    # Both sides grow with the corpus, which Spark's size estimates do not see.
    taken = (cut.join(uses.hint("merge"), ["source_no", "block"]).groupBy("source_no", "stripe", "place")
             .agg(F.sum((F.col("to") - F.col("from")) * F.col("uses")
                        + F.greatest(F.least("to", "left") - F.col("from"), F.lit(0))).alias("taken")))
    return (laid.join(taken.hint("merge"), ["source_no", "stripe", "place"], "left")
            .select(F.col("id").alias(id_col), "text_key", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed to source weights 5, 2, 1 in turn, one and a half times
    the corpus in all, no document more than twice."""
    return mix_sources(spark, spark.read.parquet(f"{base_dir}/documents.parquet")).drop("text_key")
