"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words.  A document of the source is
expected in the mix ``target / source size`` times; running sums of these
expectations, shifted by one random offset, cross an integer as often as the
document is emitted.  Documents are laid out by size before summing, which
keeps the words taken close to the target even when a few texts are very
long.

The running sum is the expectation times the document's rank in its source.
Ranks come from two steps, so that a source holding most of the corpus is
still ranked by many tasks: rows are numbered within small blocks of similar
size, and the blocks' counts are summed up per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.words import WORD

# Blocks of documents per source and size class; classes are an eighth of a doubling wide.
BLOCKS = 64
CLASSES_PER_DOUBLING = 8

# Offsets are multiples of this, so that adding whole expectations is exact.
_GRAIN = 1 << 20


def word_count(text: Column | str) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Target words per source, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and
    share the total size in proportion.  No target exceeds ``most`` times its
    source's size; what that leaves over is shared again by weight among the
    others.  The shares settle at ``min(level * weight, most * size)`` for one
    common level, found with a running sum over sources in the order in
    which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limit = most * F.col("source_size")
    everything = Window.partitionBy()
    up_to = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    # The level if exactly the sources before this one were at their limit.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = ranked.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    common = F.max("level").over(everything)
    return leveled.select("source", "source_size",
                          F.least(F.coalesce(common * F.col("weight"), limit.cast("double")),
                                  limit.cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: ``copies``, with ``size``, ``source_size`` and ``target``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; the result has one row
    per row of it.  No document is taken more than ``most`` times.  The same
    input and seed give the same mix.  Null texts have size 0; documents of a
    source without words are not taken.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized = sized.select("*", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).alias("class"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block")).checkpoint()
    blocks = sized.groupBy("source", "class", "block").agg(F.count(F.lit(1)).alias("rows"),
                                                           F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("class", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(F.struct("source", "class", "block").alias("key"), "source",
                            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    offsets = offsets.select("key", "offset", "source_size", "target")

    within = Window.partitionBy("source", "class", "block").orderBy("size", "doc_id")
    ranked = sized.select("doc_id", "size", F.struct("source", "class", "block").alias("row_key"),
                          F.row_number().over(within).alias("row"))
    placed = ranked.join(offsets, F.col("row_key").eqNullSafe(F.col("key")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shift = F.pmod(F.xxhash64(F.col("key.source"), F.lit(seed)), F.lit(_GRAIN)) / _GRAIN
    rank = F.col("offset") + F.col("row")
    copies = F.floor(shift + expected * rank) - F.floor(shift + expected * (rank - 1))
    return placed.select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))
