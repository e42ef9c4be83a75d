"""Connected components of links between documents, on any number of machines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.parts import share


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each batch reduced by union-find to one link per node, to its smallest partner."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch.node.tolist(), batch.least.tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        pairs = [(x, r) for x in parent if (r := root(x)) != x]
        yield pd.DataFrame(pairs, columns=["node", "least"], dtype="int64")


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link to another.

    Union-find shrinks the links within each task.  Then nodes are tied to
    ever smaller partners in turn: larger neighbours first, smaller ones
    next, until every node hangs on its component's smallest.  Each step is a
    grouped minimum and a join, so a node with very many links is no
    obstacle, and the number of steps grows with the logarithm of the largest
    component.  Steps are checkpointed.
    """
    links = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("least"))
    links = links.where("node <> least").mapInPandas(_forest, "node long, least long").distinct().checkpoint()
    while not _settled(links):
        # Tie the larger neighbours of every node to the node's smallest neighbour.
        links = _tie(_pairs(links, ("node", "least"), ("least", "node")), F.col("least") > F.col("node"))
        # Tie every node and its smaller neighbours to the smallest of them.
        links = _tie(_pairs(links, ("node", "least"), ("node", "node")), F.lit(True)).checkpoint()
    return links.withColumnRenamed("least", "component")


def _pairs(links: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """For every link a row for each of ``ends``, in one pass over the links."""
    pairs = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("least")) for a, b in ends])
    return links.select(F.explode(pairs).alias("pair")).select("pair.*")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without a smaller partner: then that is its component's smallest."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("up")),
                                          F.struct(F.col("least").alias("end"), F.lit(0).alias("up")))).alias("at"))
    ups = ends.groupBy("at.end").agg(F.sum("at.up").alias("ups"), F.min("at.up").alias("least_up"))
    return ups.where("ups > least_up").isEmpty()


def _tie(pairs: DataFrame, which: Column) -> DataFrame:
    # A node's pairs are spread over shares of its neighbours, so that a node with very many links fills no task.
    pairs = pairs.withColumn("share", share(pairs.sparkSession, "least"))
    lowest = pairs.groupBy(F.col("node").alias("of")).agg(F.min("least").alias("low"),
                                                          F.collect_set(F.when(which, F.col("share"))).alias("shares"))
    lowest = lowest.select("of", F.least("of", "low").alias("low"), F.explode("shares").alias("part"))
    tied = pairs.where(which).join(lowest, (F.col("node") == F.col("of")) & (F.col("share") == F.col("part")))
    return (tied.select(F.col("least").alias("node"), F.col("low").alias("least"))
            .where("node <> least").distinct())
