"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are scaled to length 1 and projected on random directions.  Two
vectors at a small angle have close projections on most directions.

The vectors of a label start as one cell.  Cells with many vectors are cut in two
at the mean of the projections that spread most, again and again; vectors near a
cut go to both sides, so that close pairs stay together.  Cells thus have a bounded size,
and the pairs compared grow little faster than the vectors.  Within a cell a
pair counts how many of its projections fall into a window around the query, and
only pairs with enough collisions are verified by their exact cosine.  The
number asked for is calibrated so that a pair right at the smallest cosine is
missed once in ten thousand.  Vectors that lie too close together to be
cut apart are compared in full, in blocks of bounded size.
"""

from __future__ import annotations

from math import comb, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starlens.llm.components import connected_components
from starlens.llm.parts import share

PROJECTIONS = 16
CELL_ROWS = 2048
# Half-width of windows and reach of cuts, in standard deviations of the difference of a pair at the smallest cosine.
# A pair at the smallest cosine is lost at a cut about three times in ten thousand, closer pairs less often.
WINDOW = 2.0
REACH = 2.5
_COLLIDES = 0.9544997   # chance that a normal value lies within WINDOW

_QUERIES = 128          # vectors compared with a block at a time
_VERIFIED = 1 << 15     # pairs verified at a time
_CUTS = 3               # cuts of a cell at a time
_DEEPEST = 1 << 58      # cells are numbered by the sides taken, which have to fit into 64 bits
_CELL = ["label", "size", "cell"]


def needed_collisions(recall: float, projections: int = PROJECTIONS) -> int:
    """Most collisions to ask for so that a pair at the smallest cosine passes with the chance ``recall``."""
    passing = 0.0
    for count in range(projections, 0, -1):
        passing += comb(projections, count) * _COLLIDES**count * (1 - _COLLIDES)**(projections - count)
        if passing >= recall:
            return count
    return 0


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1 in double precision; very large and very small ones keep their direction."""
    out = np.stack([np.asarray(v, float) for v in vectors])
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, PROJECTIONS))


@F.pandas_udf(ArrayType(DoubleType()))
def _projections(vectors: pd.Series) -> pd.Series:
    out = pd.Series(index=vectors.index, dtype=object)
    for size, same in vectors.groupby(vectors.map(len)):
        out[same.index] = list(_units(same) @ _directions(size))
    return out


def _large_cells(rows: DataFrame, reach: float, most: int) -> DataFrame:
    """Cells of more than ``most`` vectors: blocks to compare them in, and cuts where they spread wider than ``reach``."""
    axes = [F.struct(F.stddev_pop(place).alias("spread"), F.avg(place).alias("at"), F.lit(axis).alias("axis"))
            for axis in range(PROJECTIONS) for place in [F.get("places", F.lit(axis))]]
    widest = F.reverse(F.array_sort(F.filter("axes", lambda a: a["spread"] > reach)))
    return (rows.groupBy(_CELL).agg(F.count(F.lit(1)).alias("n"), F.array(*axes).alias("axes")).where(F.col("n") > most)
            .select(*_CELL, F.ceil(F.col("n") / most).alias("blocks"),
                    F.when(F.col("cell") < _DEEPEST, F.slice(widest, 1, _CUTS)).otherwise(F.array()).alias("cuts")))


def _cut(rows: DataFrame, large: DataFrame, reach: float) -> DataFrame:
    """Move vectors to the sides of their cell's cuts, those within half of ``reach`` to both.

    ``seen`` has a bit per cut: whether a vector on the second side is on the first one, too.
    """
    columns = rows.columns
    rows = rows.join(large.select(*_CELL, "cuts"), _CELL, "left")
    for number in range(_CUTS):
        cut = F.get("cuts", F.lit(number))
        offset = F.get("places", cut["axis"]) - cut["at"]
        cell, seen, first = F.col("cell") * 2, F.col("seen") * 2, offset <= reach / 2

        def side(cell: Column, seen: Column) -> Column:
            return F.struct(cell.alias("cell"), seen.alias("seen"))

        sides = F.when(cut.isNull(), F.array(side(F.col("cell"), F.col("seen")))).otherwise(F.array_compact(F.array(
            F.when(first, side(cell, seen)), F.when(offset > -reach / 2, side(cell + 1, seen + first.cast("long"))))))
        others = [c for c in rows.columns if c not in ("cell", "seen")]
        rows = rows.select(*others, F.explode(sides).alias("side")).select(*others, "side.cell", "side.seen")
    return rows.select(*columns)


def _compare(least: float, recall: float):
    spread = sqrt(2 - 2 * least)     # distance of unit vectors at the smallest cosine
    asked = needed_collisions(recall)

    def apply(pair: pd.DataFrame) -> pd.DataFrame:
        units = _units(pair.embedding)
        places = np.stack(pair.places)
        ids, copies, side, seen = (pair[c].to_numpy() for c in ("rep", "copies", "side", "seen"))
        # A block paired with itself has one side only.
        queries = np.flatnonzero(side == 0)
        others = np.flatnonzero(side == 1) if (side == 1).any() else queries
        found = []
        for start in range(0, len(queries), _QUERIES):
            mine = queries[start:start + _QUERIES]
            hits = np.zeros((len(mine), len(others)), np.int8)
            for axis in range(PROJECTIONS):
                hits += np.abs(places[mine, axis, None] - places[None, others, axis]) <= WINDOW * spread
            query, other = np.nonzero(hits >= asked)
            query, other = mine[query], others[other]
            # Pairs that are on both sides of a cut count on the first.
            once = ((query < other) | (side[other] == 1)) & (seen[query] & seen[other] == 0)
            query, other = query[once], other[once]
            for at in range(0, len(query), _VERIFIED):
                q, o = query[at:at + _VERIFIED], other[at:at + _VERIFIED]
                linked = (units[q] * units[o]).sum(axis=1) >= least
                found.append((q[linked], o[linked]))
        query = np.concatenate([q for q, _ in found]) if found else np.empty(0, int)
        other = np.concatenate([o for _, o in found]) if found else np.empty(0, int)
        links = np.bincount(query, copies[other], len(ids)) + np.bincount(other, copies[query], len(ids))
        low = ids.copy()
        while True:     # every vector takes over the smallest id among its links until none changes
            before = low.copy()
            np.minimum.at(low, query, low[other])
            np.minimum.at(low, other, low[query])
            if (low == before).all():
                break
        some = links > 0
        return pd.DataFrame({"rep": ids[some], "links": links[some].astype(np.int64), "low": low[some]})

    return apply


def embedding_links(vectors: DataFrame, least: float = 0.98, recall: float = 0.9999,
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``least``.

    ``vectors`` has unique ``vec_id``, ``embedding`` (array of numbers) and
    ``label``.  The result has one row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable by
    links) and ``kept`` (whether that is this vector).  Vectors without a label,
    null or zero vectors and those with null or non-finite components are linked
    with nothing, and so are vectors of different lengths.

    Equal vectors are compared once and counted with their number of copies.
    ``cell_rows`` bounds the vectors that are compared with each other in one go.
    """
    all_rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"),
                              share(vectors.sparkSession, "vec_id").alias("share"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = (all_rows.where(usable).groupBy("label", "embedding")
               .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                    F.collect_set("share").alias("shares")))
    placed = classes.select("*", F.size("embedding").alias("size"), _projections("embedding").alias("places")).checkpoint()

    reach = REACH * sqrt(2 - 2 * least)
    rows = placed.select("label", "size", "rep", "copies", "embedding", "places",
                         F.lit(1).cast("long").alias("cell"), F.lit(0).cast("long").alias("seen"))
    while True:
        large = _large_cells(rows, reach, cell_rows).checkpoint()
        if large.where(F.size("cuts") > 0).isEmpty():
            break
        rows = _cut(rows, large, reach).checkpoint()

    # Every two blocks of a cell meet once; most cells are a single block.
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    rows = (rows.join(large.drop("cuts"), _CELL, "left")
            .withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    one = F.least("block", "other")
    met = rows.select(*_CELL, "rep", "copies", "embedding", "places", "seen", one.alias("one"),
                      F.greatest("block", "other").alias("two"), (F.col("block") != one).cast("int").alias("side"))
    found = (met.groupBy(*_CELL, "one", "two")
             .applyInPandas(_compare(least, recall), "rep long, links long, low long").checkpoint())

    components = connected_components(found, "rep", "low")
    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (placed.select("label", "embedding", "rep", "copies", "shares").join(linked, "rep", "left")
             .join(components.withColumnRenamed("node", "rep"), "rep", "left")
             .select(F.col("label").alias("of"), F.col("embedding").alias("vector"), "copies",
                     F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "rep").alias("component"),
                     F.explode("shares").alias("part")))
    result = all_rows.join(known, usable & (F.col("label") == F.col("of")) & (F.col("embedding") == F.col("vector"))
                           & (F.col("share") == F.col("part")), "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
