"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. Every document's set of word shingles gets a SuperMinHash signature: each
   shingle ranks all slots by a random permutation of its own, so the slots are
   correlated and vary less than independent hashes, and most shingles need only
   their first few ranks.
2. Equal sets are one class; only one document of each goes on.
3. Signatures are cut into bands; classes that agree in a band are candidates.
   Each is tied to the smallest of its band, never to every other.
4. Classes that hang together by candidate ties are dealt over cells of bounded
   size.  One task per cell decides by full shingle sets which are linked, and
   connected components of the links are the groups.
5. Ties too large for two cells get a second pass: documents that share a band
   with another group meet all such documents of it, again cell by cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.components import connected_components
from starlens.llm.parts import share
from starlens.llm.words import chunks, mix, runs, seeded, window_hashes, word_hashes

# Signatures have 240 slots, cut into bands of at most 6; a linked pair shares no band with a chance of 1e-5 at most.
# At similarity 0.8 that takes 40 bands of 6 slots; at 0.85 they miss a pair with a chance of 6e-9.
SLOTS = 240
MOST_ROWS = 6
MISSED = 1e-5

# Shingles of the documents dealt to one cell, about 100 MB while they are compared.
CELL_SHINGLES = 2_000_000

_BLOCK = 1 << 15   # shingles ranked at a time


def shingle_sets(texts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``length`` words, letter case A-Z ignored.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    hashes, counts = word_hashes(t.lower() for t in texts)
    for end, n in zip(np.cumsum(counts), counts):
        yield np.unique(window_hashes(hashes[end - n:end], min(length, n))) if n else hashes[:0]


def signature(shingles: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash: per slot the smallest rank that any shingle gives it, with random digits behind it.

    In step ``j`` every shingle gives rank ``j`` to the next slot of its own
    permutation.  Once every slot has a rank below ``j``, later steps cannot
    lower any and are skipped.
    """
    out = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        block = shingles[start:start + _BLOCK]
        order = None
        rows = np.arange(len(block))
        for step in range(slots):
            if step > int(out.max()) >> 32:
                break
            draw = seeded(block, step + 1)
            chosen = step + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)).astype(np.int64)
            if order is None:
                slot = chosen
                order = np.tile(np.arange(slots, dtype=np.int16), (len(block), 1)) if len(block) else None
            else:
                slot = order[rows, chosen]
            order[rows, chosen] = order[:, step]
            np.minimum.at(out, slot, np.uint64(step << 32) | (draw >> np.uint64(32)))
    return out


def _bands(sign: np.ndarray, rows: int) -> np.ndarray:
    table = sign.reshape(-1, rows)
    key = seeded(np.arange(len(table), dtype=np.uint64), 21)
    for column in table.T:
        key = mix(key + column)
    return key.view(np.int64)


def _sketch(length: int, bands: int, rows: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in chunks(batches):
            out = []
            for doc_id, shingles in zip(part.doc_id, shingle_sets(list(part.text), length)):
                first, second = int(mix(shingles).sum()), int(seeded(shingles, 22).sum())
                keys = _bands(signature(shingles, bands * rows), rows) if len(shingles) else np.empty(0, np.int64)
                out.append((doc_id, len(shingles), first.to_bytes(8, "big") + second.to_bytes(8, "big"), keys))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "same", "bands"])

    return apply


def _link(shingles: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number per set: sets are linked if their similarity is at least ``percent`` per cent.

    A search from each group's first set compares a reached set with all sets
    not reached yet, by counting its shingles in them at once.
    """
    sizes = np.array([len(s) for s in shingles])
    flat, near = np.unique(np.concatenate(shingles), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group = np.full(len(sizes), -1)
    rest = np.arange(len(sizes))
    rest_flat, rest_starts = near, starts
    marked = np.zeros(len(flat), bool)
    number = 0
    while len(rest):
        queue = [rest[0]]
        group[rest[0]] = number
        while queue:
            at = queue.pop()
            own = near[starts[at]:starts[at] + sizes[at]]
            open_ = group[rest] < 0
            if not open_.any():
                break
            if open_.sum() * 2 <= len(rest):   # drop reached sets once they are the larger part
                rest_flat = rest_flat[np.repeat(open_, sizes[rest])]
                rest, open_ = rest[open_], np.ones(int(open_.sum()), bool)
                rest_starts = np.cumsum(sizes[rest]) - sizes[rest]
            marked[own] = True
            common = np.add.reduceat(marked[rest_flat], rest_starts, dtype=np.int64)
            marked[own] = False
            linked = rest[open_ & (100 * common >= percent * (sizes[at] + sizes[rest] - common))]
            group[linked] = number
            queue.extend(linked)
        left = group[rest] < 0
        rest_flat = rest_flat[np.repeat(left, sizes[rest])]
        rest = rest[left]
        rest_starts = np.cumsum(sizes[rest]) - sizes[rest]
        number += 1
    return group


def _verify(length: int, percent: int):
    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Ids and shingle sets of each run of rows with the same cell."""
        cell, ids, sets = None, [], []
        for part in chunks(batches):
            found = list(shingle_sets(list(part.text), length))
            for start, end in zip(*runs(part.cell.to_numpy())):
                if part.cell[start] != cell:
                    if ids:
                        yield np.array(ids), sets
                    cell, ids, sets = part.cell[start], [], []
                ids.extend(part.doc_id[start:end])
                sets.extend(found[start:end])
        if ids:
            yield np.array(ids), sets

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, sets in groups(batches):
            number = _link(sets, percent)
            least = np.full(number.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, number, ids)
            yield pd.DataFrame({"rep": ids, "group": least[number]})

    return apply


def _linked(texts: DataFrame, cells: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between documents of the same cell: ``rep`` hangs together with the cell's smallest of its ``group``.

    They are stored, so that no task runs this comparison and a later Python step side by side.
    """
    gathered = (texts.join(cells, F.col("doc_id") == F.col("node")).select("cell", "doc_id", "text")
                .repartition("cell").sortWithinPartitions("cell"))
    return gathered.mapInPandas(_verify(length, percent), "rep long, group long").where("rep <> group").checkpoint()


def _parts(shingles: Column, limit: int) -> Column:
    return F.ceil(shingles / limit)


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(parts))


def _every(parts: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)


def _first_cells(tied: DataFrame, limit: int) -> DataFrame:
    """Deal the documents of each ``tie`` over parts; those of part 0 join every part, which holds the parts together."""
    sizes = tied.groupBy(F.col("tie").alias("of")).agg(_parts(F.sum("n_shingles"), limit).alias("parts"))
    dealt = tied.join(sizes, F.col("tie") == F.col("of")).withColumn("part", _part("parts"))
    joins = F.when(F.col("part") == 0, _every("parts")).otherwise(F.array("part"))
    return dealt.select("node", "tie", "n_shingles", "parts", F.explode(joins).alias("at"))


def _second_cells(split: DataFrame, banded: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """Cells in which documents meet that share a band, but no group so far.

    All such documents of a tie are the columns of a grid, those outside its
    largest group also the rows, so every pair of different groups meets.
    """
    groups = groups.select(F.col("node").alias("grouped"), "component")
    split = (split.join(groups, F.col("node") == F.col("grouped"), "left")
             .select("node", "tie", "n_shingles", F.coalesce("component", "node").alias("group")))
    found = banded.join(split, F.col("rep") == F.col("node"))
    mixed = (found.groupBy(F.col("band").alias("shared"))
             .agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high"))
    loose = (found.join(mixed, F.col("band") == F.col("shared"))
             .select("node", "tie", "n_shingles", "group").distinct().checkpoint())
    weights = loose.groupBy("tie", "group").agg(F.sum("n_shingles").alias("weight"))
    sizes = (weights.groupBy(F.col("tie").alias("of"))
             .agg(F.sum("weight").alias("all"), F.max(F.struct("weight", "group")).alias("main"))
             .select("of", F.col("main.group").alias("main"), _parts(F.col("all"), limit).alias("columns"),
                     _parts(F.col("all") - F.col("main.weight"), limit).alias("rows")))
    loose = loose.join(sizes, F.col("tie") == F.col("of"))
    across = (loose.where(F.col("group") != F.col("main"))
              .select("node", "tie", _part("rows").alias("row"), F.explode(_every("columns")).alias("column")))
    down = loose.select("node", "tie", F.explode(_every("rows")).alias("row"), _part("columns").alias("column"))
    return across.unionByName(down).select("node", F.xxhash64("tie", "row", "column").alias("cell"))


def banding(percent: float) -> tuple[int, int]:
    """Bands and slots per band that bring together all but ``MISSED`` of the pairs of this similarity."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    for rows in range(MOST_ROWS, 0, -1):
        if (1 - (percent / 100) ** rows) ** (SLOTS // rows) <= MISSED:
            return SLOTS // rows, rows
    return math.ceil(math.log(MISSED) / math.log1p(-percent / 100)), 1


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, bands: int | None = None,
                    rows: int | None = None, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """Groups of documents whose shingle sets are linked, directly or through others.

    ``docs`` has unique ``doc_id`` and ``text``.  Two documents are linked if
    their shingles of ``length`` words have a Jaccard similarity of at least
    ``percent`` per cent.  The result has one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and
    ``kept`` (whether that is this document).  Null texts and texts without words
    have no shingles and are linked with nothing.  ``bands`` and ``rows`` cut the
    signatures; by default they follow from ``percent``, so that a linked pair is
    missed with a chance of at most 1 in 100,000.  ``cell_shingles`` bounds what
    one task compares at a time; it does not change the result.
    """
    default = banding(percent)
    bands, rows = bands or default[0], rows or default[1]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = texts.mapInPandas(_sketch(length, bands, rows),
                                 "doc_id long, n_shingles long, same binary, bands array<long>").checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("same")
               .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                    F.first("bands").alias("bands")))
    banded = classes.select("rep", F.explode("bands").alias("band"))
    lowest = (banded.groupBy(F.col("band").alias("shared"))
              .agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high"))
    pairs = (banded.join(lowest, F.col("band") == F.col("shared")).where("rep <> low")
             .select("rep", "low").distinct())
    ties = connected_components(pairs, "rep", "low").withColumnRenamed("component", "tie")
    ties = ties.unionByName(ties.select(F.col("tie").alias("node"), "tie").distinct())
    ties = ties.join(classes.select("rep", "n_shingles"), F.col("node") == F.col("rep"))

    first = _first_cells(ties.select("node", "tie", "n_shingles"), cell_shingles).checkpoint()
    links = _linked(texts, first.select("node", F.xxhash64("tie", "at").alias("cell")), length, percent)
    groups = links.select(F.col("rep").alias("node"), F.col("group").alias("component"))
    if not first.where("parts > 1").isEmpty():   # links of ties in one cell are complete already
        groups = connected_components(links, "rep", "group")
        split = first.where("parts > 2").select("node", "tie", "n_shingles").distinct()
        more = _linked(texts, _second_cells(split, banded, groups, cell_shingles), length, percent)
        links = groups.select(F.col("node").alias("rep"), F.col("component").alias("group")).unionByName(more)
        groups = connected_components(links, "rep", "group")

    # Copies of a text are spread over shares, so that no task has to take all of them.
    copies = sketches.select("doc_id", "n_shingles", "same", share(docs.sparkSession, "doc_id").alias("share"))
    known = (copies.where("n_shingles > 0").groupBy(F.col("same").alias("of"))
             .agg(F.min("doc_id").alias("rep"), F.collect_set("share").alias("shares"))
             .join(groups, F.col("rep") == F.col("node"), "left")
             .select("of", F.coalesce("component", "rep").alias("component"), F.explode("shares").alias("part")))
    component = F.coalesce("component", "doc_id")
    return (copies.join(known, (F.col("same") == F.col("of")) & (F.col("share") == F.col("part")), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
