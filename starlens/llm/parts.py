"""Dealing packed arrays of hashed items to tasks.

Items such as words or windows are far smaller than a Spark row.  They travel as
arrays: a row holds the items of one batch that belong to one part of the hash
range.  A task handles its parts one after another, and their number follows the
size of the texts, so the memory for a part stays the same however large the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.words import runs, seeded

MOST_BITS = 16
PART_BYTES = 8_000_000


def part_bits(texts: DataFrame) -> int:
    """Number of leading hash bits that name a part of the items in ``text``.

    There are about as many parts as shuffle partitions, and more if a part would
    have the items of more than ``PART_BYTES`` of text.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_BITS, max(1, partitions.bit_length() - 1, (size // PART_BYTES).bit_length()))


def share(spark: SparkSession, column: str) -> Column:
    """One of as many shares as shuffle partitions, by a hash of ``column``.

    Rows with a very frequent key are joined by key and share, so that they spread over tasks;
    the other side has a row for each share that its key occurs in (``collect_set``, ``explode``).
    """
    return F.pmod(F.xxhash64(column), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))


def part_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def part_of_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Parts for rows that are to meet by an integer id."""
    return part_of(seeded(ids.astype(np.int64).view(np.uint64), 3), bits)


def pack(parts: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A row per part with the bytes of its items; items of a part keep their order."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    columns = {name: values[order] for name, values in columns.items()}
    rows = [(parts[a], *[v[a:b].tobytes() for v in columns.values()]) for a, b in zip(*runs(parts))]
    return pd.DataFrame(rows, columns=["part", *columns])


def unpack(rows: pd.DataFrame, **types: type) -> list[np.ndarray]:
    """The items of all rows together, one array per named column."""
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in types.items()]
