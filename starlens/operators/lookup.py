"""Looking up dimension attributes for fact rows, and aggregating by them.

The fact table is large and one key can hold a large share of its lines (a
guest checkout account, a core catalogue).  Dimensions are far smaller but grow
with the business.  Every lookup has one plan, whatever the sizes: the fact is
first reduced to one row per key, and only those rows are joined to the
dimension, so no key can skew that join.  Which join Spark runs is left to
adaptive execution, which knows the real sizes.

Distinct counts cannot be merged over keys.  For them each line is first
tagged with its key if the dimension knows it (adaptive execution splits the
partitions of hot keys), so that all unknown keys are one member.  Then the pairs
of member and value are dealt to many tasks before any of them is gathered, each
task reduces its share to one row per pair, and these are counted per member
before attributes are attached.

Semantics follow a left join from the fact: every fact line is matched to
each dimension row with an equal, non-NULL key (a key on two dimension rows
counts the line twice) and unmatched lines get NULL attributes, so all
unknown keys merge into one NULL member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIM_KEY = "__dim_key"
_FACT_KEY = "__fact_key"
_KNOWN_KEY = "__known_key"

# Tasks that share the pairs of members and values.  Up to this number (``spark.shuffle.sort.bypassMergeThreshold``)
# Spark writes rows straight to their partitions; beyond it, a task would hold all its rows to sort them first.
PAIR_TASKS = 200


def _is_column(c: Column, name: str) -> bool:
    """True when ``c`` is the plain column ``name``."""
    return str(c) == str(F.col(name))


def _named(columns: Sequence[str] | Mapping[str, Column] | None) -> dict[str, Column]:
    if columns is None:
        return {}
    if isinstance(columns, Mapping):
        return dict(columns)
    return {name: F.col(name) for name in columns}


@dataclass(frozen=True)
class Measure:
    """An aggregate over fact lines: ``kind`` of ``expr``, output as ``name``.

    kinds: ``sum``, ``min``, ``max``, ``count`` (non-NULL values) and
    ``count_distinct`` (exact, non-NULL values).
    """

    name: str
    kind: str
    expr: Column

    @property
    def additive(self) -> bool:
        return self.kind != "count_distinct"

    def over_lines(self, c: Column) -> Column:
        fn = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count,
              "count_distinct": F.count_distinct}[self.kind]
        return fn(c).alias(self.name)

    def merge(self, c: Column) -> Column:
        """Combine per-key partial results of ``over_lines``.

        A distinct count belongs to one key, so repeated dimension rows repeat it.
        """
        fn = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.sum, "count_distinct": F.max}[self.kind]
        return fn(c).alias(self.name)


def measure(name: str, kind: str, expr: Column | str) -> Measure:
    return Measure(name, kind, F.col(expr) if isinstance(expr, str) else expr)


def attach(fact: DataFrame, dim: DataFrame, key: str,
           attributes: Sequence[str] | Mapping[str, Column]) -> DataFrame:
    """Left-join dimension attributes onto fact rows by ``key``.

    The fact's own ``key`` column is kept; ``attributes`` (names or
    expressions over the dimension) are added, NULL for unmatched rows.
    A dimension too large to broadcast can carry the hint ``shuffle_hash``: tasks
    then hold their part of the dimension and let the fact rows pass unsorted, so
    a key with very many of them takes no memory.
    """
    attrs = _named(attributes)
    dims = dim.select(F.col(key).alias(_DIM_KEY), *[c.alias(n) for n, c in attrs.items()])
    return fact.join(dims, fact[key] == dims[_DIM_KEY], "left").drop(_DIM_KEY)


def _per_member(lines: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]) -> DataFrame:
    """One row per group ``by`` with all ``measures`` (by their input column), distinct counts included.

    Each line gives one row for every distinct count; the first of them also
    carries the inputs of the other measures.  These rows are dealt to tasks by
    group and value, which spreads a group with very many lines.
    """
    types = {f.name: f.dataType for f in lines.schema.fields}
    distinct = [n for n, m in measures.items() if not m.additive]
    rows = [F.struct(*[(F.col(n) if n == value or (m.additive and value == distinct[0]) else F.lit(None).cast(types[n]))
                       .alias(n) for n, m in measures.items()]) for value in distinct]
    pairs = lines.select(*by, F.inline(F.array(*rows))).repartition(PAIR_TASKS, *by, *distinct)
    additive = [m.over_lines(F.col(n)).alias(n) for n, m in measures.items() if m.additive]
    pairs = pairs.groupBy(*by, *distinct).agg(*additive) if additive else pairs.distinct()
    return pairs.groupBy(*by).agg(
        *[(m.merge(F.col(n)) if m.additive else F.count(n)).alias(n) for n, m in measures.items()])


def aggregate_by_dimension(fact: DataFrame, dim: DataFrame, key: str,
                           attributes: Sequence[str] | Mapping[str, Column],
                           measures: Sequence[Measure],
                           fact_groups: Sequence[str] | Mapping[str, Column] | None = None) -> DataFrame:
    """Group fact lines by dimension attributes (and optional fact-side groups).

    ``attributes`` are names or expressions over ``dim``; naming ``key`` among
    them yields the dimension's key, NULL for every unmatched line.
    ``fact_groups`` are names or expressions over ``fact`` (a year, say).
    The result has one row per distinct group of the left join, with the
    group columns followed by one column per measure.
    """
    attrs = _named(attributes)
    groups = _named(fact_groups)
    dims = dim.select(F.col(key).alias(_DIM_KEY), *[c.alias(n) for n, c in attrs.items()])
    inputs = {f"__m{i}": m.expr for i, m in enumerate(measures)}
    lines = fact.select(F.col(key).alias(_FACT_KEY), *[c.alias(n) for n, c in groups.items()],
                        *[c.alias(n) for n, c in inputs.items()])
    additive = all(m.additive for m in measures)

    if not additive and not (key in attrs and _is_column(attrs[key], key)):
        # Distinct counts over groups that merge several keys need the lines themselves.
        joined = lines.join(dims, lines[_FACT_KEY] == dims[_DIM_KEY], "left")
        return joined.groupBy(*groups, *attrs).agg(*[m.over_lines(F.col(n)) for n, m in zip(inputs, measures)])

    if not additive:
        known = dim.where(F.col(key).isNotNull()).select(F.col(key).alias(_KNOWN_KEY)).distinct()
        tagged = lines.join(known, lines[_FACT_KEY] == known[_KNOWN_KEY], "left")
        lines = tagged.drop(_FACT_KEY).withColumnRenamed(_KNOWN_KEY, _FACT_KEY)
        per_key = _per_member(lines, [_FACT_KEY, *groups], dict(zip(inputs, measures)))
    else:
        per_key = lines.groupBy(_FACT_KEY, *groups).agg(
            *[m.over_lines(F.col(n)).alias(n) for n, m in zip(inputs, measures)])
    joined = per_key.join(dims, per_key[_FACT_KEY] == dims[_DIM_KEY], "left")
    return joined.groupBy(*groups, *attrs).agg(*[m.merge(F.col(n)) for n, m in zip(inputs, measures)])
