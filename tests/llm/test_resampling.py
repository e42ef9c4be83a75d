"""Importance resampling against a plain computation over whole texts."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from starlens.llm import queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, target, percent=10, longest=1, buckets=10000, least=20, seed=2024):
    def found(text):
        words = WORD.findall((text or "").translate(LOWER))
        return words, [crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus = Counter(b for _, t in docs for b in found(t)[1])
    wanted = Counter(b for t in target for b in found(t)[1])
    all_s, all_t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        words, runs = found(text)
        gain = [floor(1000 * log((wanted[b] + 1) * (all_s + buckets) / ((corpus[b] + 1) * (all_t + buckets))))
                for b in runs]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(runs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), len(words)])
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_whole_table_equals_plain_computation(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    target = [r.text for r in queries.read(spark, folder, "benchmark").collect()]
    got = sorted(map(tuple, queries.benchmark_like_documents(spark, folder).collect()), key=lambda r: r[0])
    assert got == plain(docs, target)


@pytest.mark.parametrize("longest,percent", [(1, 50), (3, 35), (2, 0), (1, 100)])
def test_odd_texts_longer_runs_and_empty_tables(spark, longest, percent):
    texts = [None, "", " .!", "Ünï 12a-B", "a b " * 3000] + [f"w{i % 7} x{i} É b" * (i % 9) for i in range(80)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, rank int, weight string")
    target = spark.createDataFrame([("w1 x3",), (None,), ("b",)], "text string")
    found = resampling.resampled(docs, target, percent, longest, buckets=50, least_words=5)
    got = sorted(map(tuple, found.collect()), key=lambda r: r[0])
    assert got == plain(list(enumerate(texts)), ["w1 x3", None, "b"], percent, longest, 50, 5)
    assert resampling.resampled(docs.limit(0), target).count() == 0
    assert resampling.resampled(docs, target.limit(0), percent).count() == len(texts)


def test_repeated_rows_are_drawn_up_to_the_number_asked_for(spark):
    docs = spark.range(1).crossJoin(spark.range(40).toDF("copy")).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    found = resampling.resampled(docs, docs, percent=25, least_words=1)
    assert sorted(r.rank for r in found.where("rank is not null").collect()) == list(range(1, 11))
    assert found.count() == 40


def test_selection_finds_every_place(spark):
    values = [(v // 3 if v % 10 else None, v) for v in range(300)]     # ties and nulls
    rows = spark.createDataFrame(values, "a long, b long").checkpoint()
    ordered = sorted(values, key=lambda r: (r[0] is not None, r[0], r[1]))
    for k in (1, 2, 30, 31, 157, 300):
        assert resampling.smallest(rows, F.struct("a", "b"), k) == ordered[k - 1]
    assert resampling.smallest(rows, F.struct("a", "b"), 0) is None
