"""Packing: fills against exhaustive search, and whole documents read back from their windows."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm import packing, queries


def test_closest_fill_equals_trying_all_choices():
    draw = random.Random(3)
    for _ in range(300):
        capacity = draw.randint(4, 40)
        counts = Counter({draw.randint(1, capacity): draw.randint(1, 4) for _ in range(draw.randint(1, 5))})
        longest = max(counts)
        best = max(total for taken in product(*[range(k + 1) for k in counts.values()])
                   if (total := sum(n * t for n, t in zip(counts, taken))) <= capacity
                   and taken[list(counts).index(longest)])
        fill = packing.closest_fill(counts, capacity)
        assert sum(n * k for n, k in fill.items()) == best and fill[longest] and fill <= counts


def test_windows_hold_every_token_once_without_padding():
    draw = random.Random(4)
    for lengths in ([], [1], [7], [600] * 50, [1023] * 9, [draw.randint(1, 1023) for _ in range(500)],
                    [draw.randint(1, 400) for _ in range(2000)]):
        windows = packing.pack_lengths(lengths, 1024)
        sizes = [sum(n for _, _, n in w) for w in windows]
        assert all(s == 1024 or s & (s - 1) == 0 for s in sizes) and len([s for s in sizes if s < 1024]) <= 10
        pieces = sorted(p for w in windows for p in w)
        ends = Counter()
        for i, start, n in pieces:
            assert start == ends[i] and n > 0
            ends[i] += n
        assert ends == Counter(dict(enumerate(lengths)))
    cut = len(pieces) - len(lengths)
    assert cut < 20         # nearly all documents stay whole


def test_documents_read_back_from_their_windows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [None, "", " ", "one", "one", "<|endoftext|> it's", "语言 ê 12 " * 3000] + [f"w{i} " * i for i in range(60)]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, ids string")
    rank_file = queries.rank_file()
    pieces = packing.packed_documents(docs.repartition(3), rank_file).orderBy("doc_id", "start").collect()
    found: dict[int, list[int]] = {i: [] for i in range(len(texts))}
    places = []
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found[p.doc_id]) and p.length == len(ids)
        found[p.doc_id] += ids
        places.append((p.sequence_id, p.offset, p.length))
    for i, text in enumerate(texts):
        assert found[i] == plain.encode(text or "", add_special_tokens=False).ids + [0]
    sizes = Counter()
    for window, offset, length in sorted(places):
        assert offset == sizes[window]
        sizes[window] += length
    assert all(s <= 1024 and s & (s - 1) == 0 for s in sizes.values())
    assert packing.packed_documents(docs.limit(0), rank_file).count() == 0


def test_checksums_cover_the_ids_of_each_piece(spark):
    from zlib import crc32

    rows = queries.packed_pieces(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    pieces = packing.packed_documents(queries.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
                                                   "documents"), queries.rank_file())
    expected = {(p.doc_id, p.start): crc32(p.ids) for p in pieces.select("doc_id", "start", "ids").collect()}
    assert {(r.doc_id, r.start): r.ids_crc32 for r in rows.collect()} == expected
    assert rows.agg(F.sum("length")).first()[0] == rows.dropDuplicates(["doc_id"]).agg(F.sum("doc_tokens")).first()[0]
