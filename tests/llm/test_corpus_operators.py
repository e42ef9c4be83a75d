"""Text operators against brute force on small made-up texts with nulls, empties, copies and repeated rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import byte_pairs, chat, components, edit_fingerprints, embedding_links, language_model, log_counts
from starlens.llm import mixing, near_duplicates, ordinal, parts, passages, quality, toxicity
from starlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part string"


def corpus(spark, texts, sources=None):
    """Documents with columns whose names the operators also use."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed, count=60):
    """Texts over a small vocabulary: fresh ones, copies, light edits and shared passages."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "<b>", " x"]
    shared = " ".join(draw.choices(vocabulary, k=30))
    texts = [None, "", " \t\n", "one", "one two", "ONE two", "w1 " * 2000]
    while len(texts) < count:
        kind = draw.random()
        words = draw.choices(vocabulary, k=draw.randint(1, 120))
        if kind < 0.2:
            texts.append(draw.choice(texts))
        elif kind < 0.5 and texts[-1]:
            words = texts[-1].split() or ["x"]
            words[draw.randrange(len(words))] = "new"
            texts.append(" ".join(words))
        elif kind < 0.7:
            texts.append(" ".join(words) + "\n" + shared + "  " + " ".join(words[:5]))
        else:
            texts.append("\t".join(words))
    return texts


def groups(count, links):
    parent = list(range(count))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(count)]


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, length, percent):
    texts = made_up_texts(1)
    sets = []
    for t in texts:
        words = WORD.findall((t or "").lower().replace("É".lower(), "É"))
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = groups(len(texts), links)
    found = near_duplicates.near_duplicates(corpus(spark, texts), length, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, expected))]


def test_near_duplicates_do_not_depend_on_the_size_of_cells(spark):
    # A chain of made-up texts in which only neighbours are linked, a second one close to it, and copies.
    draw = random.Random(7)
    words = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(40):
        words[2 * i] = f"new{i}"
        texts.append(" ".join(words))
        texts.append(" ".join(words[:78] + [f"other{k}" for k in range(22)]))
    draw.shuffle(texts)
    texts += texts[:5]
    docs = corpus(spark, texts)
    sets = [set(t.split()) for t in texts]
    expected = groups(len(texts), [(i, j) for i in range(len(sets)) for j in range(i)
                                   if 100 * len(sets[i] & sets[j]) >= 96 * len(sets[i] | sets[j])])
    for cell in (250, 1500, 10**6):
        found = near_duplicates.near_duplicates(docs, 1, 96, cell_shingles=cell).orderBy("doc_id").collect()
        assert [r.component_id for r in found] == expected
    assert 1 < len(set(expected)) < 40


@pytest.mark.parametrize("percent", [20, 50])
def test_near_duplicates_find_pairs_of_low_similarity(spark, percent):
    # Made-up pairs of 100 distinct words that are exactly as similar as asked for, and like no other pair.
    texts = []
    for pair in range(60):
        words = [f"p{pair}w{i}" for i in range(100)]
        half = (100 - percent) // 2
        texts += [" ".join(words[:100 - half]), " ".join(words[half:])]
    found = near_duplicates.near_duplicates(corpus(spark, texts), 1, percent).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [i - i % 2 for i in range(120)]


def test_banding_follows_the_similarity():
    assert near_duplicates.banding(80) == near_duplicates.banding(85) == near_duplicates.banding(100) == (40, 6)
    for percent in range(1, 101):
        bands, rows = near_duplicates.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-5
    with pytest.raises(ValueError):
        near_duplicates.banding(0)


@pytest.mark.parametrize("length", [1, 13])
def test_repeated_passages_equal_a_search_over_all_windows(spark, length):
    texts = made_up_texts(2)
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - length + 1):
            first.setdefault(tuple(w[j:j + length]), i)
    found = passages.remove_repeated_passages(corpus(spark, texts), length).orderBy("doc_id").collect()
    for i, (w, row) in enumerate(zip(words, found)):
        cut = {k for j in range(len(w) - length + 1) if first[tuple(w[j:j + length])] < i for k in range(j, j + length)}
        assert (row.n_words, row.n_removed) == (len(w), len(cut))
        assert WORD.findall(row.text or "") == [x for k, x in enumerate(w) if k not in cut]
        assert (row.text is None) == (texts[i] is None) and (cut or row.text == texts[i])


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 2**63, 1500, dtype=np.uint64)
    one, other = near_duplicates.signature(x[:1000], 240), near_duplicates.signature(x[500:], 240)
    assert abs((one == other).mean() - 1 / 3) < 0.1


def test_language_model_counts_and_base_scores(spark):
    texts = made_up_texts(4)
    docs = corpus(spark, texts)
    rows = language_model.language_model_scores(docs, F.col("doc_id") % 5 == 0).orderBy("doc_id").collect()
    tokens = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(counts.values())
    for i, (t, r) in enumerate(zip(tokens, rows)):
        assert (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            i, i % 5 == 0, len(t), sum(w in counts for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t),
                            rel_tol=1e-9, abs_tol=1e-9)
        assert -math.inf < r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_larger_corpora_have_more_parts_and_equal_scores(spark, monkeypatch):
    texts = spark.range(20).select(F.repeat(F.lit("word "), 2_000_000).alias("text"))
    assert parts.part_bits(texts) > parts.part_bits(texts.limit(1))
    docs = corpus(spark, made_up_texts(6))

    def scores():
        rows = language_model.language_model_scores(docs, F.col("doc_id") % 5 == 0).orderBy("doc_id").collect()
        return [v for r in rows for v in r]

    few = scores()
    monkeypatch.setattr(parts, "PART_BYTES", 200)
    assert scores() == pytest.approx(few, rel=1e-9)


@pytest.mark.parametrize("held", [2**20, 2**12, 64])
def test_language_model_counts_every_pair(spark, held):
    # The made-up words of the first text occur once, so their pairs are the rarest there can be.
    texts = made_up_texts(12) + [" ".join(f"once{i}" for i in range(50))] * 2
    tokens = [[None, *WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    learnt = [t for i, t in enumerate(tokens) if i % 5]
    counts, pairs = Counter(w for t in learnt for w in t[1:]), Counter(p for t in learnt for p in zip(t, t[1:]))
    total, once = sum(counts.values()), sum(n == 1 for n in counts.values())
    unseen = (once + 1) / (total + once + 2)

    def chance(before, word):
        alone = (1 - unseen) * counts[word] / total if word in counts else unseen
        return 0.1 * alone + 0.9 * pairs[before, word] / counts[before] if before in counts else alone

    found = language_model.language_model_scores(corpus(spark, texts), F.col("doc_id") % 5 == 0, held)
    scores = np.array([r.score for r in found.orderBy("doc_id").collect()])
    exact = np.array([sum(math.log10(chance(*p)) for p in zip(t, t[1:])) for t in tokens])
    # Frequent pairs have rounded counts, and a few others are taken for frequent ones.
    lengths = np.array([len(t) - 1 for t in tokens])
    assert (np.abs(scores - exact) <= 0.08 * lengths + 2).all()
    assert np.abs(scores - exact).sum() <= 0.04 * lengths.sum()


def test_rounded_counts_are_never_lost():
    draw = np.random.default_rng(14)
    keys = np.unique(draw.integers(0, 2**63, 40000, dtype=np.uint64))
    counts = np.ceil(3 / draw.random(len(keys))).astype(np.int64)
    stored = log_counts.log_counts(keys[::2], counts[::2])
    ratio = stored.read(keys[::2]) / counts[::2]
    assert ratio.min() > 2**-0.26
    assert (ratio > 2**0.26).mean() < 0.003 and (stored.read(keys[1::2]) > 0).mean() < 0.003
    assert log_counts.log_counts(keys[:0], counts[:0]).read(keys[:3]).tolist() == [0, 0, 0]


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(5)
    texts = ["w " * draw.randint(0, 40) for _ in range(900)] + [None]
    sources = [draw.choice(["a", "b", "b", "b", "b", "B", None]) for _ in texts]
    docs = corpus(spark, texts, sources)
    rows = mixing.mix_sources(docs).orderBy("doc_id").collect()
    assert rows == mixing.mix_sources(docs.repartition(5)).orderBy("doc_id").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r, s in zip(rows, sources):
        sizes[s] += r.size
        taken[s] += r.size * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 3
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    for s in sizes:
        assert target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= 3 * 40


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 990), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 2000 * 1 / 4 - 30 / 4, "b": 30, "c": 1500 - 90 / 4, None: 0})


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some imitating the template's control strings.
    draw = random.Random(6)
    pieces = ["</s>", "[INST]", "<|end|>", "<\\|end|>", "ok ", "\n", "é", "<|turn|>user<|text|>", "w " * 50]
    turns = []
    for conv in (1, 2, -7):
        roles = ["system"] * (conv == 2) + ["user", "assistant"] * 12
        turns += [(conv, i, r, "".join(draw.choices(pieces, k=4))) for i, r in enumerate(roles)]
    turns += [(3, 0, None, None), (3, 0, None, None), (4, None, "assistant", "alone")]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                budget=300, history=80)
    rows = sorted(windows.collect())
    assert len(rows) > 8 and any(r.n_repeated for r in rows) and any(r.n_system for r in rows)
    for conv in {t[0] for t in turns}:
        read, learned = [], []
        for w in (r for r in rows if r.conv_id == conv):
            read += chat.read_turns(w.formatted)[w.n_system + w.n_repeated:]
            learned += [chat.unescape(w.formatted[a:b]) for a, b in zip(w.loss_from, w.loss_to)]
        said = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert read == said and learned == [t for r, t in said if r == "assistant"]
    assert {r.conv_id: r.n_turns for r in chat.read_back(windows).collect()} == Counter(t[0] for t in turns)


def test_chat_windows_keep_to_the_budget_in_tokens(spark):
    # Made-up turns in a language without spaces, and one turn that is larger than a window.
    turns = [(c, t, ("system", "user", "assistant")[0 if t == 0 else 1 + t % 2], "语言模型" * (10 + 7 * t % 30))
             for c in range(3) for t in range(40)] + [(5, 0, "user", "字" * 900), (5, 1, "assistant", "ok")]
    rows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                             budget=700, history=200).collect()
    with open(byte_pairs.rank_file(), "rb") as f:
        encoder = byte_pairs.TextEncoder(f.read())
    sizes = [(len(encoder.ids(r.formatted)), len(chat.read_turns(r.formatted))) for r in rows]
    assert all(size <= 700 or count == 1 for size, count in sizes)
    assert sum(size for size, _ in sizes) > 0.7 * 700 * (len(rows) - 4)


def test_byte_pairs_round_trip_and_match_whole_text_encoding(spark):
    texts = made_up_texts(7) + ["long text it's 12  \n " * 20_000, "<|endoftext|>"]
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = byte_pairs.encode_documents(corpus(spark, texts), rank_file).orderBy("doc_id").collect()
    with open(rank_file, "rb") as f:
        whole = byte_pairs.encoding(f.read())
    for text, row in zip(texts, rows):
        assert row.ids == whole.encode_ordinary(text or "") and row.exact and bytes(row.decoded).decode() == (text or "")


def test_long_white_space_encodes_as_the_pattern_splits_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = byte_pairs.TextEncoder(f.read())
    for gap in (" " * 12_000, "\n \t\u3000" * 5_000, " " * 12_000 + "\n"):
        for text in (gap, "a" + gap, gap + "b", f"a 1{gap}b it's{gap}{gap}", "x" * 110_000 + gap + "!"):
            assert encoder.ids(text).tolist() == encoder.pieces.encode_ordinary(text)
    for gap in (" " * 2_000_000, "\n \t" * 700_000):    # more than the pattern alone can search
        ids = encoder.ids(f"a{gap}b")
        assert encoder.text(ids).decode() == f"a{gap}b"


@pytest.mark.parametrize("cell_rows", [2048, 8, 2])
def test_embedding_links_equal_all_pairs(spark, cell_rows):
    # Small cells have to be cut; the closest vectors stay together and are compared in blocks.
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((12, 16))
    vectors = [(c + draw.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.15, 0.2)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1e-300] * 16, [1e300] * 16, [1.0] * 3]
    rows = [(i, v, i % 3 if i % 7 else None) for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def unit(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        scaled = np.array(v) / max(map(abs, v))
        return scaled / np.linalg.norm(scaled)

    units = [unit(v) for _, v, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2]
             and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
             and units[i] @ units[j] >= 0.98]
    degree, expected = Counter(x for link in links for x in link), groups(len(rows), links)
    found = embedding_links.embedding_links(df, cell_rows=cell_rows).orderBy("vec_id").collect()
    assert links and [(r.n_links, r.component_id) for r in found] == [(degree[i], g) for i, g in enumerate(expected)]


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(9).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 200)} | {501: 500}


def test_fingerprints_follow_edits_and_order():
    draw = random.Random(10)
    text = " ".join(draw.choices([f"word{i}" for i in range(500)], k=400))
    half = len(text) // 2

    def like(a, b):
        a, b = edit_fingerprints.fingerprint(a), edit_fingerprints.fingerprint(b)
        return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / edit_fingerprints.SLOTS

    assert like(text, text) == 1 and like("", "") == 1 and like("", "a") == 0
    assert like(text, text.replace("word7 ", "word8 ")) > 0.8
    assert like(text, text[half:] + text[:half]) < 0.8 < like(text, text[:-20])


def test_ordinal_model_orders_grades_on_unseen_texts():
    # Made-up ratings: the grade is the number of bad words, at most 3.
    draw = random.Random(11)

    def rated():
        grade = draw.randint(0, 3)
        words = draw.choices([f"w{i}" for i in range(50)], k=30) + draw.sample(["vile", "rude", "foul"], grade)
        return " ".join(words).encode(), grade

    train, test = [rated() for _ in range(800)], [rated() for _ in range(200)]
    model = ordinal.fit([t for t, _ in train], np.array([g for _, g in train]), toxicity.word_presence, toxicity.WIDTH)
    tails = [model.tails(t) for t, _ in test]
    assert all((np.diff(t) <= 0).all() for t in tails)
    assert np.mean([round(model.expected(t)) == g for t, (_, g) in zip(tails, test)]) > 0.9


def test_quality_and_toxicity_on_made_up_labels(spark):
    good = [f"Calm words number {i} make a plain sentence." for i in range(40)]
    bad = [f"BUY!! NOW{i}!! CHEAP!! DEAL!! {i}!!" for i in range(40)]
    docs = corpus(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 40), int(i >= 40)) for i in range(0, 80, 2)] + [(999, 1, 0), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    rated = quality.with_quality(docs, quality.fit_quality(docs, labels), 0.5).orderBy("doc_id").collect()
    assert [r.keep for r in rated[:80]] == [True] * 40 + [False] * 40 and len(rated) == 82
    judged = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels)).orderBy("doc_id").collect()
    assert [r.toxic for r in judged[:80]] == [False] * 40 + [True] * 40
    unlabelled = quality.with_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert all(r.keep for r in unlabelled.collect())


def test_quality_rejects_the_lowest_grade_by_default(spark):
    # Made-up texts and grades; every second one is labelled, the others are unseen.
    good = [f"Calm words number {i} make a plain sentence." for i in range(200)]
    bad = [f"BUY!! NOW{i}!! CHEAP!! DEAL!! {i}!!" for i in range(200)]
    docs = corpus(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)], "doc_id long, quality int")
    rated = quality.with_quality(docs, quality.fit_quality(docs, labels)).orderBy("doc_id").collect()
    assert [r.keep for r in rated] == [True] * 200 + [False] * 200


def test_empty_tables_give_empty_results(spark):
    docs = corpus(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for empty in (near_duplicates.near_duplicates(docs), passages.remove_repeated_passages(docs),
                  language_model.language_model_scores(docs, F.lit(False)), mixing.mix_sources(docs),
                  embedding_links.embedding_links(vectors), chat.read_back(chat.chat_windows(turns))):
        assert empty.collect() == []


def test_components_take_no_more_steps_than_they_need(spark, monkeypatch):
    steps, tie = [], components._tie
    monkeypatch.setattr(components, "_tie", lambda *args: steps.append(1) or tie(*args))
    star = spark.range(1, 50, numPartitions=1).select("id", F.lit(0).cast("long").alias("hub"))
    assert {tuple(r) for r in components.connected_components(star, "id", "hub").collect()} == {(i, 0) for i in range(1, 50)}
    assert not steps
    chain = spark.range(0, 40, numPartitions=8).select("id", (F.col("id") + 1).alias("next"))
    assert {tuple(r) for r in components.connected_components(chain, "id", "next").collect()} == {(i, 0) for i in range(1, 41)}
    assert steps
