"""Language-model scores from a log-frequency Bloom filter of word pairs and exact counts of the rest.

The chance of a word after another mixes the pair's share of the earlier word's
occurrences with the chance of the word alone.  A text's end is a token of its own
and stands before the first word of every text, so chances add up to 1, but for the rounding
below.  Words never seen in training share one chance, estimated from the words seen once.

Every pair of the training texts counts, however rare and however large the corpus.
Counts of words and pairs are unbounded in number, so only those that make up a fixed
share of all tokens are sent to every task; their number has a bound.  The pairs among
them lie in a Bloom filter with their counts rounded on a logarithmic scale, and a text
reads them by repeated membership probes.  All other
pairs are dealt by hash: a task gets every occurrence of its pairs, in training and
other texts, and so counts and scores them at once.  Pairs with a rare word go where
that word's count is; if both are rare, first to the earlier word and then to the later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.log_counts import log_counts
from starlens.llm.parts import pack, part_bits, part_of, part_of_ids, unpack
from starlens.llm.words import chunks, seeded, word_hashes

WORD_BITS = 20         # at most 2**20 words are held by every task
PAIR_BYTES = 2 * WORD_BITS // 8
COMMON = 128           # pairs held by every task have words this many times as frequent as a held word must be
PIECE = 1 << 19        # occurrences of pairs that a task counts and scores at a time
DISCOUNT = 0.1         # share of a word's followers that is left to the chance of words alone

END = np.uint64(0x2545F4914F6CDD1D)     # stands between texts among the word hashes


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by the end token, and the tokens per text."""
    hashes, counts = word_hashes(t.lower() for t in texts)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


_COUNTED = "part int, keys binary, counts binary"


def _merged(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = unpack(group, keys=np.uint64, counts=np.uint32)
    return _summed(keys, counts.astype(np.int64))


def _count_words(bits: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in chunks(batches):
            words, counts = np.unique(_tokens(part.text)[0], return_counts=True)
            yield pack(part_of(words, bits), keys=words, counts=counts.astype(np.uint32))

    return apply


def _merge_words(group: pd.DataFrame) -> pd.DataFrame:
    words, counts = _merged(group)
    return pd.DataFrame({"part": [group.part.iloc[0]], "keys": [words.tobytes()], "counts": [counts.tobytes()],
                         "words": [len(words)], "tokens": [int(counts.sum())], "once": [int((counts == 1).sum())]})


def _frequent(least: float):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch.counts):
                keys, counts = np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)
                often = counts >= least
                yield pd.DataFrame({"keys": [keys[often].tobytes()], "counts": [counts[often].tobytes()]})

    return apply


def _numbers(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each token among the frequent words, -1 for others."""
    if not len(words):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, -1)


def _pairs(numbers: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the token before each token, and the pair's key if both are frequent, else -1."""
    before = np.r_[_numbers(np.array([END]), words), numbers[:-1]]
    return before, np.where((before >= 0) & (numbers >= 0), (before << WORD_BITS) | numbers, -1)


def _count_pairs(frequent, least: float, bits: int):
    """Counts of pairs whose words both occur ``least`` times."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, word_counts = frequent.value
        for part in chunks(batches):
            numbers = _numbers(_tokens(part.text)[0], words)
            before, pairs = _pairs(numbers, words)
            both = np.flatnonzero(pairs >= 0)
            both = both[(word_counts[before[both]] >= least) & (word_counts[numbers[both]] >= least)]
            pairs, times = np.unique(pairs[both].astype(np.uint64), return_counts=True)
            yield pack(part_of(seeded(pairs, 1), bits), keys=pairs, counts=times.astype(np.uint32))

    return apply


def _common_pairs(least: float):
    def apply(group: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = _merged(group)
        often = counts >= least
        return pd.DataFrame({"keys": [pairs[often].tobytes()], "counts": [counts[often].tobytes()]})

    return apply


def _collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their counts, from packed rows."""
    packed = [(np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64)) for k, c in rows.toLocalIterator()]
    if not packed:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, counts = map(np.concatenate, zip(*packed))
    order = np.argsort(keys)
    return keys[order], counts[order]


def _log_chance(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens_in_all: int, unseen: float) -> np.ndarray:
    """Log10 chance of a word after another, from the counts of the word, of the one before and of the pair."""
    alone = np.where(word > 0, (1 - unseen) * word / max(tokens_in_all, 1), unseen)
    return np.log10(np.where(before > 0, DISCOUNT * alone + (1 - DISCOUNT) * pair / np.maximum(before, 1), alone))


def _look_up(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of keys, 0 for those not known."""
    at = _numbers(keys, known)
    return np.where(at >= 0, counts[at], 0) if len(known) else np.zeros(len(keys), np.int64)


_SUMS = {"docs": np.int64, "n_tokens": np.int64, "n_known": np.int64, "base_score": float, "score": float}
_PACKED_SUMS = "part int, " + ", ".join(f"{name} binary" for name in _SUMS)
_OCCURRENCES = _PACKED_SUMS + ", pairs binary, befores binary, words binary, learnt binary"
_RARE = _PACKED_SUMS + ", words binary, befores binary, times binary"


def _summed_by_document(sums: list[np.ndarray], bits: int) -> pd.DataFrame:
    docs, at = np.unique(sums[0], return_inverse=True)
    totals = [np.bincount(at, values, len(docs)).astype(kind) for values, kind in zip(sums[1:], list(_SUMS.values())[1:])]
    return pack(part_of_ids(docs, bits), **dict(zip(_SUMS, [docs, *totals])))


def _token_sums(docs: np.ndarray, counts: np.ndarray, rare: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
    """Columns of sums for single tokens; frequent ones have been counted with their text."""
    return [docs, np.zeros(len(docs)), rare & (counts > 0), np.where(rare, np.log10(counts + 1), 0.0), scores]


def _joined(rows: list[pd.DataFrame], schema: str) -> pd.DataFrame:
    """Packed rows of several kinds; what a kind does not have is empty."""
    columns = [c.split()[0] for c in schema.split(", ")]
    return pd.concat([r.reindex(columns=columns, fill_value=b"") for r in rows if len(r)] or
                     [pd.DataFrame(columns=columns)], ignore_index=True)


def _score_common(frequent, tokens_in_all: int, unseen: float, bits: int):
    """Sums over each text's common pairs, and the other pairs for the tasks that count them."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, word_counts, common = frequent.value
        for part in chunks(batches):
            tokens, counts = _tokens(part.text)
            numbers = _numbers(tokens, words)
            before, pairs = _pairs(numbers, words)
            count = np.zeros(len(tokens))
            count[numbers >= 0] = word_counts[numbers[numbers >= 0]]
            times = np.zeros(len(tokens))
            both = np.flatnonzero(pairs >= 0)
            # A pair is no more frequent than its words.
            most = np.minimum(word_counts[before[both]], word_counts[numbers[both]])
            times[both] = np.minimum(common.read(pairs[both].astype(np.uint64)), most)
            score, ready = np.zeros(len(tokens)), np.flatnonzero(times)
            score[ready] = _log_chance(count[ready], word_counts[before[ready]], times[ready], tokens_in_all, unseen)
            starts = np.cumsum(counts) - counts
            ids = part.doc_id.to_numpy()
            sums = pack(part_of_ids(ids, bits), docs=ids, n_tokens=counts,
                        n_known=np.add.reduceat((numbers >= 0).astype(np.int64), starts),
                        base_score=np.add.reduceat(np.log10(count + 1), starts), score=np.add.reduceat(score, starts))

            docs, learnt = np.repeat(ids, counts), np.repeat(~part.held_out.to_numpy(bool), counts)
            left = both[times[both] == 0]
            keys = pairs[left]
            known = pack(part_of(seeded(keys.astype(np.uint64), 1), bits), docs=docs[left], learnt=learnt[left],
                         pairs=keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES])
            left = np.flatnonzero(pairs < 0)
            befores, later = np.r_[END, tokens[:-1]][left], tokens[left]
            place = part_of(np.where(before[left] < 0, befores, later), bits)
            rare = pack(place, docs=docs[left], learnt=learnt[left], befores=befores, words=later)
            yield _joined([sums, known, rare], _OCCURRENCES)

    return apply


def _pieces(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of about ``PIECE`` items at a time; equal keys come together."""
    count = min(1 + len(keys) // PIECE, 1 << 15)
    rest = (keys % keys.dtype.type(count)).astype(np.uint16)
    for i in range(count):
        yield np.flatnonzero(rest == i)


def _times(pairs: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """How often the pair of each occurrence is in training texts."""
    _, at = np.unique(pairs, return_inverse=True)
    return np.bincount(at, learnt, 1).astype(np.int64)[at]


def _score_pairs(frequent, tokens_in_all: int, unseen: float, bits: int):
    """Count pairs in training texts and score all their occurrences, except those whose later word is counted elsewhere."""

    def known(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        word_counts = frequent.value[1]
        docs, learnt, cut = unpack(rows, docs=np.int64, learnt=bool, pairs=np.uint8)
        cut = cut.reshape(-1, PAIR_BYTES)
        for piece in _pieces(np.ascontiguousarray(cut[:, :2]).view("<u2").ravel()):
            pairs = np.zeros((len(piece), 8), np.uint8)
            pairs[:, :PAIR_BYTES] = cut[piece]
            pairs = pairs.view("<i8").ravel()
            count = word_counts[pairs & ((1 << WORD_BITS) - 1)]
            scores = _log_chance(count, word_counts[pairs >> WORD_BITS], _times(pairs, learnt[piece]),
                                 tokens_in_all, unseen)
            yield _summed_by_document(_token_sums(docs[piece], count, np.zeros(len(piece), bool), scores), bits)

    def with_rare(rows: pd.DataFrame, counted: pd.DataFrame) -> Iterator[pd.DataFrame]:
        words, word_counts = frequent.value[:2]
        own = unpack(counted, keys=np.uint64, counts=np.int64)
        columns = unpack(rows, docs=np.int64, learnt=bool, befores=np.uint64, words=np.uint64)
        for piece in _pieces(columns[-1]):
            docs, learnt, befores, later = [c[piece] for c in columns]
            times = _times(seeded(befores, 1) + later, learnt)
            before, count = _look_up(befores, words, word_counts), _look_up(later, words, word_counts)
            rare_before, rare = before == 0, count == 0
            before[rare_before] = _look_up(befores[rare_before], *own)
            count[rare] = _look_up(later[rare], *own)
            away = rare & rare_before & (part_of(befores, bits) != part_of(later, bits))
            scores = _log_chance(count, before, times, tokens_in_all, unseen)
            yield _summed_by_document([c[~away] for c in _token_sums(docs, count, rare, scores)], bits)
            yield pack(part_of(later[away], bits), docs=docs[away], words=later[away], befores=before[away],
                       times=times[away])

    def apply(texts: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        is_sum, is_known = texts.n_tokens.map(len) > 0, texts.pairs.map(len) > 0
        done = _joined([texts[is_sum], *known(texts[is_known]), *with_rare(texts[~is_sum & ~is_known], counted)], _RARE)
        is_sum = done.n_tokens.map(len) > 0
        return _joined([_summed_by_document(unpack(done[is_sum], **_SUMS), bits), done[~is_sum]], _RARE)

    return apply


def _score_rare(tokens_in_all: int, unseen: float, bits: int):
    """Score rare words after rare words, whose pairs have been counted, and add up what else has come."""

    def apply(texts: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        is_sum = texts.n_tokens.map(len) > 0
        docs, later, before, times = unpack(texts[~is_sum], docs=np.int64, words=np.uint64, befores=np.int64,
                                            times=np.int64)
        count = _look_up(later, *unpack(counted, keys=np.uint64, counts=np.int64))
        scores = _log_chance(count, before, times, tokens_in_all, unseen)
        rare = _token_sums(docs, count, np.ones(len(docs), bool), scores)
        return _summed_by_document([np.concatenate(c) for c in zip(unpack(texts[is_sum], **_SUMS), rare)], bits)

    return apply


def _sum_by_document(group: pd.DataFrame) -> pd.DataFrame:
    sums = pd.DataFrame(dict(zip(_SUMS, unpack(group, **_SUMS))))
    return sums.groupby("docs").sum().rename_axis("doc_id").reset_index()


def language_model_scores(docs: DataFrame, held_out: Column, held: int = 2**WORD_BITS) -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    ``docs`` has unique ``doc_id`` and ``text``.  Letter case A-Z is ignored; a
    text's tokens are its words and one end; null counts as empty.  Result:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (sum of log10 chances with one added to every
    word's count, for comparison) and ``score`` (the model's log10 chance of the text).
    ``held``, at most 2**20, bounds the words and the pairs whose counts every task
    holds.  Counts of those pairs are rounded: the log10 chance of a token is off by at most
    0.08, and by more for about one pair in 900 that the filter holds by chance.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    bits = part_bits(texts)
    training = texts.where("not held_out").select("text")

    counted = (training.mapInPandas(_count_words(bits), _COUNTED).groupBy("part")
               .applyInPandas(_merge_words, _COUNTED + ", words long, tokens long, once long").checkpoint())
    total, distinct, once = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once")]).first()
    unseen = (once + 1) / (total + once + 2)

    known = _collected(counted.mapInPandas(_frequent(total / held), "keys binary, counts binary"))
    counting = _count_pairs(spark.sparkContext.broadcast(known), COMMON * total / held, bits)
    common = _collected(training.mapInPandas(counting, _COUNTED).groupBy("part")
                        .applyInPandas(_common_pairs(total / held), "keys binary, counts binary"))

    frequent = spark.sparkContext.broadcast((*known, log_counts(*common)))
    words_by_part = counted.select("part", "keys", "counts").groupBy("part")
    scored = (texts.mapInPandas(_score_common(frequent, total, unseen, bits), _OCCURRENCES).groupBy("part")
              .cogroup(words_by_part).applyInPandas(_score_pairs(frequent, total, unseen, bits), _RARE).groupBy("part")
              .cogroup(words_by_part).applyInPandas(_score_rare(total, unseen, bits), _PACKED_SUMS).groupBy("part")
              .applyInPandas(_sum_by_document, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
    flags = texts.select(F.col("doc_id").alias("of"), "held_out")
    return scored.join(flags, F.col("doc_id") == F.col("of")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")
