"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded exactly as the tokenizer would encode them whole: long
texts are first cut where the split pattern always starts a new piece, so
that a call works on a bounded stretch of text, and very long runs of white
space are encoded as the piece that the pattern makes of them.  Ids decode to raw
bytes, so ids that end within a character lose nothing.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.words import chunks

# The split pattern that byte-level vocabularies of this family are defined with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded at a time.
STRETCH = 100_000

# White space as the split pattern understands it; a gap is a run too long for the pattern's own search.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAP = re.compile(f"[{_SPACE}]{{10000,}}")

# No piece goes on from another character into white space.
_SAFE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The tokenizer's rank file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: a line has a base64 token and its id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def stretches(text: str, length: int = STRETCH) -> Iterator[str]:
    """Cut a text before white space, so that pieces of the split pattern stay whole."""
    start = 0
    while len(text) - start > length:
        cut = _SAFE.search(text, start + length)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TextEncoder:
    """Encodes texts of any length and content by a rank file."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.pieces = encoding(ranks, pattern)
        self.gaps = encoding(ranks, r"\s+")

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for null or empty text.

        A gap is one piece, but for its last character if a word follows.
        """
        text, start, parts = text or "", 0, []
        for gap in _GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            parts += [self._encode(self.pieces, s) for s in stretches(text[start:gap.start()])]
            parts.append(self._encode(self.gaps, text[gap.start():end]))
            start = end
        parts += [self._encode(self.pieces, s) for s in stretches(text[start:])]
        return np.concatenate(parts).astype(np.int32)

    @staticmethod
    def _encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
        return tokenizer.encode_to_numpy(text, disallowed_special=())

    def text(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return self.pieces.decode_bytes(ids.tolist())


def encode_documents(docs: DataFrame, rank_file: str, keep: tuple[str, ...] = ("doc_id",),
                     pattern: str = PATTERN) -> DataFrame:
    """Token ids of every ``text`` of ``docs`` and the bytes they decode to.

    The result has the ``keep`` columns, ``ids`` (``array<int>``, empty for null and
    empty texts), ``decoded`` (``binary``) and ``exact`` (whether those are the text's bytes).  The rank file is read here and sent to
    the tasks (under 1 MB for 50,000 tokens), so that executors need no copy of it.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType()), T.StructField("exact", T.BooleanType())])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(ranks.value, pattern)
        for part in chunks(batches, "__text"):
            ids = [encoder.ids(t.decode(errors="replace")) for t in part["__text"]]
            decoded = [encoder.text(i) for i in ids]
            exact = [a == b for a, b in zip(decoded, part["__text"])]
            yield part.drop(columns="__text").assign(ids=ids, decoded=decoded, exact=exact)

    return docs.select(*keep, F.col("text").cast("binary").alias("__text")).mapInPandas(apply, schema)
