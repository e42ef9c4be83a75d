"""Preparing a text corpus: filter, deduplicate, mix and encode the ``documents`` of a folder.

Each stage takes the documents that the stage before it kept and the folder of
tables; its result is stored as Parquet before the next stage reads it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import byte_pairs, mixing, near_duplicates, passages, quality
from starlens.llm.queries import rank_file, read
from starlens.session import shared_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model rejects; it learns from the folder's labelled documents."""
    model = quality.fit_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return quality.with_quality(docs, model).where("keep").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose 5-word shingles agree to 80 per cent or more."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents with nothing left go."""
    cut = passages.remove_repeated_passages(docs, length=50)
    cut = cut.where("n_removed = 0 or n_removed < n_words")
    return cut.select(*[F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(c)).alias(c)
                        if c == "n_chars" else F.col(c) for c in docs.columns])


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    copies = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    taken = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encoded_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, checked by decoding them again."""
    encoded = byte_pairs.encode_documents(docs, rank_file(), ("doc_id", "source"))
    return encoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), "exact")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("source mix", weighted_sources),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; results lie in a new folder under the shared checkpoint folder."""
    out = shared_dir(spark, f"corpus-{uuid4().hex}")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
