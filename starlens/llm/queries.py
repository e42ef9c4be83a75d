"""Corpus jobs over a folder of tables: ``(spark, folder)`` to a DataFrame with one row per document or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import byte_pairs, embedding_links as links, language_model, mixing, near_duplicates as near
from starlens.llm import packing, passages, quality, resampling, toxicity
from starlens.llm.byte_pairs import rank_file


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; one in seven, chosen by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.language_model_scores(read(spark, folder, "documents"), held_out)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose 3-word shingles agree to 85 per cent or more, grouped."""
    return near.near_duplicates(read(spark, folder, "documents"), length=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same 13 words in a row, and what is left."""
    cut = passages.remove_repeated_passages(read(spark, folder, "documents"), length=13)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and toxicity of every document, by a model of the labelled ones."""
    docs = read(spark, folder, "documents")
    return toxicity.toxicity(docs, toxicity.fit_toxicity(docs, read(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from each document."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and whether it is kept, by a model of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read(spark, folder, "labels"))
    return quality.with_quality(docs, model).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = byte_pairs.encode_documents(read(spark, folder, "documents"), rank_file())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
                          .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return links.embedding_links(read(spark, folder, "embeddings"), least=0.98)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training windows of 1024 tokens, with a checksum of their ids."""
    pieces = packing.packed_documents(read(spark, folder, "documents"), rank_file(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's words."""
    return resampling.resampled(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
