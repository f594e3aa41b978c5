"""The corpus operators applied to the stored tables of a data folder.

Every function takes ``(spark, data_dir)``, works on whole tables and returns
one row for each document, sequence piece or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.llm import (jaccard, language, mixture, neardup_vectors, neighbours, order, packing, passages, sharding, topk,
                          toxicity)
from sunfleet.llm.common import is_held_out, read_documents
from sunfleet.session import new_workspace


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    model = language.train(docs.filter(~is_held_out()))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), "lang_spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(~is_held_out())
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token sequences in shuffled training order, written in shards."""
    return order.materialise(read_documents(spark, data_dir, "doc_id", "text"), new_workspace(spark, "training-order"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into windows of 2,048 token ids."""
    return packing.pack_documents(read_documents(spark, data_dir, "doc_id", "text"), remember=True).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return neighbours.search(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def best_scored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products for every fiftieth vector, exactly."""
    vectors = topk.quantised(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    return topk.search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the component of each vector among near duplicates of its label."""
    return neardup_vectors.near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, read from the written shards of at most 128 MiB of text."""
    docs = read_documents(spark, data_dir, "*")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    written = sharding.materialise(sized, new_workspace(spark, "shards"))
    return written.select("doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_documents(spark, data_dir, "doc_id", "source", "text")
    sizes = docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    chosen = mixture.mix(sizes, F.array("source"), F.col("size"))
    return chosen.select("doc_id", "size", "source_size", "target", "taken", "copies", "part", "source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document and its number of links."""
    return jaccard.near_duplicates(read_documents(spark, data_dir, "doc_id", "text"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    left = passages.remove_repeats(read_documents(spark, data_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
