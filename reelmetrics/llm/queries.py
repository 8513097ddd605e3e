"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm import (
    centroid_search, decontamination, jaccard_join, language_id, licenses, main_text, mixing, quality, sharding,
    toxicity,
)
from reelmetrics.llm.tables import labelled_sample


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight 5, 2, 1 takes."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mixture(documents).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 24 shards that all hold the same mixture of sources."""
    text = F.encode("text", "UTF-8")
    narrow = table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"))
    return sharding.shard_slots(narrow, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by trees learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _remainder(4) == 2)
    trees = language_id.learn(documents.where("not held_out"))
    found = documents.withColumn("found", language_id.identify(F.col("text"), trees, spark))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and how many items they come from."""
    documents = table(spark, folder, "documents")
    found = decontamination.contamination(F.col("text"), table(spark, folder, "benchmark"))
    n_hit = F.size("found.hits").cast("long")
    return documents.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.col("found.items").alias("items"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents joined by a Jaccard similarity of 0.9 or more on three-word windows."""
    return jaccard_join.grouped(table(spark, folder, "documents"), n=3, percent=90)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each label for every document, and whether it is toxic."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    chain = toxicity.learn(labelled_sample(documents, labels, toxicity.SAMPLE), ["quality", "toxic"])
    found = documents.select("doc_id", toxicity.probabilities(F.col("text"), chain, spark).alias("found"))
    return found.select("doc_id", F.col("found.quality").alias("quality_score"), F.col("found.toxic").alias("toxic_score"),
                        (F.col("found.toxic") >= chain.thresholds[1]).alias("toxic"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    return licenses.license_notices(table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding around 16 centroids, its squared distance, and the digest of its centroid."""
    found = centroid_search.clustered(table(spark, folder, "embeddings"), k=16, rounds=3)
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid.cast("binary"), 256)).drop("centroid")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.learn(documents, table(spark, folder, "labels").where(_remainder(5) != 0))
    scored = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), quality.score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
