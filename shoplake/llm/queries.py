"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (bpe, decontaminate, groupjoin, langid, licenses, minhash, neighbours, packing, passages,
                          quality, whitening)
from shoplake.sources.tables import read_table


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.license_report(licenses.find_licenses(read_table(spark, tables_dir, "documents")))


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them, chosen by id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = langid.learn(docs.where(F.coalesce(~held_out, F.lit(True))))
    return langid.identify(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, at a Jaccard similarity of 0.85."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), threshold=0.85)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"))


def run_packed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def run_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in ten-word runs of the benchmark."""
    return decontaminate.leak_report(decontaminate.find_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")))


def run_quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn towards those labelled good and not toxic, as many as their share of the labels."""
    labels = read_table(spark, tables_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    return quality.resample(read_table(spark, tables_dir, "documents"), labels.where(good), share)


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of each fiftieth one, by cosine."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def run_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has too."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document by links of 0.9 on runs of three words."""
    return groupjoin.similar_documents(read_table(spark, tables_dir, "documents"))


def run_whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the sixteen largest components."""
    return whitening.whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
