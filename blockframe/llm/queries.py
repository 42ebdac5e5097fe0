"""The corpus operators applied to whole tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.llm import (exact, infill, licenses, lines, minhash, neighbours, packing, quality, simhash, warc,
                            wordpieces)
from blockframe.session import bound_arrow_batches, ship_package
from blockframe.sinks.storage import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def boilerplate_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return lines.remove_boilerplate(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenised and packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth vec_id."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and passages in every document."""
    ship_package(spark)
    bound_arrow_batches(spark)
    found = _table(spark, folder, "documents").select("doc_id", licenses.scan(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding gives the text back."""
    ship_package(spark)
    bound_arrow_batches(spark)
    coded = _table(spark, folder, "documents").select("doc_id", wordpieces.encode(F.col("text")).alias("c"))
    return coded.select("doc_id", F.size("c.ids").alias("n_pieces"), "c.ids", "c.round_trip")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    path = run_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path, payloads=False)
    page = lambda name: F.expr(f"try_cast(substring({name}, length('urn:page:') + 1) as long)")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    made = infill.fill_in_middle(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def similar_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, percent=85)
