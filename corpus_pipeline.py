"""From raw documents to packed training sequences.

``STAGES`` run in order, each on all that the one before kept; its result is
written as Parquet and read again. All but the last return documents in the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.llm import lines, packing, quality, simhash
from blockframe.sinks.storage import run_folder

MIN_QUALITY = 0.7


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts.

    Null and empty texts are scored like any other; repeated rows share their score.
    """
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= MIN_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; ``n_chars`` follows the new text.

    Every row stays, whatever is null or repeated in it.
    """
    clean = lines.remove_boilerplate(docs)
    changed = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Rows that share a doc_id stay or go together. Rows without one always stay.
    """
    groups = simhash.near_duplicates(docs)
    surplus = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all remaining documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{root}/{i}")
        docs = spark.read.schema(result.schema).parquet(f"{root}/{i}")
    return docs
