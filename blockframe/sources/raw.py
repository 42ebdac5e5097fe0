"""Exported raw blocks: Parquet ``(height, raw)`` tables or hex text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def raw_block_scan(raw: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo <= height <= hi`` unchanged, plus their byte length.

    The height range is a pushed-down Parquet filter, so row groups outside
    it are skipped; no decoding happens here.
    """
    cond = F.lit(True)
    if lo is not None:
        cond &= F.col("height") >= lo
    if hi is not None:
        cond &= F.col("height") <= hi
    return raw.where(cond).select("height", "raw", F.length("raw").cast("int").alias("size"))


def hex_block_scan(spark: SparkSession, path: str) -> DataFrame:
    """Blocks stored as JSON-quoted hex text, one block per file, the height in the file's path.

    Each file is read whole as bytes. The height is the ``height=<n>`` folder
    of the file, else the last run of digits in its name. Quotes, surrounding
    white space and a trailing newline are ignored and hex case does not
    matter; text that is not even-length hex gives ``raw`` NULL.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", F.col("content").cast("string").alias("text")))
    # one match over the whole text; what is not quoted hex stays as it is, which unhex turns into NULL
    body = F.regexp_replace("text", r'^\s*"?\s*([0-9a-fA-F]*+)\s*"?\s*$', "$1")
    from_folder = F.regexp_extract("path", r"height=(\d+)", 1)
    from_name = F.regexp_extract(F.regexp_extract("path", r"([^/]*)$", 1), r"(\d+)\D*$", 1)
    height = F.when(from_folder != "", from_folder).when(from_name != "", from_name)
    return files.select(height.cast("bigint").alias("height"),
                        F.when(F.octet_length(body) % 2 == 0, F.unhex(body)).alias("raw"))


def block_file_scan(spark: SparkSession, path: str, lo: int | None = None,
                    hi: int | None = None) -> DataFrame:
    """Exported block files (raw bytes, one block per file) as ``(height, raw)`` rows.

    The height is the ``height=<n>`` folder of a file, else the last run of
    digits in its name; rows outside ``lo..hi`` are dropped.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    from_folder = F.regexp_extract("path", r"height=(\d+)", 1)
    from_name = F.regexp_extract(F.regexp_extract("path", r"([^/]*)$", 1), r"(\d+)\D*$", 1)
    height = F.when(from_folder != "", from_folder).when(from_name != "", from_name).cast("bigint")
    rows = files.select(height.alias("height"), F.col("content").alias("raw"))
    return raw_block_scan(rows, lo, hi).select("height", "raw")
