"""Loading the input tables with explicit schemas.

Each input is a Parquet table ``<folder>/<name>.parquet``. Schemas are always
given, never inferred, so a scan reads only the columns a job selects and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockframe import schemas as S

SCHEMAS = {
    "raw_blocks": S.RAW_BLOCKS,
    "block_archive": S.ARCHIVE,
    "message_log": S.MESSAGE_LOG,
    "saved_offsets": S.OFFSETS,
    "ingest_log": S.INGEST_LOG,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read one input table by name from ``folder`` in format ``fmt``."""
    reader = spark.read.format(fmt).options(**options)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(table_path(folder, name))
