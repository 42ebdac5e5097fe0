"""Reading the message log and the saved read positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.operators.messages import utf8_text


def log_range_read(log: DataFrame, topic: str = "tx", partition: int = 0,
                   start: int | None = None, until: int | None = None) -> DataFrame:
    """Records of one topic partition with ``start <= offset < until``, one per offset.

    The predicates reach the Parquet scan as pushed filters; key and value
    come back as UTF-8 text with invalid bytes replaced.
    """
    cond = (F.col("topic") == topic) & (F.col("partition") == partition)
    if start is not None:
        cond &= F.col("offset") >= start
    if until is not None:
        cond &= F.col("offset") < until
    rows = log.where(cond).dropDuplicates(["offset"])
    return rows.select("offset", utf8_text(F.col("key")).alias("key"),
                       utf8_text(F.col("value")).alias("value"), "timestamp")


def offsets_lookup(saved: DataFrame, topic: str = "tx") -> DataFrame:
    """Saved next positions of one topic (exact, case-sensitive match)."""
    return saved.where(F.col("topic") == topic).select("partition", "offset").dropDuplicates(["partition"])


# Equivalent SQL (DuckDB, over a view ``saved_offsets``).
OFFSETS_LOOKUP_SQL = """
SELECT DISTINCT "partition", "offset" FROM saved_offsets WHERE topic = 'tx'"""
