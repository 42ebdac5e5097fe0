"""The chain import: store every exported block whose height the archive lacks.

Plan: raw blocks at candidate heights (``height <= stop``, anti-joined with
the stored ids *before* decoding, so stored blocks never cross into Python)
-> exact repeats dropped -> decode -> smallest decodable hash per height ->
typed model -> JSON documents appended to the height-bucketed archive.
Undecodable rows are written to a rejects table with the reason, and every
stored height gets a line in the writer's log.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockframe.functions.wire import strict_json
from blockframe.operators.decode import decode_blocks, distinct_raw_rows
from blockframe.operators.fullblock import blocks_to_json, full_blocks, import_summary, one_block_per_height
from blockframe.sinks.storage import archive_append, archive_read, with_bucket

StepHook = Callable[[str, DataFrame], None]


def candidate_raw(raw: DataFrame, stored_ids: DataFrame, stop: int | None = None) -> DataFrame:
    """Distinct raw rows at heights up to ``stop`` (inclusive) that are not stored yet.

    Repeats are dropped first, on the narrow scan where row numbering is
    reproducible. Spark chooses how to join the stored ids by their size.
    """
    rows = raw if stop is None else raw.where(F.col("height") <= stop)
    ids = stored_ids.select(F.col("id").alias("height")).distinct()
    return distinct_raw_rows(rows).join(ids, "height", "left_anti")


def missing_blocks(raw: DataFrame, stored_ids: DataFrame, stop: int | None = None,
                   rejects_path: str | None = None) -> DataFrame:
    """The typed block to store at each missing height; undecodable rows are added to the rejects."""
    return smallest_blocks(candidate_raw(raw, stored_ids, stop), rejects_path)


def smallest_blocks(candidates: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """The typed block with the smallest hash at each height of ``candidates(height, raw)``."""
    decoded = decode_blocks(candidates).checkpoint(eager=True)
    if rejects_path:
        (decoded.where(F.col("error").isNotNull()).select("height", "size", "error")
         .write.mode("append").parquet(rejects_path))
    return full_blocks(one_block_per_height(decoded.where(F.col("error").isNull()))).checkpoint(eager=True)


def resume_log(spark: SparkSession, table: str, run: int) -> None:
    """Give each height that a stopped run stored, but had not logged yet, its line in ``<table>_log``.

    Runs note what they are about to store in ``<table>_plan`` first. A planned
    height without a line is looked up in the archive: if it is there, the line
    is made from the stored document, with ``write_ms`` NULL, since nobody saw
    how long its write took; if not, the next import stores it.
    """
    logged = spark.table(f"{table}_log").select("height")
    open_ = spark.table(f"{table}_plan").select("height").distinct().join(logged, "height", "left_anti")
    block = strict_json(F.col("block_json"), StructType.fromDDL("block struct<block_id:string, tx_number:int>"))
    stored = spark.table(table).join(open_, F.col("id") == F.col("height")).select("height", block.alias("d"))
    lines = stored.select(F.lit(run).alias("run"), "height", "d.block.block_id", "d.block.tx_number",
                          F.current_timestamp().alias("ts"), F.lit(None).cast("bigint").alias("write_ms")).checkpoint(eager=True)
    if not lines.isEmpty():
        lines.write.insertInto(f"{table}_log")


def store_and_log(spark: SparkSession, full: DataFrame, table: str, run: int, at_step: StepHook | None = None) -> DataFrame:
    """Add typed blocks ``(height, block, tx)`` to an archive table: plan, documents, log lines; returns the write log.

    ``at_step`` is called with ``"planned"`` before the documents are written
    and with ``"stored"`` before their lines are, together with the rows.
    """
    if not full.isEmpty():
        rows = with_bucket(blocks_to_json(full)).repartition("height_bucket").sortWithinPartitions("id")
        full.select(F.lit(run).alias("run"), "height").write.insertInto(f"{table}_plan")
        if at_step:
            at_step("planned", rows)
        started = time.monotonic()
        rows.write.insertInto(table)
        write_ms = int((time.monotonic() - started) * 1000)
        if at_step:
            at_step("stored", rows)
        full.select(F.lit(run).alias("run"), "height", "block.block_id", "block.tx_number",
                    F.current_timestamp().alias("ts"), F.lit(write_ms).cast("bigint").alias("write_ms")
                    ).write.insertInto(f"{table}_log")
    return spark.table(f"{table}_log")


def sync_archive(spark: SparkSession, raw: DataFrame, table: str, run: int, stop: int | None = None,
                 rejects_path: str | None = None, at_step: StepHook | None = None) -> DataFrame:
    """Bring a lasting archive table up to date with an export; returns its write log.

    ``table`` names a table made by ``catalog.create_archive``. Only heights it
    lacks are decoded and added, so each run resumes from what is stored.
    ``<table>_log`` gets exactly one row per height stored: ``run, height,
    block_id, tx_number, ts`` (end of the write) and ``write_ms`` (how long that
    write took). A run may stop anywhere: the next one first completes the log.
    """
    resume_log(spark, table, run)
    full = missing_blocks(raw, spark.table(table).select("id"), stop, rejects_path)
    return store_and_log(spark, full, table, run, at_step)


def import_blocks(spark: SparkSession, raw: DataFrame, stored_ids: DataFrame, archive_path: str,
                  stop: int | None = None, rejects_path: str | None = None,
                  log_path: str | None = None) -> DataFrame:
    """Decode and append the missing heights; returns the stored rows' summary.

    Returns ``(height, block_id, tx_number, n_outputs, total_value)`` read
    back from what was written in this run; a rerun over the same inputs
    stores nothing and returns no rows.
    """
    full = missing_blocks(raw, stored_ids, stop, rejects_path)
    summary = import_summary(full)
    if full.isEmpty():
        return summary
    # blocks and transactions are counted while the documents are written,
    # not by a separate pass
    observed = Observation("archive_append")
    counted = full.observe(observed, F.count(F.lit(1)).alias("blocks"),
                           F.sum("block.tx_number").alias("transactions"))
    started = time.monotonic()
    archive_append(blocks_to_json(counted), archive_path)
    if log_path:
        elapsed_ms = int((time.monotonic() - started) * 1000)
        (summary.select(F.current_timestamp().alias("ts"), "height", "tx_number",
                        F.lit(elapsed_ms).cast("bigint").alias("write_ms"))
         .write.mode("append").parquet(log_path))
        totals = observed.get
        spark.createDataFrame([(totals["blocks"], totals["transactions"])],
                              "blocks bigint, transactions bigint").select(
            F.current_timestamp().alias("ts"), "blocks", "transactions").write.mode("append").parquet(
            f"{log_path}_totals")
    return summary


def stored_ids(spark: SparkSession, base_archive: DataFrame | None, archive_path: str) -> DataFrame:
    """Ids of a read-only base archive together with those appended under ``archive_path``."""
    ids = archive_read(spark, archive_path).select("id")
    if base_archive is not None:
        ids = base_archive.select("id").unionByName(ids)
    return ids
