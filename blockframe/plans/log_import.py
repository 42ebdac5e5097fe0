"""Rebuild archive documents from the block and transaction messages of a topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.operators import messages
from blockframe.operators.fullblock import blocks_to_json, import_summary
from blockframe.operators.graph import rooted
from blockframe.plans.importer import resume_log, store_and_log
from blockframe.schemas import ANY_TX_MESSAGE
from blockframe.sinks.storage import archive_append, run_folder

LATEST = ("timestamp", "partition", "offset")


def with_heights(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``height``: the stated one, else that which linked blocks imply, else NULL.

    Blocks that hang together through their predecessors differ in height by
    their depth below the common root, so one stated height settles them all.
    Predecessors that form a ring tell nothing about heights.
    """
    placed = blocks.join(rooted(blocks.select(F.col("block_id").alias("node"), F.col("header.prev_hash").alias("parent"))
                                ).withColumnRenamed("node", "block_id"), "block_id").checkpoint(eager=True)
    base = placed.groupBy("root").agg(F.max(F.col("block_height") - F.col("depth")).alias("base"))
    return placed.join(base.where(F.col("root").isNotNull()), "root", "left").withColumn("height", F.coalesce("block_height", F.col("base") + F.col("depth"))
                                                ).drop("root", "depth", "base")


def without_lists(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The bad, block and tx records of ``log``, classified in one pass and stored in files of their own.

    Transactions come without their inputs and outputs, which are most of a
    log, and only bad records keep the value that they were parsed from.
    """
    bad = F.col("reason").isNotNull()
    tx = F.col("tx")
    for name in ("tx_in_list", "tx_out_list", "inputs", "outputs"):
        tx = tx.withField(name, F.lit(None).cast(ANY_TX_MESSAGE[name].dataType))
    rows = (messages.classify(log).drop("key", "text").withColumn("tx", tx).withColumn("value", F.when(bad, F.col("value")))
            .withColumn("kind", F.when(bad, "bad").otherwise(F.col("topic"))))
    path = run_folder(log.sparkSession, "messages")
    rows.write.partitionBy("kind").parquet(path)
    parsed = log.sparkSession.read.schema(rows.schema).parquet(path)
    return parsed.where("kind = 'bad'"), parsed.where("kind = 'block'"), parsed.where("kind = 'tx'")


def complete_blocks(log: DataFrame, stored_ids: DataFrame, problems_path: str) -> DataFrame:
    """Typed blocks ``(height, block, tx)`` that ``log`` holds whole, at heights that ``stored_ids(id)`` lacks.

    Of repeated messages the latest counts. A block is complete if the log has
    exactly as many different transactions as it states; of several at one
    height the one with the smallest hash is returned. Bad messages go to
    ``<problems_path>/messages`` and blocks that are incomplete or have no
    height to ``<problems_path>/blocks``, both with a reason.
    """
    bad, block_messages, tx_messages = without_lists(log)
    messages.quarantine(bad).write.mode("append").parquet(f"{problems_path}/messages")
    latest = F.struct(*LATEST)
    fields = F.struct("block_height", "tx_number", "difficulty", "header")
    blocks = (messages.block_records(block_messages).groupBy("block_id").agg(F.max_by(fields, latest).alias("b"))
              .select("block_id", "b.*").checkpoint(eager=True))
    counts = messages.tx_records(tx_messages).where(F.col("block_id").isNotNull()).groupBy("block_id").agg(
        F.count_distinct("tx_id").alias("found"), F.min(F.unix_micros("timestamp")).alias("since"))
    judged = with_heights(blocks).join(counts, "block_id", "left").withColumn("found", F.coalesce("found", F.lit(0)))
    reason = (F.when(~F.col("found").eqNullSafe(F.col("tx_number")), "incomplete")
              .when(F.col("height").isNull(), "no_height"))
    judged = judged.withColumn("reason", reason).checkpoint(eager=True)
    (judged.where("reason is not null").select("block_id", "height", "tx_number", "found", "reason")
     .write.mode("append").parquet(f"{problems_path}/blocks"))
    block = F.struct("block_id", F.col("height").alias("block_height"), "tx_number", "difficulty", "header")
    chosen = (judged.where("reason is null").join(stored_ids.select(F.col("id").alias("height")), "height", "left_anti")
              .groupBy("height").agg(F.min_by(block, "block_id").alias("block"), F.min("since").alias("since"))
              .withColumn("block_id", F.col("block.block_id")).checkpoint(eager=True))
    # only messages from the first one of these blocks on are parsed again
    since = F.timestamp_micros(F.lit(chosen.agg(F.min("since")).first()[0]).cast("bigint"))
    txs = messages.tx_records(log.where(F.col("timestamp").isNull() | (F.col("timestamp") >= since)))
    record = F.struct(*[c for c in txs.columns if c not in messages.POSITION and c != "timestamp"])
    lists = (txs.join(chosen.select("block_id"), "block_id", "left_semi")
             .groupBy("block_id", "tx_id").agg(F.max_by(record, latest).alias("t"))
             .groupBy("block_id").agg(F.collect_list("t").alias("tx")))
    return chosen.join(lists, "block_id", "left").select(
        "height", "block", F.coalesce("tx", F.array()).alias("tx")).checkpoint(eager=True)


def archive_from_log(spark: SparkSession, log: DataFrame, stored_ids: DataFrame, archive_path: str,
                     problems_path: str) -> DataFrame:
    """Append the ``complete_blocks`` of ``log`` to the archive folder ``archive_path``.

    Returns ``height, block_id, tx_number, n_outputs, total_value`` of what was stored.
    """
    full = complete_blocks(log, stored_ids, problems_path)
    if not full.isEmpty():
        archive_append(blocks_to_json(full), archive_path)
    return import_summary(full)


def sync_from_log(spark: SparkSession, log: DataFrame, table: str, run: int, problems_path: str) -> DataFrame:
    """Bring a lasting archive table up to date with a growing message log; returns its write log.

    ``table`` names a table made by ``catalog.create_archive``. Each run stores
    the blocks that have become complete at heights the table still lacks, so
    late messages complete blocks that earlier runs had to leave waiting; those
    still waiting are listed in ``problems_path``. Stored heights stay as they
    are.
    """
    resume_log(spark, table, run)
    full = complete_blocks(log, spark.table(table).select("id"), f"{problems_path}/run={run}")
    return store_and_log(spark, full, table, run)
