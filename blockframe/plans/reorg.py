"""Repair of an archive that holds blocks the chain has since dropped.

A block names its predecessor by hash. Where the stored predecessor is another
block, it is stale, and the named one takes its place if the export has it.
The new block then judges the height below. To settle long repairs in few
rounds, every block that could stand at a height, stored or exported, is linked
to the one that would then stand below it, and the links are followed from the
top of each unbroken run of heights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.functions.bytes import double_sha256_display
from blockframe.operators.archive import valid_documents
from blockframe.operators.decode import block_headers, decodable, decode_blocks
from blockframe.operators.fullblock import blocks_to_json, full_blocks
from blockframe.operators.graph import followed
from blockframe.sinks.storage import archive_read, archive_upsert


def _down(height: str = "height"):
    return (F.col(height) - 1).alias("height")


def _successors(stored: DataFrame) -> DataFrame:
    """The stored block below each height, by the height above it."""
    return stored.select((F.col("height") + 1).alias("height"), F.col("block_id").alias("stored_id"))


def named_blocks(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Decodable raw blocks, once per hash, that some block names where the archive holds another.

    Headers are compared first, so that only blocks in question are decoded.
    """
    named = stored.join(_successors(stored), "height").where("prev_hash <> stored_id").select("prev_hash")
    heads = block_headers(raw).select("height", F.col("hash").alias("block_id"), "prev_hash")
    competing = heads.join(stored, ["height", "block_id"], "left_anti").select("prev_hash")
    wanted = named.unionByName(competing).distinct()
    rows = raw.where(F.length("raw") >= 80).withColumn("prev_hash", double_sha256_display(F.substring("raw", 1, 80)))
    found = decodable(decode_blocks(rows.join(wanted, "prev_hash", "left_semi")))
    return found.dropDuplicates(["height", "block_id"]).checkpoint(eager=True)


def repair_reorgs(spark: SparkSession, archive_path: str, raw: DataFrame) -> DataFrame:
    """Replace stale documents of the bucketed archive at ``archive_path`` from ``raw(height, raw)``.

    Returns ``height, stored_id, expected_id, replaced`` for every stale height;
    ``replaced`` is false, and the document stays, if no decodable raw block has
    the expected hash. Heights without a usable document are neither filled nor
    judged, and the top of each run of heights is trusted. A second run finds
    only what the first could not replace. Raw blocks are looked up at their
    own height and, by hash alone, at those where stored documents or other replacements name them.
    """
    stored = valid_documents(archive_read(spark, archive_path)).select(
        F.col("id").alias("height"), F.col("block.block_id").alias("block_id"),
        F.col("block.header.prev_hash").alias("prev_hash")).checkpoint(eager=True)
    fresh = named_blocks(stored, raw)
    heads = fresh.select("height", "block_id", F.col("header.prev_hash").alias("prev_hash"))
    asked = stored.select(_down(), F.col("prev_hash").alias("block_id")).join(heads.drop("height"), "block_id")
    rivals = (heads.unionByName(asked).dropDuplicates(["height", "block_id"])
              .join(stored, ["height", "block_id"], "left_anti")).checkpoint(eager=True)
    new = rivals  # replacements can name blocks exported under other heights in their turn
    while not new.isEmpty():
        named = new.select(_down(), F.col("prev_hash").alias("block_id")).join(heads.drop("height").distinct(), "block_id")
        new = (named.distinct().join(stored, ["height", "block_id"], "left_anti")
               .join(rivals, ["height", "block_id"], "left_anti")).checkpoint(eager=True)
        rivals = rivals.unionByName(new).checkpoint(eager=True)
    found = rivals.select((F.col("height") + 1).alias("height"), F.col("block_id").alias("prev_hash"),
                          F.lit(True).alias("found"))
    links = (stored.unionByName(rivals).join(_successors(stored), "height").join(found, ["height", "prev_hash"], "left")
             .select(F.struct("height", "block_id").alias("node"), _down(), "stored_id",
                     F.col("prev_hash").alias("expected_id"), F.coalesce("found", F.lit(False)).alias("replaced"))
             .withColumn("next", F.struct("height", F.when(F.col("replaced"), F.col("expected_id"))
                                          .otherwise(F.col("stored_id")).alias("block_id")))).checkpoint(eager=True)
    tops = stored.join(stored.select(_down()), "height", "left_anti").select(F.struct("height", "block_id").alias("node"))
    stale = (links.where("expected_id <> stored_id").join(followed(links, tops), "node")
             .select("height", "stored_id", "expected_id", "replaced")).checkpoint(eager=True)
    blocks = fresh.drop("height").dropDuplicates(["block_id"]).join(
        stale.where("replaced").select("height", F.col("expected_id").alias("block_id")), "block_id")
    archive_upsert(spark, blocks_to_json(full_blocks(blocks)), archive_path)
    return stale
