"""Following newly exported blocks as a stream and archiving unseen heights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockframe import schemas as S
from blockframe.functions.bytes import double_sha256_display
from blockframe.operators.archive import valid_documents
from blockframe.operators.fullblock import blocks_to_json, import_summary
from blockframe.operators.latest import keep_latest
from blockframe.plans import importer
from blockframe.sinks.storage import archive_append, archive_read


def raw_block_files(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Exported ``(height, raw)`` Parquet files as a stream; intake bounded per trigger."""
    return (spark.readStream.schema(S.RAW_BLOCKS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def _improving(raw: DataFrame, archive_path: str) -> DataFrame:
    """The rows of ``raw(height, raw)`` whose block hash is smaller than the one stored at their height, if any.

    Hashes come from the header, so stored blocks that arrive again are never
    decoded. Only the stretch of the archive that ``raw`` touches is read. Rows
    too short for a header are kept, so that they are reported.
    """
    spark = raw.sparkSession
    lo, hi = raw.agg(F.min("height"), F.max("height")).first()
    stored = _versions(archive_read(spark, archive_path, lo, hi)).groupBy(F.col("id").alias("height")).agg(
        F.min("block_id").alias("stored"))
    block_id = F.when(F.length("raw") >= 80, double_sha256_display(F.substring("raw", 1, 80)))
    return raw.join(stored, "height", "left").where(
        F.col("stored").isNull() | block_id.isNull() | (block_id < F.col("stored"))).select("height", "raw")


def _versions(archive: DataFrame) -> DataFrame:
    return archive.withColumn("block_id", F.get_json_object("block_json", "$.block.block_id"))


def start_follow(spark: SparkSession, stream: DataFrame, base_archive: DataFrame | None,
                 archive_path: str, checkpoint: str, rejects_path: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Archive each arriving block at a height that the initial archive lacks, one import per micro-batch.

    Of several blocks at a height, the one with the smallest hash counts,
    whichever trigger brings it: a smaller one is added to the archive and hides
    the one before (``followed_archive``). Nothing stored is ever removed, so a
    stop at any point loses nothing, and a replayed batch adds only what had not
    been stored.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ids = base_archive.select("id") if base_archive is not None else batch.select(F.col("height").alias("id")).limit(0)
        new = importer.candidate_raw(batch, ids)
        full = importer.smallest_blocks(_improving(new, archive_path), rejects_path)
        if not full.isEmpty():
            archive_append(blocks_to_json(full), archive_path)

    return (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def followed_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """``(id, block_json)`` of the blocks that the stream has archived: per height, the one with the smallest hash."""
    # hex digits in reverse order, so that the smallest hash is the greatest key
    smallest_first = F.translate("block_id", "0123456789abcdef", "fedcba9876543210")
    return keep_latest(_versions(archive_read(spark, archive_path)), ["id"], smallest_first).drop("block_id")


def followed_blocks(spark: SparkSession, archive_path: str) -> DataFrame:
    """Summary of every block that the stream has archived, as the import returns it."""
    return import_summary(valid_documents(followed_archive(spark, archive_path)).withColumnRenamed("id", "height"))
