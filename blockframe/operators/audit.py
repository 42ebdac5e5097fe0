"""Archive audits and writer statistics.

These jobs read only the archive's ``id`` column (the documents are never
parsed, so invalid documents count as stored) or the writer's log.

Gap detection avoids a global sort: each id finds its successor inside a
fixed-width bucket of heights, and the last id of a bucket takes the first id
of the next non-empty bucket from a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BUCKET_WIDTH = 1 << 16


def archive_stats(ids: DataFrame) -> DataFrame:
    """One row: rows, max_id (-1 when empty), exact distinct_ids."""
    return ids.agg(F.count("*").alias("rows"),
                   F.coalesce(F.max("id"), F.lit(-1)).cast("bigint").alias("max_id"),
                   F.count_distinct("id").alias("distinct_ids"))


def gap_runs(ids: DataFrame, bucket_width: int = _BUCKET_WIDTH) -> DataFrame:
    """Maximal runs ``(gap_start, gap_end)`` of heights in ``[0, max(id)]`` that are not ids."""
    distinct = ids.select("id").where(F.col("id") >= 0).distinct()
    bucketed = distinct.withColumn("bucket", F.floor(F.col("id") / bucket_width).cast("bigint"))
    in_bucket = bucketed.withColumn(
        "next_id", F.lead("id").over(Window.partitionBy("bucket").orderBy("id")))
    firsts = bucketed.groupBy("bucket").agg(F.min("id").alias("first_id"))
    # one row per non-empty bucket: small, and only ordered among themselves
    following = firsts.select(
        "bucket", F.lead("first_id").over(Window.orderBy("bucket")).alias("next_bucket_first"))
    succ = (in_bucket.join(following, "bucket", "left")
            .select("id", F.coalesce("next_id", "next_bucket_first").alias("succ")))
    inner = succ.where(F.col("succ") > F.col("id") + 1).select(
        (F.col("id") + 1).alias("gap_start"), (F.col("succ") - 1).alias("gap_end"))
    lead_gap = firsts.agg(F.min("first_id").alias("m")).where(F.col("m") > 0).select(
        F.lit(0).cast("bigint").alias("gap_start"), (F.col("m") - 1).alias("gap_end"))
    return inner.unionByName(lead_gap)


def archive_audit(ids: DataFrame) -> DataFrame:
    """Gap runs below the highest id, with the archive's counts on every row."""
    stats = archive_stats(ids).first()
    gaps = gap_runs(ids).withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)
    return gaps.select("gap_start", "gap_end", "gap_size",
                       F.lit(stats["rows"]).cast("bigint").alias("stored"),
                       F.lit(stats["distinct_ids"]).cast("bigint").alias("distinct_ids"),
                       F.lit(stats["max_id"]).cast("bigint").alias("max_id"))


def missing_heights(spark: SparkSession, ids: DataFrame, tip: int | None = None) -> DataFrame:
    """Every height in ``[0, tip]`` that is not an id; tip defaults to ``max(id)``."""
    if tip is None:
        top = ids.agg(F.max("id")).first()[0]
        if top is None:
            return spark.createDataFrame([], "height bigint")
        tip = int(top)
    heights = spark.range(0, tip + 1).withColumnRenamed("id", "height")
    stored = ids.select(F.col("id").alias("height")).distinct()
    return heights.join(stored, "height", "left_anti")


def keyset_page(ids: DataFrame, cursor: int = -1, size: int = 1024) -> DataFrame:
    """The ``size`` smallest ids above ``cursor``, ascending: one page of a full scan."""
    return ids.select("id").where(F.col("id") > cursor).orderBy("id").limit(size)


def first_rows(archive: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` rows with the smallest id."""
    return archive.orderBy("id").limit(n)


def ingest_rate(log: DataFrame, seconds: int = 10) -> DataFrame:
    """Per aligned interval of the writer's log: blocks, transactions, failures, latency range.

    Exact repeated rows count once. Both steps combine map-side before they
    shuffle, so a burst of writes in one interval never lands whole in one
    task: the de-duplication shuffles by the full row, the counts by interval.
    """
    w = F.window("ts", f"{seconds} seconds")
    rows = log.select(w.alias("w"), "ts", "height", "tx_number", "write_ms")
    rows = rows.dropDuplicates(["w", "ts", "height", "tx_number", "write_ms"])
    return interval_counts(rows)


def interval_counts(rows: DataFrame) -> DataFrame:
    ok = F.col("write_ms").isNotNull()
    return rows.groupBy("w").agg(
        F.count(F.when(ok, 1)).alias("blocks"),
        F.coalesce(F.sum(F.when(ok, F.col("tx_number"))), F.lit(0)).cast("bigint").alias("transactions"),
        F.count(F.when(~ok, 1)).alias("failures"),
        F.min("write_ms").alias("min_write_ms"), F.max("write_ms").alias("max_write_ms"),
    ).select(F.col("w.start").alias("window_start"), "blocks", "transactions", "failures",
             "min_write_ms", "max_write_ms")


# Equivalent SQL (DuckDB, over views ``block_archive`` and ``ingest_log``).
ARCHIVE_STATS_SQL = """
SELECT count(*) AS rows, coalesce(max(id), -1) AS max_id, count(DISTINCT id) AS distinct_ids
FROM block_archive"""

MISSING_HEIGHTS_SQL = """
SELECT h.range AS height
FROM range(0, (SELECT coalesce(max(id), -1) + 1 FROM block_archive)) h
WHERE h.range NOT IN (SELECT id FROM block_archive)"""

ARCHIVE_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM block_archive WHERE id >= 0),
nxt AS (SELECT id, lead(id) OVER (ORDER BY id) AS succ FROM ids),
gaps AS (
  SELECT id + 1 AS gap_start, succ - 1 AS gap_end FROM nxt WHERE succ > id + 1
  UNION ALL
  SELECT 0, min(id) - 1 FROM ids HAVING min(id) > 0
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS gap_size,
       (SELECT count(*) FROM block_archive) AS stored,
       (SELECT count(DISTINCT id) FROM block_archive) AS distinct_ids,
       (SELECT coalesce(max(id), -1) FROM block_archive) AS max_id
FROM gaps"""

INGEST_RATE_SQL = """
WITH rows AS (SELECT DISTINCT ts, height, tx_number, write_ms FROM ingest_log)
SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AT TIME ZONE 'UTC' AS window_start,
       count(write_ms) AS blocks,
       CAST(coalesce(sum(CASE WHEN write_ms IS NOT NULL THEN tx_number END), 0) AS BIGINT) AS transactions,
       count(*) - count(write_ms) AS failures,
       min(write_ms) AS min_write_ms, max(write_ms) AS max_write_ms
FROM rows GROUP BY 1"""

KEYSET_PAGE_SQL = "SELECT id FROM block_archive WHERE id > -1 ORDER BY id LIMIT 1024"

FIRST_ROWS_SQL = "SELECT id, block_json FROM block_archive ORDER BY id LIMIT 1"
