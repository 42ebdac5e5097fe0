"""Analyses over the archive and decoded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframe.operators.archive import ARCHIVE_OUTPUTS_CTE, outputs


def utc_day(epoch_seconds):
    """UTC calendar day of an epoch-seconds column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def top_receivers(txs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` addresses that received the most value over all listed outputs.

    ``txs`` is ``archive.transactions`` (every document counts, repeats
    included). The group-by combines map-side, so a hot exchange address
    costs one partial row per task; only the top ``n`` rows are ranked.
    """
    outs = outputs(txs).where(F.col("address").isNotNull())
    totals = outs.groupBy(F.col("address").alias("receiver")).agg(
        F.sum("value").cast("bigint").alias("total"), F.count("*").alias("outputs"))
    top = totals.orderBy(F.col("total").desc(), F.col("receiver")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total").desc(), F.col("receiver"))).cast("int"))
    return ranked.select("rank", "receiver", "total", "outputs")


def daily_chain_activity(docs: DataFrame) -> DataFrame:
    """Per UTC day of header time: documents, transactions, outputs, value and coinbase value.

    Per-document figures come from array expressions, so only one small
    row per document reaches the group-by.
    """
    def out_values(t):
        return F.aggregate(F.coalesce(t["tx_out_list"], F.array()), F.lit(0).cast("bigint"),
                           lambda a, o: a + F.coalesce(o["value"], F.lit(0)))

    per_doc = docs.select(
        utc_day(F.col("block.header.time")).alias("day"),
        F.size("tx").alias("n_tx"),
        F.aggregate("tx", F.lit(0).cast("bigint"),
                    lambda a, t: a + F.coalesce(F.size(t["tx_out_list"]), F.lit(0))).alias("n_out"),
        F.aggregate("tx", F.lit(0).cast("bigint"), lambda a, t: a + out_values(t)).alias("value"),
        F.coalesce(out_values(F.col("tx")[0]), F.lit(0)).alias("cb"))
    return per_doc.groupBy("day").agg(
        F.count("*").alias("blocks"), F.sum("n_tx").cast("bigint").alias("transactions"),
        F.sum("n_out").cast("bigint").alias("outputs"), F.sum("value").cast("bigint").alias("value"),
        F.sum("cb").cast("bigint").alias("coinbase_value"))


def approx_distinct_receivers(txs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct receiving addresses per UTC day of block time (HyperLogLog++)."""
    outs = outputs(txs).where(F.col("address").isNotNull())
    return outs.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.approx_count_distinct("address", rsd).alias("receivers"))


def archive_conflicts(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Heights where the archived block is none of the decodable raw blocks at that height."""
    raw = blocks.select("height", "block_id").distinct().groupBy("height").agg(
        F.array_sort(F.collect_set("block_id")).alias("raw_ids"))
    stored = docs.select(F.col("id").alias("height"), F.col("block.block_id").alias("archived_id"))
    both = stored.join(raw, "height")
    return both.where(~F.array_contains("raw_ids", F.col("archived_id"))).select(
        "height", "archived_id", "raw_ids", F.size("raw_ids").cast("int").alias("raw_count"))


TOP_RECEIVERS_SQL = """
WITH txs AS (
  SELECT unnest(json_extract(block_json, '$.tx[*]')) AS t FROM block_archive WHERE json_valid(block_json)
), all_outs AS (
  SELECT unnest(json_extract(t, '$.tx_out_list[*]')) AS o FROM txs
), totals AS (
  SELECT json_extract_string(o, '$.address') AS receiver,
         CAST(sum(CAST(json_extract(o, '$.value') AS BIGINT)) AS BIGINT) AS total,
         count(*) AS outputs
  FROM all_outs
  WHERE json_extract_string(o, '$.address') NOT IN ('false', '')
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, receiver) AS INT) AS rank, receiver, total, outputs
FROM totals ORDER BY total DESC, receiver LIMIT 10"""

DAILY_CHAIN_ACTIVITY_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, per_doc AS (
  SELECT d.id, CAST(to_timestamp(CAST(json_extract(d.block_json, '$.block.header.time') AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day,
         json_array_length(json_extract(d.block_json, '$.tx')) AS n_tx
  FROM docs d
), out_sums AS (
  SELECT t.id, count(o.o) AS n_out,
         coalesce(sum(CAST(json_extract(o.o, '$.value') AS BIGINT)), 0) AS value,
         coalesce(sum(CASE WHEN t.tx_pos = 0 THEN CAST(json_extract(o.o, '$.value') AS BIGINT) END), 0) AS cb
  FROM txs t LEFT JOIN (SELECT id, tx_pos, unnest(json_extract(t, '$.tx_out_list[*]')) AS o FROM txs) o
    ON o.id = t.id AND o.tx_pos = t.tx_pos
  GROUP BY t.id
)
SELECT p.day, count(*) AS blocks, CAST(sum(p.n_tx) AS BIGINT) AS transactions,
       CAST(sum(coalesce(s.n_out, 0)) AS BIGINT) AS outputs, CAST(sum(coalesce(s.value, 0)) AS BIGINT) AS value,
       CAST(sum(coalesce(s.cb, 0)) AS BIGINT) AS coinbase_value
FROM per_doc p LEFT JOIN out_sums s ON s.id = p.id
GROUP BY p.day"""
