"""Topic messages as a consumer reads them: ``(topic, partition, offset, key, value, timestamp)``.

Works on any DataFrame with Kafka's columns, batch or streaming: a Parquet
file log, or ``spark.read.format("kafka")`` on a cluster that has the
connector. A record repeated at one position is one record; positions are
de-duplicated on ``(topic, partition, offset)``, keys that spread evenly.

Values are UTF-8 JSON in one of two dialects (see ``schemas``). Parsing is
``from_json`` in the JVM; a record that is NULL, not UTF-8, not a JSON
object, or has no id is diverted with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe import schemas as S
from blockframe.functions.wire import clean_address, is_json, strict_json, with_columns_once

POSITION = ["topic", "partition", "offset"]


def utf8_text(binary: Column) -> Column:
    """Bytes as text; invalid UTF-8 sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def distinct_positions(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(POSITION)


def classify(log: DataFrame) -> DataFrame:
    """Adds ``text``, ``tx`` and ``block`` (parsed by topic), ``reason`` and ``dialect``.

    ``reason`` is NULL for usable records, else 'null', 'not_json' or 'no_id'.
    ``dialect`` is 'current' or 'legacy' for JSON objects, usable or without
    an id ('unknown' for a block message with neither a height nor a
    difficulty in its header). Rows that have these columns are returned as they are.
    """
    if {"tx", "block", "reason", "msg_id", "dialect"} <= set(log.columns):
        return log
    text = F.try_validate_utf8(F.col("value").cast("string"))
    rows = log.withColumn("text", text)
    braced = F.col("text").rlike(r"^[ \t\r\n]*\{")
    tx = F.when(F.col("topic") == "tx", strict_json(F.col("text"), S.ANY_TX_MESSAGE))
    block = F.when(F.col("topic") == "block", strict_json(F.col("text"), S.ANY_BLOCK_MESSAGE))
    rows = with_columns_once(rows, tx=tx, block=block)
    msg_id = F.when(F.col("topic") == "tx", F.col("tx.hash")).otherwise(F.col("block.block_id"))
    # A record whose id parsed is a JSON object; only the others are parsed a
    # second time to tell text that is not JSON from an object without an id.
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.col("text").isNull(), F.lit("not_json"))
              .when(msg_id.isNotNull() & braced, F.lit(None))
              .when(~(braced & is_json(F.col("text"))), F.lit("not_json"))
              .otherwise(F.lit("no_id")))
    is_tx = F.col("topic") == "tx"
    current = F.when(is_tx, F.col("tx.tx_out_list").isNotNull()).otherwise(
        F.col("block.block_height").isNotNull())
    legacy = F.when(is_tx, F.col("tx.tx_out_list").isNull()).otherwise(
        F.col("block.block_height").isNull() & F.col("block.header.difficulty").isNotNull())
    dialect = F.when(current, "current").when(legacy, "legacy").otherwise("unknown")
    parsed = F.col("reason").isNull() | (F.col("reason") == "no_id")
    return (rows.withColumn("reason", reason).withColumn("msg_id", msg_id)
            .withColumn("dialect", F.when(parsed, dialect)))


def quarantine(log: DataFrame) -> DataFrame:
    """One row per bad record position: topic, partition, offset, reason, value_len."""
    bad = classify(distinct_positions(log)).where(F.col("reason").isNotNull())
    return bad.select(*POSITION, "reason",
                      F.when(F.col("reason") != "null", F.length("value")).cast("int").alias("value_len"))


def parse_messages(log: DataFrame) -> DataFrame:
    """Current-dialect usable records as flat typed rows (bad and older ones excluded)."""
    rows = classify(distinct_positions(log)).where(
        F.col("reason").isNull() & (F.col("dialect") == "current"))
    is_tx = F.col("topic") == "tx"
    return rows.select(
        *POSITION, F.col("msg_id").alias("id"),
        F.when(is_tx, F.col("tx.block_id")).otherwise(F.col("block.block_id")).alias("block_id"),
        F.when(~is_tx, F.col("block.block_height")).alias("height"),
        F.when(is_tx, F.col("tx.block_time")).otherwise(F.col("block.header.time")).alias("time"),
        F.when(is_tx, F.size("tx.tx_in_list")).cast("int").alias("n_in"),
        F.when(is_tx, F.size("tx.tx_out_list")).cast("int").alias("n_out"))


def parse_legacy_messages(log: DataFrame) -> DataFrame:
    """Older-dialect records normalized to the current fields; absent ones stay NULL."""
    rows = classify(distinct_positions(log)).where(
        F.col("reason").isNull() & (F.col("dialect") == "legacy"))
    is_tx = F.col("topic") == "tx"
    outs = F.coalesce(F.col("tx.outputs"), F.array())
    return rows.select(
        *POSITION, F.col("msg_id").alias("id"),
        F.when(~is_tx, F.col("block.header.difficulty")).alias("difficulty"),
        F.lit(None).cast("bigint").alias("height"), F.lit(None).cast("bigint").alias("block_time"),
        F.when(is_tx, F.size(F.coalesce(F.col("tx.inputs"), F.array()))).cast("int").alias("n_in"),
        F.when(is_tx, F.size(outs)).cast("int").alias("n_out"),
        F.when(is_tx, F.aggregate(outs, F.lit(0).cast("bigint"),
                                  lambda a, o: a + F.coalesce(o["value"], F.lit(0)))).alias("out_value"))


def tx_records(log: DataFrame, require_id: bool = True) -> DataFrame:
    """Usable tx messages of either dialect as transaction records with their position.

    The older dialect's ``inputs`` / ``outputs`` stand in for the lists and
    its block_time is NULL. Placeholder addresses become NULL and ``vout``
    is the position in the message's list. With ``require_id`` off, JSON
    objects without a hash are kept too.
    """
    rows = classify(log.where(F.col("topic") == "tx"))
    ok = F.col("reason").isNull()
    rows = rows.where(ok if require_id else ok | (F.col("reason") == "no_id"))
    legacy = F.col("dialect") == "legacy"
    outs = F.coalesce(F.when(legacy, F.col("tx.outputs")).otherwise(F.col("tx.tx_out_list")), F.array())
    ins = F.coalesce(F.when(legacy, F.col("tx.inputs")).otherwise(F.col("tx.tx_in_list")), F.array())
    return rows.select(
        *POSITION, "timestamp", F.col("tx.hash").alias("tx_id"),
        F.col("tx.block_id").alias("block_id"),
        F.when(~legacy, F.col("tx.block_time")).alias("block_time"),
        F.col("tx.version").alias("version_no"),
        F.transform(ins, lambda i: i.withField("address", clean_address(i["address"]))).alias("tx_in_list"),
        F.transform(outs, lambda o, k: o.withField("address", clean_address(o["address"]))
                    .withField("vout", k)).alias("tx_out_list"),
        F.col("tx.nLockTime").alias("lock_time"))


def block_records(log: DataFrame) -> DataFrame:
    """Usable block messages of either dialect as block records with their position."""
    rows = classify(log.where(F.col("topic") == "block")).where(F.col("reason").isNull())
    h = F.col("block.header")
    return rows.select(
        *POSITION, "timestamp", F.col("block.block_id").alias("block_id"),
        F.col("block.block_height").alias("block_height"),
        F.col("block.tx_number").alias("tx_number"),
        F.coalesce(F.col("block.difficulty"), h["difficulty"]).alias("difficulty"),
        F.struct(h["hash"].alias("hash"), h["version"].alias("version"),
                 h["prevHash"].alias("prev_hash"), h["merkleRoot"].alias("merkle_root"),
                 h["time"].alias("time"), h["bits"].alias("bits"),
                 h["nonce"].alias("nonce")).alias("header"))


def replayed_messages(log: DataFrame) -> DataFrame:
    """tx hashes published at two or more distinct positions, as producer retries do."""
    rows = classify(distinct_positions(log.where(F.col("topic") == "tx")))
    rows = rows.where(F.col("reason").isNull()).select(
        F.col("msg_id").alias("tx_id"), "partition", "offset", "timestamp",
        F.sha2("value", 256).alias("digest"))
    per_part = rows.groupBy("tx_id", "partition").agg(
        F.count("*").alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.min(F.struct("timestamp", "offset")).alias("earliest"),
        F.min("digest").alias("dmin"), F.max("digest").alias("dmax"))
    per_tx = per_part.groupBy("tx_id").agg(
        F.sum("n").alias("copies"),
        F.min_by(F.struct("lo", "hi"),
                 F.struct(F.col("earliest.timestamp"), F.col("earliest.offset"), F.col("partition"))
                 ).alias("span"),
        (F.min("dmin") == F.max("dmax")).alias("same_value"))
    return per_tx.where(F.col("copies") >= 2).select(
        "tx_id", "copies", F.col("span.lo").alias("first_offset"),
        F.col("span.hi").alias("last_offset"), "same_value")


def log_partition_lag(log: DataFrame, saved: DataFrame) -> DataFrame:
    """Per topic partition in the log: saved position, end offset, pending records, oldest pending."""
    positions = distinct_positions(log.select(*POSITION, "timestamp"))
    saved_one = saved.dropDuplicates(["topic", "partition"]).withColumnRenamed("offset", "saved")
    joined = positions.join(saved_one, ["topic", "partition"], "left")
    pending = F.col("saved").isNull() | (F.col("offset") >= F.col("saved"))
    return joined.groupBy("topic", "partition").agg(
        F.first("saved", ignorenulls=True).alias("saved"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.when(pending, 1)).alias("pending"),
        F.min(F.when(pending, F.col("timestamp"))).alias("oldest_pending"))


def output_address_counts(log: DataFrame) -> DataFrame:
    """Per receiving address in tx messages (either dialect): number of outputs."""
    txs = tx_records(distinct_positions(log), require_id=False)
    addrs = txs.select(F.explode("tx_out_list.address").alias("address"))
    return addrs.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count("*").alias("outputs"))


def heavy_receivers(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses receiving more than ``share`` of all counted outputs.

    Counts are exact: ``groupBy`` combines map-side, so even an address that
    receives a third of all outputs costs one partial row per task.
    """
    counts = output_address_counts(log)
    total = counts.agg(F.sum("outputs")).first()[0] or 0
    return counts.where(F.col("outputs") > F.lit(share * total)).select("address", "outputs")


# Equivalent SQL (DuckDB, over views ``message_log`` and ``saved_offsets``).
LOG_PARTITION_LAG_SQL = """
WITH pos AS (SELECT topic, "partition", "offset", min("timestamp") AS ts
             FROM message_log GROUP BY ALL),
saved AS (SELECT DISTINCT topic, "partition", "offset" AS saved FROM saved_offsets)
SELECT p.topic, p."partition", any_value(s.saved) AS saved, max(p."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE s.saved IS NULL OR p."offset" >= s.saved) AS pending,
       min(p.ts) FILTER (WHERE s.saved IS NULL OR p."offset" >= s.saved) AT TIME ZONE 'UTC' AS oldest_pending
FROM pos p LEFT JOIN saved s USING (topic, "partition")
GROUP BY p.topic, p."partition\""""

# Equivalent SQL for the parsing above: one row per record position, its text,
# reason (NULL when usable) and dialect.
MESSAGE_RECORDS_CTE = """
pos AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts,
         any_value(key) AS key
  FROM message_log GROUP BY topic, "partition", "offset"
), txt AS (
  SELECT *, try(decode(value)) AS text FROM pos
), obj AS (
  SELECT *, text IS NOT NULL AND json_valid(text) AND ltrim(text) LIKE '{%' AS is_obj FROM txt
), rec AS (
  SELECT *,
    CASE WHEN is_obj THEN
      CASE WHEN topic = 'tx' THEN json_extract_string(text, '$.hash')
           ELSE json_extract_string(text, '$.block_id') END END AS msg_id
  FROM obj
), recs AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null' WHEN NOT is_obj THEN 'not_json'
         WHEN msg_id IS NULL THEN 'no_id' END AS reason,
    CASE WHEN is_obj THEN
      CASE WHEN topic = 'tx' THEN
             CASE WHEN json_extract(text, '$.tx_out_list') IS NOT NULL THEN 'current' ELSE 'legacy' END
           WHEN json_extract(text, '$.block_height') IS NOT NULL THEN 'current'
           WHEN json_extract(text, '$.header.difficulty') IS NOT NULL THEN 'legacy'
           ELSE 'unknown' END END AS dialect
  FROM rec
)"""

PARSE_MESSAGES_SQL = "WITH " + MESSAGE_RECORDS_CTE + """
SELECT topic, "partition", "offset", msg_id AS id, json_extract_string(text, '$.block_id') AS block_id,
       CASE WHEN topic <> 'tx' THEN CAST(json_extract(text, '$.block_height') AS BIGINT) END AS height,
       CASE WHEN topic = 'tx' THEN CAST(json_extract(text, '$.block_time') AS BIGINT)
            ELSE CAST(json_extract(text, '$.header.time') AS BIGINT) END AS time,
       CASE WHEN topic = 'tx' THEN CAST(json_array_length(json_extract(text, '$.tx_in_list')) AS INT) END AS n_in,
       CASE WHEN topic = 'tx' THEN CAST(json_array_length(json_extract(text, '$.tx_out_list')) AS INT) END AS n_out
FROM recs WHERE reason IS NULL AND dialect = 'current'"""

PARSE_LEGACY_MESSAGES_SQL = "WITH " + MESSAGE_RECORDS_CTE + """
SELECT topic, "partition", "offset", msg_id AS id,
       CASE WHEN topic <> 'tx' THEN CAST(json_extract(text, '$.header.difficulty') AS DOUBLE) END AS difficulty,
       CAST(NULL AS BIGINT) AS height, CAST(NULL AS BIGINT) AS block_time,
       CASE WHEN topic = 'tx' THEN CAST(coalesce(json_array_length(json_extract(text, '$.inputs')), 0) AS INT) END AS n_in,
       CASE WHEN topic = 'tx' THEN CAST(coalesce(json_array_length(json_extract(text, '$.outputs')), 0) AS INT) END AS n_out,
       CASE WHEN topic = 'tx' THEN CAST(coalesce(list_sum(list_transform(
              json_extract(text, '$.outputs[*].value'), lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) END AS out_value
FROM recs WHERE reason IS NULL AND dialect = 'legacy'"""

QUARANTINE_BAD_MESSAGES_SQL = "WITH " + MESSAGE_RECORDS_CTE + """
SELECT topic, "partition", "offset", reason,
       CASE WHEN reason <> 'null' THEN CAST(octet_length(value) AS INT) END AS value_len
FROM recs WHERE reason IS NOT NULL"""

REPLAYED_MESSAGES_SQL = "WITH " + MESSAGE_RECORDS_CTE + """
, ok AS (SELECT msg_id AS tx_id, "partition", "offset", ts, value FROM recs
         WHERE topic = 'tx' AND reason IS NULL)
, first_part AS (
  SELECT tx_id, "partition" AS p FROM (
    SELECT tx_id, "partition", row_number() OVER (PARTITION BY tx_id ORDER BY ts, "offset", "partition") AS rn
    FROM ok) WHERE rn = 1)
, span AS (SELECT tx_id, "partition" AS p, min("offset") AS first_offset, max("offset") AS last_offset
           FROM ok GROUP BY tx_id, "partition")
, agg AS (SELECT tx_id, count(*) AS copies, count(DISTINCT value) = 1 AS same_value FROM ok
          GROUP BY tx_id HAVING count(*) >= 2)
SELECT a.tx_id, a.copies, s.first_offset, s.last_offset, a.same_value
FROM agg a JOIN first_part f ON f.tx_id = a.tx_id JOIN span s ON s.tx_id = a.tx_id AND s.p = f.p"""

APPROX_TOP_RECEIVERS_SQL = "WITH " + MESSAGE_RECORDS_CTE + """
, outs AS (
  SELECT unnest(CASE WHEN dialect = 'legacy' THEN json_extract(text, '$.outputs[*].address')
                     ELSE json_extract(text, '$.tx_out_list[*].address') END) AS a
  FROM recs WHERE topic = 'tx' AND (reason IS NULL OR reason = 'no_id'))
, counts AS (SELECT json_extract_string(a, '$') AS address, count(*) AS outputs FROM outs
             WHERE json_extract_string(a, '$') NOT IN ('false', '') GROUP BY 1)
SELECT address, outputs FROM counts
WHERE outputs > 0.01 * (SELECT sum(outputs) FROM counts)"""
