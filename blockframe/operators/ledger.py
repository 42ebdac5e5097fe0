"""Value flow over archived transactions: spent outputs, transfers, balances, fees.

All joins here are equi-joins on the outpoint ``(tx hash, output index)``,
whose hash part is uniformly distributed, so they shuffle evenly however
skewed the addresses are. Per-address work is done with ``groupBy``, whose
map-side partial aggregation absorbs a hot address before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.operators.archive import ARCHIVE_OUTPUTS_CTE, Ledger, inputs, outputs


def store_ledger(distinct_txs: DataFrame, table: str, location: str, buckets: int | None = None) -> Ledger:
    """Write every input and output once, as catalog table ``table`` at ``location``, and return them.

    Outputs are bucketed by the place they have (hash and index), inputs by
    the place they spend. Both halves of a spent output so lie in the same
    bucket, and the joins of this module need no shuffle, however often they
    run. ``buckets`` defaults to the session's shuffle partitions.
    """
    spark = distinct_txs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry = lambda side, x, hash_, index, pos, value: F.struct(
        F.lit(side).alias("side"), hash_.alias("point_tx"), index.cast("bigint").alias("point_index"),
        pos.cast("int").alias("pos"), value.cast("bigint").alias("number"), x["address"].alias("address"))
    outs = F.transform("tx_out_list", lambda o: entry("out", o, F.col("tx_id"), o["vout"], o["vout"], o["value"]))
    ins = F.transform("tx_in_list", lambda x, i: entry("in", x, x["previous_tx_hash"], x["output_tx_id"], i, x["sequence_no"]))
    rows = distinct_txs.select("tx_id", "block_time", F.explode(F.concat(outs, ins)).alias("e")).select("tx_id", "block_time", "e.*")
    (rows.repartition(buckets, "point_tx", "point_index").write.partitionBy("side")
     .bucketBy(buckets, "point_tx", "point_index").option("path", location).saveAsTable(table))
    return open_ledger(spark, table)


def open_ledger(spark: SparkSession, table: str) -> Ledger:
    """The inputs and outputs that ``store_ledger`` wrote."""
    rows = spark.table(table)
    ins = rows.where("side = 'in'").select(
        "tx_id", F.col("pos").alias("vin"), F.col("point_tx").alias("previous_tx_hash"),
        F.col("point_index").alias("output_tx_id"), F.col("number").alias("sequence_no"), "address", "block_time")
    outs = rows.where("side = 'out'").select(
        F.col("point_tx").alias("tx_id"), F.col("point_index").alias("vout"), F.col("number").alias("value"), "address", "block_time")
    return Ledger(ins, outs)


def _outpoints(distinct_txs: DataFrame | Ledger) -> DataFrame:
    return outputs(distinct_txs).select(
        F.col("tx_id").alias("out_tx_id"), F.col("vout").cast("bigint").alias("out_vout"),
        F.col("value").alias("spent_amount"), F.col("address").alias("spent_address"))


def resolve_inputs(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Every input with the amount and address of the output it spends (NULL if not stored)."""
    return _resolved(distinct_txs).drop("block_time")


def _resolved(distinct_txs: DataFrame | Ledger) -> DataFrame:
    ins = inputs(distinct_txs)
    outs = _outpoints(distinct_txs)
    joined = ins.join(outs, (F.col("previous_tx_hash") == F.col("out_tx_id"))
                      & (F.col("output_tx_id") == F.col("out_vout")), "left")
    return joined.select("tx_id", "vin", "previous_tx_hash", "output_tx_id",
                         F.col("address").alias("input_address"), "spent_amount", "spent_address", "block_time")


def spent_flags(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Every distinct output with ``spent``: whether any input references it."""
    outs = outputs(distinct_txs)
    refs = (inputs(distinct_txs).select(F.col("previous_tx_hash").alias("ref_tx"),
                                        F.col("output_tx_id").alias("ref_vout"))
            .distinct())
    joined = outs.join(refs, (F.col("tx_id") == F.col("ref_tx"))
                       & (F.col("vout").cast("bigint") == F.col("ref_vout")), "left")
    return joined.select("tx_id", F.col("vout").cast("int").alias("vout"), "value", "address", "block_time",
                         F.col("ref_vout").isNotNull().alias("spent"))


def unspent_outputs(distinct_txs: DataFrame | Ledger) -> DataFrame:
    outs = outputs(distinct_txs)
    refs = inputs(distinct_txs).select(F.col("previous_tx_hash").alias("ref_tx"),
                                       F.col("output_tx_id").alias("ref_vout"))
    return (outs.join(refs, (F.col("tx_id") == F.col("ref_tx"))
                      & (F.col("vout").cast("bigint") == F.col("ref_vout")), "left_anti")
            .select("tx_id", F.col("vout").cast("int").alias("vout"), "value", "address", "block_time"))


def address_balances(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Per output address: received, spent, balance of unspent outputs, unspent count."""
    flags = spent_flags(distinct_txs).where(F.col("address").isNotNull())
    agg = flags.groupBy("address").agg(
        F.sum("value").alias("received"),
        F.coalesce(F.sum(F.when(F.col("spent"), F.col("value"))), F.lit(0)).alias("spent"),
        F.count(F.when(~F.col("spent"), 1)).alias("unspent_count"))
    return agg.select("address", F.col("received").cast("bigint").alias("received"),
                      F.col("spent").cast("bigint").alias("spent"),
                      (F.col("received") - F.col("spent")).cast("bigint").alias("balance"),
                      "unspent_count")


def address_received_totals(distinct_txs: DataFrame | Ledger) -> DataFrame:
    outs = outputs(distinct_txs).where(F.col("address").isNotNull())
    return outs.groupBy("address").agg(
        F.sum("value").cast("bigint").alias("received"), F.count("*").alias("outputs"),
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"))


def tx_fees(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Fee of each transaction whose inputs all resolve to stored outputs."""
    return fees(distinct_txs).drop("block_time")


def fees(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """The same with the transaction's block time."""
    per_tx = _resolved(distinct_txs).groupBy("tx_id").agg(
        F.first("block_time").alias("block_time"),
        F.count("*").cast("int").alias("n_in"),
        F.count("spent_amount").cast("int").alias("n_resolved"),
        F.sum("spent_amount").cast("bigint").alias("in_value"))
    out_value = outputs(distinct_txs).groupBy("tx_id").agg(F.sum("value").alias("out_value"))
    full = per_tx.where(F.col("n_in") == F.col("n_resolved")).join(out_value, "tx_id", "left").withColumn(
        "out_value", F.coalesce("out_value", F.lit(0)).cast("bigint"))
    return full.select("tx_id", "in_value", "out_value",
                       (F.col("in_value") - F.col("out_value")).alias("fee"), "n_in", "block_time")


def transfers(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """The transfers table: one row per output, with the dominant sender and BTC amount.

    The sender is the input address that contributed the most resolved value
    (ties: smallest address); NULL when no input resolves to an addressed output.
    """
    resolved = resolve_inputs(distinct_txs).where(F.col("spent_address").isNotNull())
    per_addr = resolved.groupBy("tx_id", "spent_address").agg(F.sum("spent_amount").alias("total"))
    sender = per_addr.groupBy("tx_id").agg(
        F.min_by("spent_address", F.struct(-F.col("total"), F.col("spent_address"))).alias("sender"))
    outs = outputs(distinct_txs)
    joined = outs.join(sender, "tx_id", "left")
    return joined.select(
        F.concat_ws(":", "tx_id", F.col("vout").cast("string")).alias("id"),
        F.timestamp_seconds("block_time").alias("when"), "sender",
        F.col("address").alias("receiver"),
        (F.col("value").cast("decimal(20,0)") / F.lit(100000000)).cast("decimal(16,8)").alias("amount"))


# Equivalent SQL (DuckDB, over a view ``block_archive``).
ADDRESS_RECEIVED_TOTALS_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, o2 AS (SELECT NULLIF(NULLIF(json_extract_string(o, '$.address'), 'false'), '') AS address,
                CAST(json_extract(o, '$.value') AS BIGINT) AS value, block_time FROM outs)
SELECT address, CAST(sum(value) AS BIGINT) AS received, count(*) AS outputs,
       min(block_time) AS first_time, max(block_time) AS last_time
FROM o2 WHERE address IS NOT NULL GROUP BY address"""

UNSPENT_OUTPUTS_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, refs AS (SELECT DISTINCT json_extract_string(i, '$.previous_tx_hash') AS tx_id,
                           CAST(json_extract(i, '$.output_tx_id') AS BIGINT) AS vout FROM ins)
SELECT o.tx_id, CAST(o.vout AS INT) AS vout, CAST(json_extract(o.o, '$.value') AS BIGINT) AS value,
       NULLIF(NULLIF(json_extract_string(o.o, '$.address'), 'false'), '') AS address, o.block_time
FROM outs o ANTI JOIN refs r ON r.tx_id = o.tx_id AND r.vout = o.vout"""

RESOLVE_INPUTS_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
SELECT i.tx_id, CAST(i.vin AS INT) AS vin,
       json_extract_string(i.i, '$.previous_tx_hash') AS previous_tx_hash,
       CAST(json_extract(i.i, '$.output_tx_id') AS BIGINT) AS output_tx_id,
       NULLIF(NULLIF(json_extract_string(i.i, '$.address'), 'false'), '') AS input_address,
       CAST(json_extract(o.o, '$.value') AS BIGINT) AS spent_amount,
       NULLIF(NULLIF(json_extract_string(o.o, '$.address'), 'false'), '') AS spent_address
FROM ins i LEFT JOIN outs o
  ON o.tx_id = json_extract_string(i.i, '$.previous_tx_hash')
 AND o.vout = CAST(json_extract(i.i, '$.output_tx_id') AS BIGINT)"""

RESOLVED_CTE = """
, resolved AS (
  SELECT i.tx_id, i.vin, o.tx_id IS NOT NULL AS found,
         CAST(json_extract(o.o, '$.value') AS BIGINT) AS spent_amount,
         NULLIF(NULLIF(json_extract_string(o.o, '$.address'), 'false'), '') AS spent_address
  FROM ins i LEFT JOIN outs o
    ON o.tx_id = json_extract_string(i.i, '$.previous_tx_hash')
   AND o.vout = CAST(json_extract(i.i, '$.output_tx_id') AS BIGINT)
)"""

TX_FEES_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + RESOLVED_CTE + """
, per_tx AS (SELECT tx_id, count(*) AS n_in, count(*) FILTER (WHERE found) AS n_found,
                    CAST(sum(spent_amount) AS BIGINT) AS in_value FROM resolved GROUP BY tx_id)
, out_value AS (
  SELECT json_extract_string(t, '$.hash') AS tx_id,
         CAST(coalesce(list_sum(list_transform(json_extract(t, '$.tx_out_list[*].value'),
                                               lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) AS out_value
  FROM dtx)
SELECT p.tx_id, p.in_value, o.out_value, p.in_value - o.out_value AS fee, CAST(p.n_in AS INT) AS n_in
FROM per_tx p JOIN out_value o ON o.tx_id = p.tx_id WHERE p.n_in = p.n_found"""

ADDRESS_BALANCES_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, refs AS (SELECT DISTINCT json_extract_string(i, '$.previous_tx_hash') AS tx_id,
                           CAST(json_extract(i, '$.output_tx_id') AS BIGINT) AS vout FROM ins)
, flagged AS (
  SELECT NULLIF(NULLIF(json_extract_string(o.o, '$.address'), 'false'), '') AS address,
         CAST(json_extract(o.o, '$.value') AS BIGINT) AS value, r.tx_id IS NOT NULL AS spent
  FROM outs o LEFT JOIN refs r ON r.tx_id = o.tx_id AND r.vout = o.vout)
SELECT address, CAST(sum(value) AS BIGINT) AS received,
       CAST(coalesce(sum(value) FILTER (WHERE spent), 0) AS BIGINT) AS spent,
       CAST(sum(value) - coalesce(sum(value) FILTER (WHERE spent), 0) AS BIGINT) AS balance,
       count(*) FILTER (WHERE NOT spent) AS unspent_count
FROM flagged WHERE address IS NOT NULL GROUP BY address"""

TRANSFERS_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + RESOLVED_CTE + """
, per_addr AS (SELECT tx_id, spent_address, sum(spent_amount) AS total FROM resolved
               WHERE spent_address IS NOT NULL GROUP BY tx_id, spent_address)
, sender AS (
  SELECT tx_id, spent_address AS sender FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY total DESC, spent_address) AS rn
    FROM per_addr) WHERE rn = 1)
SELECT o.tx_id || ':' || CAST(o.vout AS VARCHAR) AS id, to_timestamp(o.block_time) AT TIME ZONE 'UTC' AS "when",
       s.sender, NULLIF(NULLIF(json_extract_string(o.o, '$.address'), 'false'), '') AS receiver,
       CAST(CAST(json_extract(o.o, '$.value') AS DECIMAL(20, 0)) * CAST(0.00000001 AS DECIMAL(10, 8))
            AS DECIMAL(16, 8)) AS amount
FROM outs o LEFT JOIN sender s ON s.tx_id = o.tx_id"""
