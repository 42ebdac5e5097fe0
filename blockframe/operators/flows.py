"""Money over time and between owners: daily fees, balance history, payments, tracing.

All functions take transactions that occur once per hash. Joins are on
outpoints or transaction hashes, which spread evenly. Only the owner lookup
joins on an address, against a table with one row per address, so skew handling
can split a hot one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframe.operators.archive import ARCHIVE_OUTPUTS_CTE, Ledger, inputs, outputs
from blockframe.operators.graph import address_owners
from blockframe.operators.ledger import RESOLVED_CTE, fees, spent_flags
from blockframe.sinks.storage import run_folder, stored


def utc_day(epoch_seconds):
    """UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def fee_rate_by_day(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Per UTC day: transactions whose inputs all resolve, their fees, and the average fee.

    Transactions without a block time are left out.
    """
    timed = fees(distinct_txs).where(F.col("block_time").isNotNull())
    per_day = timed.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.count("*").alias("transactions"), F.sum("fee").cast("bigint").alias("fees"))
    return per_day.select("*", (F.col("fees") / F.col("transactions")).alias("fee_per_tx"))


def first_spends(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """``(ref_tx, ref_vout, spent_time)``: each spent output once, with the earliest block time of its spenders."""
    return inputs(distinct_txs).groupBy(F.col("previous_tx_hash").alias("ref_tx"), F.col("output_tx_id").alias("ref_vout")).agg(
        F.min("block_time").alias("spent_time"))


def address_retention(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Do users come back? Addresses by the week they first appear in, and how many are active in each later week.

    An address is active in a week if one of its transactions spends from it or
    pays to it. Weeks begin on Monday, 00:00 UTC. An address is shuffled once,
    with at most one entry per week it was active in.
    """
    seen = inputs(distinct_txs).select("address", "block_time").unionByName(outputs(distinct_txs).select("address", "block_time"))
    day = F.floor(F.col("block_time") / 86400)
    monday = (day - F.pmod(day + 3, F.lit(7))).cast("int")
    weeks = seen.where(F.col("address").isNotNull() & F.col("block_time").isNotNull()).groupBy("address").agg(
        F.collect_set(monday).alias("weeks"))
    first = F.array_min("weeks")
    active = weeks.select(first.alias("first"), F.explode("weeks").alias("week")).groupBy(
        "first", ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return active.select(F.date_from_unix_date("first").alias("cohort"), "weeks_later", "active",
                         (F.col("active") / size).alias("share"))


def coin_days_destroyed(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Per UTC day: outputs spent, their value, and how long that value had lain idle.

    An output's age is the time between its own block and the first that spends
    it, in days; a coin day is one coin (100,000,000 satoshis) idle for a day.
    Old savings on the move so stand out from coins that change hands daily.
    Spends of unknown outputs and those without a block time are left out.
    """
    outs = outputs(distinct_txs).where(F.col("block_time").isNotNull())
    spent = outs.join(first_spends(distinct_txs).where(F.col("spent_time").isNotNull()),
                      (F.col("tx_id") == F.col("ref_tx")) & (F.col("vout").cast("bigint") == F.col("ref_vout")))
    value = F.coalesce("value", F.lit(0)).cast("bigint")
    idle = spent.select(utc_day(F.col("spent_time")).alias("day"), value.alias("value"),
                        ((F.col("spent_time") - F.col("block_time")) / 86400).alias("age"))
    per_day = idle.groupBy("day").agg(F.count("*").alias("outputs"), F.sum("value").alias("value"),
                                      F.sum(F.col("value") * F.col("age")).alias("idle"))
    return per_day.select("day", "outputs", "value", (F.col("idle") / 100_000_000).alias("coin_days"),
                          F.when(F.col("value") != 0, F.col("idle") / F.col("value")).alias("mean_age"))


def balance_history(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Per address and UTC day with a movement: value received, value spent and the balance since the start.

    A spent output leaves its address once, on the day of the earliest
    spending transaction. Movements without a block time are left out.
    """
    spends = first_spends(distinct_txs)
    outs = outputs(distinct_txs).where(F.col("address").isNotNull())
    joined = outs.join(spends, (F.col("tx_id") == F.col("ref_tx"))
                       & (F.col("vout").cast("bigint") == F.col("ref_vout")), "left")
    value, none = F.coalesce("value", F.lit(0)).cast("bigint"), F.lit(0).cast("bigint")
    moves = joined.select("address", F.inline(F.array(
        F.struct(utc_day(F.col("block_time")).alias("day"), value.alias("received"), none.alias("spent")),
        F.struct(utc_day(F.col("spent_time")).alias("day"), none.alias("received"), value.alias("spent")))))
    per_day = moves.where(F.col("day").isNotNull()).groupBy("address", "day").agg(
        F.sum("received").alias("received"), F.sum("spent").alias("spent"))
    so_far = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("*", F.sum(F.col("received") - F.col("spent")).over(so_far).alias("balance"))


def entity_payments(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """Payments and value between owners; addresses spent together belong to one owner.

    An owner is named by its smallest address. Outputs back to the payer are
    change and left out, as are transactions without an input address.
    """
    spenders = inputs(distinct_txs).select("tx_id", "address").where(F.col("address").isNotNull())
    owners = stored(address_owners(spenders), "owners")
    first = spenders.groupBy("tx_id").agg(F.min("address").alias("node"))
    payers = first.join(owners, "node").select("tx_id", F.col("component").alias("payer"))
    paid = outputs(distinct_txs).where(F.col("address").isNotNull()).groupBy("tx_id", "address").agg(
        F.sum("value").alias("amount")).join(payers, "tx_id")
    named = paid.join(owners, F.col("address") == F.col("node"), "left").select(
        "tx_id", "payer", F.coalesce("component", "address").alias("payee"), "amount")
    per_tx = named.where("payer != payee").groupBy("tx_id", "payer", "payee").agg(F.sum("amount").alias("amount"))
    return per_tx.groupBy("payer", "payee").agg(F.count("*").alias("payments"),
                                                F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"))


def richest_receiver(distinct_txs: DataFrame | Ledger) -> str | None:
    """The address with the largest total output value; the smallest of several."""
    totals = outputs(distinct_txs).where(F.col("address").isNotNull()).groupBy("address").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("total"))
    top = totals.orderBy(F.col("total").desc(), "address").first()
    return top and top.address


def trace_coins(distinct_txs: DataFrame | Ledger, address: str | None = None) -> DataFrame:
    """Every output that coins of ``address`` can have reached, with the fewest transactions to get there.

    The default is the address that received most. Outputs to the address have
    ``hops`` 0; spending a reached output reaches all outputs of the spending
    transaction. The search goes one transaction further per round, until a
    round finds no new one, so rounds equal the largest ``hops``. A round
    writes only what it newly reached, and what earlier ones reached is read
    but neither written again nor, while a round finds little, shuffled.
    """
    spark = inputs(distinct_txs).sparkSession
    start = address if address is not None else richest_receiver(distinct_txs)
    outs = spent_flags(distinct_txs).checkpoint()
    spends = inputs(distinct_txs).select(F.col("tx_id").alias("to_tx"), "previous_tx_hash", "output_tx_id")
    own = F.coalesce(F.col("address") == F.lit(start), F.lit(False))
    steps = outs.where("spent").join(spends, (F.col("tx_id") == F.col("previous_tx_hash"))
                                     & (F.col("vout").cast("bigint") == F.col("output_tx_id")))
    folder = run_folder(spark, "traced-coins")
    steps.groupBy("tx_id", "to_tx").agg(F.max(own).alias("own")).write.parquet(f"{folder}/steps")
    steps = spark.read.schema("tx_id string, to_tx string, own boolean").parquet(f"{folder}/steps")
    found = steps.where("own").select(F.col("to_tx").alias("tx_id")).distinct()
    hops = 0
    while True:
        hops += 1
        found.write.parquet(f"{folder}/reached/hops={hops}")
        reached = spark.read.schema("tx_id string, hops int").parquet(f"{folder}/reached")
        newest = spark.read.schema("tx_id string").parquet(f"{folder}/reached/hops={hops}")
        if newest.isEmpty():
            break
        ahead = steps.join(newest, "tx_id", "left_semi").select(F.col("to_tx").alias("tx_id")).distinct().checkpoint()
        found = ahead.join(reached.join(ahead, "tx_id", "left_semi").select("tx_id"), "tx_id", "left_anti")
    fewest = F.when(own, F.lit(0)).otherwise(F.col("hops"))
    return outs.join(reached, "tx_id", "left").withColumn("hops", fewest).where(F.col("hops").isNotNull()).select(
        "tx_id", "vout", "address", "value", "hops", "spent")


# Equivalent SQL (DuckDB, over a view ``block_archive``).
COIN_DAYS_DESTROYED_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, times AS (SELECT json_extract_string(t, '$.hash') AS tx_id,
                   CAST(json_extract(t, '$.block_time') AS BIGINT) AS block_time FROM dtx)
, spends AS (
  SELECT json_extract_string(i.i, '$.previous_tx_hash') AS tx_id,
         CAST(json_extract(i.i, '$.output_tx_id') AS BIGINT) AS vout, min(t.block_time) AS spent_time
  FROM ins i JOIN times t ON t.tx_id = i.tx_id GROUP BY 1, 2)
, idle AS (
  SELECT CAST(to_timestamp(s.spent_time) AT TIME ZONE 'UTC' AS DATE) AS day,
         coalesce(CAST(json_extract(o.o, '$.value') AS BIGINT), 0) AS value,
         (s.spent_time - o.block_time) / 86400.0 AS age
  FROM outs o JOIN spends s ON s.tx_id = o.tx_id AND s.vout = o.vout
  WHERE s.spent_time IS NOT NULL AND o.block_time IS NOT NULL)
SELECT day, count(*) AS outputs, CAST(sum(value) AS BIGINT) AS value,
       CAST(sum(value * age) / 100000000 AS DOUBLE) AS coin_days,
       CASE WHEN sum(value) <> 0 THEN CAST(sum(value * age) / sum(value) AS DOUBLE) END AS mean_age
FROM idle GROUP BY day"""

ADDRESS_RETENTION_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, times AS (SELECT json_extract_string(t, '$.hash') AS tx_id,
                   CAST(json_extract(t, '$.block_time') AS BIGINT) AS block_time FROM dtx)
, named AS (
  SELECT json_extract_string(o, '$.address') AS address, block_time FROM outs
  UNION ALL SELECT json_extract_string(i.i, '$.address'), t.block_time FROM ins i JOIN times t ON t.tx_id = i.tx_id)
, active AS (
  SELECT DISTINCT address, CAST(date_trunc('week', to_timestamp(block_time) AT TIME ZONE 'UTC') AS DATE) AS week
  FROM named WHERE address NOT IN ('false', '') AND block_time IS NOT NULL)
, cohorts AS (SELECT address, min(week) AS cohort FROM active GROUP BY address)
, sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST((a.week - c.cohort) // 7 AS INT) AS weeks_later, count(*) AS active, count(*) / any_value(s.n) AS share
FROM active a JOIN cohorts c ON c.address = a.address JOIN sizes s ON s.cohort = c.cohort GROUP BY 1, 2"""

FEE_RATE_BY_DAY_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + RESOLVED_CTE + """
, paid AS (SELECT tx_id, sum(spent_amount) AS in_value FROM resolved GROUP BY tx_id HAVING bool_and(found))
, made AS (SELECT tx_id, sum(CAST(json_extract(o, '$.value') AS BIGINT)) AS out_value FROM outs GROUP BY tx_id)
, fee AS (
  SELECT CAST(to_timestamp(CAST(json_extract(d.t, '$.block_time') AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day,
         p.in_value - coalesce(m.out_value, 0) AS fee
  FROM dtx d JOIN paid p ON p.tx_id = json_extract_string(d.t, '$.hash') LEFT JOIN made m ON m.tx_id = p.tx_id)
SELECT day, count(*) AS transactions, CAST(sum(fee) AS BIGINT) AS fees, sum(fee) / count(*) AS fee_per_tx
FROM fee WHERE day IS NOT NULL GROUP BY day"""

BALANCE_HISTORY_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, times AS (SELECT json_extract_string(t, '$.hash') AS tx_id,
                   CAST(json_extract(t, '$.block_time') AS BIGINT) AS block_time FROM dtx)
, spends AS (
  SELECT json_extract_string(i.i, '$.previous_tx_hash') AS tx_id,
         CAST(json_extract(i.i, '$.output_tx_id') AS BIGINT) AS vout, min(t.block_time) AS spent_time
  FROM ins i JOIN times t ON t.tx_id = i.tx_id GROUP BY 1, 2)
, owned AS (
  SELECT NULLIF(NULLIF(json_extract_string(o, '$.address'), 'false'), '') AS address, tx_id, vout, block_time,
         CAST(json_extract(o, '$.value') AS BIGINT) AS value FROM outs)
, moves AS (
  SELECT address, block_time AS moment, value AS received, 0 AS spent FROM owned
  UNION ALL
  SELECT o.address, s.spent_time, 0, o.value FROM owned o JOIN spends s ON s.tx_id = o.tx_id AND s.vout = o.vout)
, days AS (
  SELECT address, CAST(to_timestamp(moment) AT TIME ZONE 'UTC' AS DATE) AS day, sum(received) AS received, sum(spent) AS spent
  FROM moves WHERE address IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2)
SELECT address, day, CAST(received AS BIGINT) AS received, CAST(spent AS BIGINT) AS spent,
       CAST(sum(received - spent) OVER (PARTITION BY address ORDER BY day) AS BIGINT) AS balance FROM days"""
