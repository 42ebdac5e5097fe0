"""Typed tables derived from decoded blocks.

Each function takes the output of ``decode.decoded_distinct_blocks`` (or any
frame with the ``DECODED_BLOCK`` layout) and returns a flat or nested table.
All are narrow: no shuffle unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.functions.difficulty import difficulty
from blockframe.functions.script import (input_address_col, input_script_info, output_address_col,
                                         output_script_info, script_text)

_COINBASE_INDEX = 0xFFFFFFFF
_ZERO_HASH = "0" * 64


def is_coinbase(tx):
    """Exactly one input, spending the all-zero hash at index 0xffffffff."""
    first = tx["inputs"][0]
    return ((F.size(tx["inputs"]) == 1) & (first["prev_hash"] == F.lit(_ZERO_HASH))
            & (first["prev_index"] == F.lit(_COINBASE_INDEX)))


def tx_number(blocks: DataFrame):
    """Transactions per block, of blocks decoded in full or only counted."""
    return F.col("tx_number") if "tx_number" in blocks.columns else F.size("tx").cast("int")


def block_summary(blocks: DataFrame) -> DataFrame:
    """One row per block: id, height, transaction count, difficulty and header."""
    return blocks.select(
        "block_id", F.col("height").alias("block_height"),
        tx_number(blocks).alias("tx_number"),
        difficulty(F.col("header.bits")).alias("difficulty"), "header")


def block_transactions(blocks: DataFrame) -> DataFrame:
    """One row per (block, transaction position), stamped with block hash and time."""
    tx = blocks.select("block_id", F.col("header.time").alias("block_time"),
                       F.posexplode("tx").alias("tx_index", "t"))
    return tx.select(
        "block_id", F.col("tx_index").cast("int").alias("tx_index"),
        F.col("t.tx_id").alias("tx_id"), "block_time",
        F.col("t.version_no").alias("version_no"), F.col("t.lock_time").alias("lock_time"),
        F.size("t.inputs").cast("int").alias("n_in"), F.size("t.outputs").cast("int").alias("n_out"),
        F.col("t.segwit").alias("segwit"))


def _transactions(blocks: DataFrame, *extra) -> DataFrame:
    return blocks.select("block_id", "height", F.col("header.time").alias("block_time"),
                         F.posexplode("tx").alias("tx_index", "t"), *extra)


def raw_outputs(blocks: DataFrame) -> DataFrame:
    """Every serialized output: block_id, height, block_time, tx_index, tx_id, vout, value, script."""
    tx = _transactions(blocks)
    out = tx.select("block_id", "height", "block_time", "tx_index", F.col("t.tx_id").alias("tx_id"),
                    F.posexplode("t.outputs").alias("vout", "o"))
    return out.select("block_id", "height", "block_time", "tx_index", "tx_id",
                      F.col("vout").cast("int").alias("vout"),
                      F.col("o.value").alias("value"), F.col("o.script").alias("script"))


def raw_inputs(blocks: DataFrame, include_coinbase: bool = False) -> DataFrame:
    """Every serialized input; coinbase inputs only when asked."""
    tx = _transactions(blocks)
    if not include_coinbase:
        tx = tx.where(~is_coinbase(F.col("t")))
    inp = tx.select("block_id", "height", "tx_index", F.col("t.tx_id").alias("tx_id"),
                    F.posexplode("t.inputs").alias("vin", "i"))
    return inp.select("block_id", "height", "tx_index", "tx_id",
                      F.col("vin").cast("int").alias("vin"),
                      F.col("i.prev_hash").alias("previous_tx_hash"),
                      F.col("i.prev_index").alias("output_tx_id"),
                      F.col("i.sequence").alias("sequence_no"), F.col("i.script").alias("script"))


def tx_outputs(blocks: DataFrame, network: str = "mainnet") -> DataFrame:
    """Outputs whose script parses, with value, opcode text, address and original index.

    Text and address come from one Python pass over each script.
    """
    out = raw_outputs(blocks).withColumn("info", output_script_info(F.col("script"), network))
    return out.where(F.col("info.text").isNotNull()).select(
        "block_id", "tx_id", "vout", "value", F.col("info.text").alias("script_pub_key"),
        F.col("info.address").alias("address"))


def tx_inputs(blocks: DataFrame, network: str = "mainnet") -> DataFrame:
    """Inputs of non-coinbase transactions whose script parses, with derived address."""
    inp = raw_inputs(blocks).withColumn("info", input_script_info(F.col("script"), network))
    return inp.where(F.col("info.text").isNotNull()).select(
        "block_id", "tx_id", "vin", "previous_tx_hash", "output_tx_id", "sequence_no",
        F.col("info.text").alias("script_sig"), F.col("info.address").alias("address"))


def script_texts(blocks: DataFrame) -> DataFrame:
    """Every input and output script, coinbase included, as hex and opcode text; blocks are decoded once for both."""
    def side(name, items):
        return F.transform(items, lambda x, i: F.struct(F.lit(name).alias("side"), i.alias("idx"), x["script"].alias("script")))

    tx = blocks.select("block_id", F.explode("tx").alias("t"))
    both = tx.select("block_id", F.col("t.tx_id").alias("tx_id"),
                     F.explode(F.concat(side("out", F.col("t.outputs")), side("in", F.col("t.inputs")))).alias("s"))
    return both.select("block_id", "tx_id", "s.side", "s.idx",
                       F.lower(F.hex("s.script")).alias("script_hex"),
                       script_text(F.col("s.script")).alias("text"))


def output_addresses(blocks: DataFrame, network: str = "mainnet") -> DataFrame:
    """Receiving address of every serialized output (NULL when it has none)."""
    return raw_outputs(blocks).select("block_id", "tx_id", "vout",
                                      output_address_col(F.col("script"), network).alias("address"))


def input_addresses(blocks: DataFrame, network: str = "mainnet") -> DataFrame:
    """Spending address of every non-coinbase input, from its own script."""
    return raw_inputs(blocks).select("block_id", "tx_id", "vin",
                                     input_address_col(F.col("script"), network).alias("address"))


def block_rewards(blocks: DataFrame, network: str = "mainnet") -> DataFrame:
    """Coinbase payout per block and the address of its first output that has one.

    Both come from array expressions over the coinbase's outputs, so the job
    stays narrow; only the first standard script is sent to the address encoder.
    """
    outs = F.col("tx")[0]["outputs"]
    standard = F.filter(outs, lambda o: F.hex(o["script"]).rlike(
        "^(76A914[0-9A-F]{40}88AC|A914[0-9A-F]{40}87)$"))
    return blocks.select(
        "height", "block_id",
        F.aggregate(outs, F.lit(0).cast("bigint"), lambda acc, o: acc + o["value"]).alias("reward"),
        output_address_col(F.element_at(standard, 1)["script"], network).alias("payee"),
        F.size("tx").cast("int").alias("tx_number"))


def ingest_totals(decoded_all: DataFrame) -> DataFrame:
    """Distinct decodable blocks, their transactions, and distinct undecodable rows.

    Takes ``decode_blocks(distinct_raw_rows(raw))`` with undecodable rows kept, in full or ``counts_only``.
    """
    ok = F.col("error").isNull()
    return decoded_all.agg(
        F.count(F.when(ok, 1)).alias("blocks"),
        F.coalesce(F.sum(F.when(ok, tx_number(decoded_all))), F.lit(0)).cast("bigint").alias("transactions"),
        F.count(F.when(~ok, 1)).alias("undecodable"))
