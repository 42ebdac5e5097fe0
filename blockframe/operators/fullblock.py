"""Decoded blocks as typed ``FullBlock`` rows and archive documents.

The model keeps, per transaction, the outputs whose script parses (with
their original index ``vout``) and, for non-coinbase transactions, the
inputs whose script parses. Script text and addresses need Python; they are
computed per block by one Arrow UDF over the block's nested script arrays, so
the block never has to be exploded and grouped again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockframe.functions.difficulty import difficulty
from blockframe.functions.script import input_address, output_address, script_to_text
from blockframe.functions.wire import to_document_json
from blockframe.operators.blocks import is_coinbase
from blockframe.schemas import TX_INPUT

_INFO = T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()), T.StructField("address", T.StringType())])))
_INFO_ARROW = pa.list_(pa.list_(pa.struct([("text", pa.string()), ("address", pa.string())])))


def _info(nested, address_fn):
    out = []
    for scripts in nested.to_pylist():
        if scripts is None:
            out.append(None)
            continue
        out.append([[{"text": script_to_text(s), "address": address_fn(s)} for s in tx]
                    if tx is not None else None for tx in scripts])
    return pa.array(out, type=_INFO_ARROW)


@F.arrow_udf(_INFO)
def _output_info(nested: pa.Array) -> pa.Array:
    return _info(nested, output_address)


@F.arrow_udf(_INFO)
def _input_info(nested: pa.Array) -> pa.Array:
    return _info(nested, input_address)


def full_blocks(blocks: DataFrame) -> DataFrame:
    """Decoded blocks as ``(height, block, tx)`` in the model layout."""
    out_info = _output_info(F.transform("tx", lambda t: t["outputs"]["script"]))
    in_info = _input_info(F.transform("tx", lambda t: t["inputs"]["script"]))
    staged = blocks.select("height", "block_id", "header", "tx",
                           out_info.alias("oi"), in_info.alias("ii"))

    def tx_struct(t, i):
        outs = F.zip_with(t["outputs"], F.col("oi")[i], lambda o, x: F.struct(
            o["value"].alias("value"), x["text"].alias("script_pub_key"),
            x["address"].alias("address")))
        outs = F.transform(outs, lambda o, k: o.withField("vout", k))
        outs = F.filter(outs, lambda o: o["script_pub_key"].isNotNull())
        ins = F.zip_with(t["inputs"], F.col("ii")[i], lambda x, y: F.struct(
            x["prev_hash"].alias("previous_tx_hash"), x["prev_index"].alias("output_tx_id"),
            y["text"].alias("script_sig"), x["sequence"].alias("sequence_no"),
            y["address"].alias("address")))
        ins = F.when(is_coinbase(t), F.array().cast(T.ArrayType(TX_INPUT))).otherwise(
            F.filter(ins, lambda x: x["script_sig"].isNotNull()))
        return F.struct(t["tx_id"].alias("tx_id"), F.col("block_id").alias("block_id"),
                        F.col("header.time").alias("block_time"),
                        t["version_no"].alias("version_no"), ins.alias("tx_in_list"),
                        outs.alias("tx_out_list"), t["lock_time"].alias("lock_time"))

    block = F.struct(F.col("block_id").alias("block_id"), F.col("height").alias("block_height"),
                     F.size("tx").cast("int").alias("tx_number"),
                     difficulty(F.col("header.bits")).alias("difficulty"),
                     F.col("header").alias("header"))
    return staged.select("height", block.alias("block"),
                         F.transform("tx", tx_struct).alias("tx"))


def one_block_per_height(blocks: DataFrame) -> DataFrame:
    """Where a height has several decodable blocks, keep the smallest block hash.

    ``min_by`` combines map-side, so only one block per height and task is
    shuffled even when one height holds many competing rows.
    """
    others = [c for c in blocks.columns if c != "height"]
    kept = blocks.groupBy("height").agg(F.min_by(F.struct(*others), F.col("block_id")).alias("_b"))
    return kept.select("height", *[F.col(f"_b.{c}").alias(c) for c in others])


def blocks_to_json(full: DataFrame) -> DataFrame:
    """Archive rows ``(id, block_json)`` from ``full_blocks`` output, wire names restored."""
    return full.select(F.col("height").alias("id"),
                       to_document_json(F.col("block"), F.col("tx")).alias("block_json"))


def import_summary(full: DataFrame) -> DataFrame:
    """Per stored block: height, block_id, tx_number, outputs kept and their total value."""
    n_out = F.aggregate("tx", F.lit(0).cast("bigint"), lambda a, t: a + F.size(t["tx_out_list"]))
    value = F.aggregate("tx", F.lit(0).cast("bigint"), lambda a, t: a + F.aggregate(
        t["tx_out_list"], F.lit(0).cast("bigint"), lambda b, o: b + F.coalesce(o["value"], F.lit(0))))
    return full.select("height", F.col("block.block_id").alias("block_id"),
                       F.col("block.tx_number").alias("tx_number"),
                       n_out.alias("n_outputs"), value.alias("total_value"))
