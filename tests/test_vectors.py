"""Public Bitcoin constants decoded through the Spark jobs."""

import pytest
from pyspark.sql import functions as F

from blockframe.functions.difficulty import difficulty
from blockframe.functions.wire import prettify
from blockframe.operators import blocks, decode, fullblock
from blockframe.operators import archive as A

GENESIS = bytes.fromhex(
    "01000000" + "00" * 32
    + "3ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a"
    + "29ab5f49ffff001d1dac2b7c" + "01" + "0100000001" + "00" * 32 + "ffffffff"
    + "4d04ffff001d0104455468652054696d65732030332f4a616e2f32303039204368616e63656c6c6f72"
    + "206f6e206272696e6b206f66207365636f6e64206261696c6f757420666f722062616e6b73"
    + "ffffffff0100f2052a01000000"
    + "434104678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef"
    + "38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5fac" + "00000000")
GENESIS_ID = "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
GENESIS_TX = "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"
H = bytes.fromhex("62e907b15cbf27d5425399ebf6f0fb50ebb88f18")
G = bytes.fromhex("0279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798")


@pytest.fixture(scope="module")
def genesis(spark):
    # one well-known block plus a truncated copy of it
    return spark.createDataFrame([(0, bytearray(GENESIS)), (0, bytearray(GENESIS)),
                                  (1, bytearray(GENESIS[:150]))], "height bigint, raw binary")


def test_genesis_header_without_python(spark, genesis):
    heads = decode.block_headers(genesis).orderBy("height").collect()
    assert [(h.height, h.hash) for h in heads] == [(0, GENESIS_ID), (1, GENESIS_ID)]
    h = heads[0]
    assert (h.merkle_root, h.time, h.bits, h.nonce, h.version) == (GENESIS_TX, 1231006505, 486604799, 2083236893, 1)
    plan = decode.block_headers(genesis)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_genesis_decoded(spark, genesis):
    decoded = decode.decoded_distinct_blocks(genesis)
    assert decoded.count() == 1
    summary = blocks.block_summary(decoded).first()
    assert summary.block_id == GENESIS_ID and summary.tx_number == 1 and summary.difficulty == 1.0
    tx = blocks.block_transactions(decoded).first()
    assert tx.tx_id == GENESIS_TX and tx.n_in == 1 and tx.n_out == 1 and not tx.segwit
    assert blocks.tx_inputs(decoded).count() == 0
    out = blocks.tx_outputs(decoded).first()
    assert out.value == 5000000000 and out.address is None and out.vout == 0
    totals = blocks.ingest_totals(decode.decode_blocks(decode.distinct_raw_rows(genesis))).first()
    assert (totals.blocks, totals.transactions, totals.undecodable) == (1, 1, 1)


def test_round_trip_through_archive_json(spark, genesis):
    decoded = decode.decoded_distinct_blocks(genesis)
    docs = fullblock.blocks_to_json(fullblock.full_blocks(decoded))
    back = A.full_block_rows(docs).first()
    assert back.block_id == GENESIS_ID and back.tx_count == 1 and back.n_out == 1
    assert back.header.prev_hash == "0" * 64 and back.header.nonce == 2083236893


@pytest.mark.parametrize("bits,expected", [(486604799, 1.0), (453248203, 16307.420938523983),
                                           (403088579, 165496835118.22635)])
def test_difficulty(spark, bits, expected):
    got = spark.range(1).select(difficulty(F.lit(bits).cast("bigint"))).first()[0]
    assert got == pytest.approx(expected, rel=1e-12)


def test_prettify_golden_text(spark):
    df = spark.createDataFrame([('{ "a": 1, "b": 2}',), ("test",)], "j string")
    got = [r[0] for r in df.select(prettify(F.col("j"))).collect()]
    assert got == ['{\n  "a" : 1,\n  "b" : 2\n}', None]
