"""Blocks decoded from raw bytes equal the same blocks' archive documents.

The raw export and the archive describe one chain, so for every block hash
present in both, decoded outputs, inputs, transactions and headers must equal
what the archive's documents list.
"""

import pytest
from pyspark.sql import functions as F

from blockframe.operators import archive as A
from blockframe.plans import jobs


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return A.valid_documents(jobs._archive(spark, sf001), scripts=True)


@pytest.fixture(scope="module")
def common(spark, sf001, docs):
    decoded = jobs.block_summary(spark, sf001).select("block_id")
    shared = decoded.join(docs.select(F.col("block.block_id").alias("block_id")), "block_id")
    assert shared.count() > 0
    return shared


def _same(x, y):
    assert x.count() == y.count()
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def _addr(c):
    return F.when(~c.isin("false", ""), c)


def test_outputs(spark, sf001, docs, common):
    archived = docs.select(F.col("block.block_id").alias("block_id"), F.explode("tx").alias("t")).select(
        "block_id", F.col("t.tx_id").alias("tx_id"), F.explode("t.tx_out_list").alias("o")).select(
        "block_id", "tx_id", F.col("o.value").alias("value"), F.col("o.script_pub_key").alias("spk"),
        _addr(F.col("o.address")).alias("address"))
    decoded = jobs.tx_outputs(spark, sf001).select("block_id", "tx_id", "value",
                                                   F.col("script_pub_key").alias("spk"), "address")
    _same(decoded.join(common, "block_id"), archived.join(common, "block_id"))


def test_inputs(spark, sf001, docs, common):
    archived = docs.select(F.col("block.block_id").alias("block_id"), F.explode("tx").alias("t")).select(
        "block_id", F.col("t.tx_id").alias("tx_id"), F.explode("t.tx_in_list").alias("i")).select(
        "block_id", "tx_id", F.col("i.previous_tx_hash").alias("p"), F.col("i.output_tx_id").alias("n"),
        F.col("i.script_sig").alias("s"), F.col("i.sequence_no").alias("q"),
        _addr(F.col("i.address")).alias("address"))
    decoded = jobs.tx_inputs(spark, sf001).select(
        "block_id", "tx_id", F.col("previous_tx_hash").alias("p"), F.col("output_tx_id").alias("n"),
        F.col("script_sig").alias("s"), F.col("sequence_no").alias("q"), "address")
    _same(decoded.join(common, "block_id"), archived.join(common, "block_id"))


def test_transactions_and_headers(spark, sf001, docs, common):
    archived = docs.select(F.col("block.block_id").alias("block_id"),
                           F.posexplode("tx").alias("tx_index", "t")).select(
        "block_id", F.col("tx_index").cast("int").alias("tx_index"), F.col("t.tx_id").alias("tx_id"),
        F.col("t.block_time").alias("block_time"), F.col("t.version_no").alias("version_no"),
        F.col("t.lock_time").alias("lock_time"))
    decoded = jobs.block_transactions(spark, sf001).select(
        "block_id", "tx_index", "tx_id", "block_time", "version_no", "lock_time")
    _same(decoded.join(common, "block_id"), archived.join(common, "block_id"))
    heads = docs.select(F.col("block.block_id").alias("block_id"),
                        F.col("block.tx_number").alias("tx_number"), F.col("block.header").alias("header"))
    summary = jobs.block_summary(spark, sf001).select("block_id", "tx_number", "header")
    _same(summary.join(common, "block_id"), heads.join(common, "block_id"))


def test_blocks_to_json_reproduces_archive_documents(spark, sf001, docs, common):
    ours = A.valid_documents(jobs.blocks_to_json(spark, sf001), scripts=True)

    def flat(d):
        tx = d.select(F.col("block.block_id").alias("block_id"), F.col("block.tx_number").alias("n"),
                      F.col("block.header").alias("h"), F.posexplode("tx").alias("pos", "t"))
        return tx.select(
            "block_id", "n", "h", "pos", F.col("t.tx_id").alias("tx_id"),
            F.col("t.lock_time").alias("lock_time"), F.col("t.block_time").alias("block_time"),
            F.transform("t.tx_out_list", lambda o: F.struct(
                o["value"], o["script_pub_key"], _addr(o["address"]))).alias("outs"),
            F.transform("t.tx_in_list", lambda i: F.struct(
                i["previous_tx_hash"], i["output_tx_id"], i["script_sig"], i["sequence_no"],
                _addr(i["address"]))).alias("ins"))

    _same(flat(ours).join(common, "block_id"), flat(docs).join(common, "block_id"))
    assert ours.where(F.col("block.block_height").isNull()).count() == 0
