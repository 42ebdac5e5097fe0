"""Blocks rebuilt from topic messages; the messages are made up for the test."""

import datetime
import json

from pyspark.sql import functions as F

from blockframe.operators.archive import transactions
from blockframe.operators.graph import rooted
from blockframe.plans import jobs, log_import
from blockframe.schemas import MESSAGE_LOG
from blockframe.sinks import storage

START = datetime.datetime(2024, 1, 1)


def block(name, prev, n, height=None):
    message = {"block_id": name, "tx_number": n, "header": {"hash": name, "prevHash": prev, "difficulty": 1.5}}
    return "block", message | ({} if height is None else {"block_height": height})


def tx(name, of, value, old=False):
    return "tx", {"hash": name, "block_id": of, "outputs" if old else "tx_out_list": [{"value": value}, {"value": 1}]}


def test_import_job_resumes_in_its_folder(spark, sf001):
    root = storage.run_folder(spark, "resumed-import")
    highest = jobs.raw_block_scan(spark, sf001).selectExpr("max(height)").first()[0]
    first = jobs.incremental_backfill(spark, sf001, highest - 3, root).collect()
    rest = jobs.chain_import(spark, sf001, root=root).collect()
    assert first and rest and max(r.height for r in first) < min(r.height for r in rest)
    assert jobs.chain_import(spark, sf001, root=root).count() == 0


def test_top_receivers_count_documents_without_a_block_id(spark):
    document = '{"block": {}, "tx": [{"hash": "t", "tx_out_list": [{"value": 7, "address": "A"}]}]}'
    folder = storage.run_folder(spark, "top-test")
    spark.createDataFrame([(1, document), (2, "{")], "id long, block_json string").write.parquet(folder + "/block_archive.parquet")
    assert [tuple(r) for r in jobs.top_receivers(spark, folder).collect()] == [(1, "A", 7, 1)]


def test_forest_depths(spark):
    chain = [(str(i), str(i - 1)) for i in range(1, 70)] + [("a", "5"), ("self", "self"), ("lone", None)]
    found = {r.node: (r.root, r.depth) for r in rooted(spark.createDataFrame(chain, "node string, parent string")).collect()}
    assert found == {str(i): ("1", i - 1) for i in range(1, 70)} | {"a": ("1", 5), "self": ("self", 0), "lone": ("lone", 0)}


def test_rings_have_no_root(spark):
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("x", None), ("y", "x")] + [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    found = {r.node: (r.root, r.depth) for r in rooted(spark.createDataFrame(links, "node string, parent string")).collect()}
    assert found == {n: (None, None) for n, _ in links} | {"x": ("x", 0), "y": ("x", 1)}


def test_complete_missing_blocks_are_stored_once(spark):
    sent = [
        block("a", "z", 1), tx("ta", "a", 10, old=True),  # height 4 through b and c
        block("b", "a", 2), tx("tb1", "b", 1), tx("tb2", "b", 2), tx("tb2", "b", 20),  # the later message counts
        block("c", "b", 0, height=6), block("c2", "b", 0), block("c3", "b", 1),  # c and c2 compete, c3 lacks a transaction
        block("d", "c", 1, height=7), tx("td", "d", 5),  # stored already
        block("ring1", "ring2", 0), block("ring2", "ring1", 0), block("lost", "nowhere", 0), ("block", {"tx_number": 1}), tx(None, "a", 1), tx("tx", None, 1)]
    rows = [(topic, 0, i, None, bytearray(json.dumps(m).encode()), START + datetime.timedelta(seconds=i))
            for i, (topic, m) in enumerate(sent)] + [("tx", 0, 99, None, bytearray(b"\xff"), START)]
    log = spark.createDataFrame(rows + rows[:5], MESSAGE_LOG)
    root = storage.run_folder(spark, "log-import-test")
    ids = spark.createDataFrame([(7,)], "id long")
    run = lambda stored: sorted(map(tuple, log_import.archive_from_log(spark, log, stored, root + "/a", root + "/p").collect()))
    assert run(ids) == [(4, "a", 1, 2, 11), (5, "b", 2, 4, 23), (6, "c", 0, 0, 0)]
    stored = storage.archive_read(spark, root + "/a")
    assert {(r.id, r.block_height, r.tx_id) for r in transactions(stored).collect()} == {
        (4, 4, "ta"), (5, 5, "tb1"), (5, 5, "tb2")}
    problems = spark.read.parquet(root + "/p/blocks").collect()
    assert {(r.block_id, r.reason) for r in problems} == {
        ("c3", "incomplete"), ("lost", "no_height"), ("ring1", "no_height"), ("ring2", "no_height")}
    assert spark.read.parquet(root + "/p/messages").count() == 3
    assert run(ids.union(stored.select("id"))) == []


def test_only_new_blocks_take_a_second_pass_over_the_log(spark):
    sent = [block("a", "z", 2, height=3), tx("t1", "a", 10), tx("t2", "a", 5, old=True), tx("t1", "a", 7), block("b", "a", 1), tx(None, "b", 1)]
    rows = [(topic, 0, i, None, bytearray(json.dumps(m).encode()), START + datetime.timedelta(seconds=i)) for i, (topic, m) in enumerate(sent)]
    rows[2] = (*rows[2][:5], None)  # a record without a time still counts
    rows += [rows[1], ("tx", 0, 90, None, None, START), ("block", 0, 91, None, bytearray(b"["), START), ("", 0, 92, None, bytearray(b"{}"), START)]
    rows += rows[-3:]
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    log = spark.createDataFrame(rows, MESSAGE_LOG).withColumn("value", F.udf(counted, "binary").asNondeterministic()("value"))
    path = storage.run_folder(spark, "log-passes")
    full = log_import.complete_blocks(log, spark.createDataFrame([], "id long"), path).collect()
    assert [(r.height, r.block.block_id, sorted((t.tx_id, t.tx_out_list[0].value) for t in r.tx)) for r in full] == [(3, "a", [("t1", 7), ("t2", 5)])]
    assert {tuple(r) for r in spark.read.parquet(path + "/messages").collect()} == {
        ("tx", 0, 5, "no_id", len(rows[5][4])), ("tx", 0, 90, "null", None), ("block", 0, 91, "not_json", 1), ("", 0, 92, "no_id", 2)}
    assert read.value == 2 * len(rows)
    assert log_import.complete_blocks(log, spark.createDataFrame([(3,)], "id long"), path).isEmpty()
    assert read.value == 3 * len(rows)
