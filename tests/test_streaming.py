"""Streaming ingest on small made-up file logs: start positions, commits and replays."""

import json

from pyspark.sql import functions as F

from blockframe import schemas as S
from blockframe.sinks import storage


def _tx(h, value):
    # made-up transaction message in the current dialect
    return json.dumps({"hash": h, "version": 1, "nLockTime": 0, "block_id": "b", "block_time": 1462000000,
                       "tx_in_list": [], "tx_out_list": [{"script_pub_key": "s", "address": "A",
                                                          "value": value}]}).encode()


def _log(spark, path, rows, files=1):
    import datetime
    ts = datetime.datetime(2016, 5, 1)
    df = spark.createDataFrame(
        [(t, p, o, None, v, ts + datetime.timedelta(seconds=o)) for t, p, o, v in rows], S.MESSAGE_LOG)
    df.repartitionByRange(files, "offset").write.parquet(path)


def test_blocks_archived_before_a_stop_are_in_the_result(spark, sf001):
    from blockframe.plans import importer, jobs
    from blockframe.sinks import storage
    from blockframe.streaming import blocks
    root = storage.run_folder(spark, "test-follow")
    raw, base = jobs._raw(spark, sf001), jobs._archive(spark, sf001)
    raw.write.parquet(f"{root}/raw")
    # as if the stream had stopped right after the archive was written, before its own commit
    low = raw.agg(F.percentile("height", 0.5)).first()[0]
    importer.import_blocks(spark, raw.where(F.col("height") <= low), base.select("id"), f"{root}/archive")
    assert blocks.followed_blocks(spark, f"{root}/archive").count() > 0
    stream = blocks.raw_block_files(spark, f"{root}/raw")
    blocks.start_follow(spark, stream, base, f"{root}/archive", f"{root}/chk", f"{root}/rejects").awaitTermination()
    got = sorted(tuple(r) for r in blocks.followed_blocks(spark, f"{root}/archive").collect())
    assert got == sorted(tuple(r) for r in jobs.chain_import(spark, sf001).collect())


def test_competing_blocks_in_any_split_equal_the_import(spark, sf001):
    """The smaller hash wins whichever trigger brings it, also when a write is cut short and repeated."""
    from blockframe.plans import importer, jobs
    from blockframe.streaming import blocks
    raw, base = jobs._raw(spark, sf001), jobs._archive(spark, sf001)
    # made-up competitors: the same blocks with another nonce, which changes only the hash
    other = raw.withColumn("raw", F.expr("concat(substring(raw, 1, 76), X'01020304', substring(raw, 81))"))
    both = raw.unionByName(other).unionByName(spark.createDataFrame([(7, b"short")], "height long, raw binary"))
    want = sorted(tuple(r) for r in importer.import_blocks(
        spark, both, base.select("id"), storage.run_folder(spark, "test-want") + "/archive").collect())
    root = storage.run_folder(spark, "test-split")
    both.repartition(3, F.xxhash64("raw")).write.parquet(f"{root}/raw")
    for chk in ("first", "again"):  # a new checkpoint sends every row again
        stream = blocks.raw_block_files(spark, f"{root}/raw")
        blocks.start_follow(spark, stream, base, f"{root}/archive", f"{root}/{chk}", f"{root}/rejects").awaitTermination()
        assert sorted(tuple(r) for r in blocks.followed_blocks(spark, f"{root}/archive").collect()) == want
    stored = storage.archive_read(spark, f"{root}/archive")
    assert len(want) < stored.count() == stored.distinct().count() < 2 * len(want)


def test_partitions_stay_bounded_and_replays_add_nothing(spark):
    path = storage.run_folder(spark, "test-fold") + "/t"
    want = {}
    for batch in [*range(9), 8, 9, 10]:  # batch 8 begins a round and is written twice
        rows = [(k, batch * (-1 if k == 2 else 1), f"v{batch}") for k in (batch % 3, 10 + batch)]
        label = storage.batch_label(0, batch)
        storage.make_room(spark, path, ["key"], label, slots=4)
        storage.write_batch(spark.createDataFrame(rows, "key int, o int, v string"), path, label, F.col("o"), ("o",), slots=4)
        for k, o, v in rows:
            want[k] = max(want.get(k, (o, v)), (o, v))
        got = {r.key: r.v for r in storage.read_latest(spark, path, ["key"], ["key", "v"]).collect()}
        assert got == {k: v for k, (_, v) in want.items()}
    assert spark.read.parquet(path).select("_batch").distinct().count() <= 4 + 2
    label = storage.batch_label(1, 0)  # a new run counts its batches from 0 again
    storage.make_room(spark, path, ["key"], label, slots=4)
    storage.write_batch(spark.createDataFrame([(99, "new")], "key int, v string"), path, label, F.lit(0), slots=4)
    assert storage.read_latest(spark, path, ["key"], ["key", "v"]).count() == len(want) + 1
