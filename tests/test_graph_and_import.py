"""Brute-force checks of the jobs without equivalent SQL: chain choice, clusters, imports."""

import os
import random

from pyspark.sql import functions as F

from blockframe.operators import archive as A
from blockframe.operators import decode, graph
from blockframe.plans import importer, jobs
from blockframe.sinks import storage


def _brute_main_chain(rows):
    by_id = {r[0]: r for r in rows}
    depth = {}

    def d(b):
        chain = []
        while b is not None and b not in depth:
            chain.append(b)
            parent = by_id[b][2]
            b = parent if parent in by_id else None
        base = depth[b] if b is not None else 0
        for x in reversed(chain):
            base += 1
            depth[x] = base
        return depth[chain[0]] if chain else depth[b]

    for b in by_id:
        d(b)
    tip = sorted(by_id, key=lambda b: (-depth[b], -by_id[b][1], b))[0]
    main, b = set(), tip
    while b is not None:
        main.add(b)
        parent = by_id[b][2]
        b = parent if parent in by_id else None
    return {b: (by_id[b][1], depth[b], b in main) for b in by_id}


def test_main_chain_matches_a_walk(spark):
    # made-up hashes: a chain a-b-c-d with a fork c2 off b, and an orphan x whose parent is unknown
    rows = [("a", 1, "zz"), ("b", 2, "a"), ("c", 3, "b"), ("d", 4, "c"), ("c2", 3, "b"), ("x", 9, "q")]
    heads = spark.createDataFrame(rows, "block_id string, height bigint, prev_hash string")
    got = {r.block_id: (r.height, r.depth, r.main) for r in graph.main_chain(heads).collect()}
    assert got == _brute_main_chain(rows)
    assert got["d"] == (4, 4, True) and got["c2"] == (3, 3, False) and got["x"] == (9, 1, False)


def test_main_chain_on_decoded_blocks(spark, sf001):
    heads = decode.decoded_distinct_blocks(jobs._raw(spark, sf001)).select(
        "block_id", "height", F.col("header.prev_hash").alias("prev_hash"))
    rows = [tuple(r) for r in heads.collect()]
    got = {r.block_id: (r.height, r.depth, r.main) for r in graph.main_chain(heads).collect()}
    assert got == _brute_main_chain(rows)


def _brute_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tx = {}
    for tx, addr in pairs:
        if addr is not None:
            by_tx.setdefault(tx, []).append(addr)
            find(addr)
    for addrs in by_tx.values():
        for a in addrs[1:]:
            ra, rb = find(addrs[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for a in group:
            out[a] = (smallest, len(group))
    return out


def test_address_clusters_match_union_find(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sf)
        ins = A.inputs(A.distinct_transactions(A.transactions(jobs._archive(spark, folder))))
        pairs = [tuple(r) for r in ins.select("tx_id", "address").collect()]
        got = {r.address: (r.cluster, r.cluster_size) for r in jobs.address_clusters(spark, folder).collect()}
        assert got == _brute_clusters(pairs)


def test_clusters_link_through_shared_transactions(spark):
    # made-up addresses: t1 links A-B, t2 links B-C, t3 is alone with D
    pairs = [("t1", "A"), ("t1", "B"), ("t2", "B"), ("t2", "C"), ("t3", "D"), ("t3", None)]
    df = spark.createDataFrame(pairs, "tx_id string, address string")
    got = {r.address: (r.cluster, r.cluster_size) for r in graph.address_clusters(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_chain_import_writes_once_and_respects_stop(spark, sf001):
    raw = jobs._raw(spark, sf001)
    base = jobs._archive(spark, sf001)
    root = storage.run_folder(spark, "test-import")
    arc = f"{root}/archive"
    stop = raw.agg(F.percentile("height", 0.5)).first()[0]
    first = importer.import_blocks(spark, raw, importer.stored_ids(spark, base, arc), arc, stop=int(stop),
                                   rejects_path=f"{root}/rejects", log_path=f"{root}/log")
    written = sorted(tuple(r) for r in first.collect())
    assert written and all(h <= stop for h, *_ in written)
    stored = {r.id for r in base.select("id").collect()}
    assert not stored & {h for h, *_ in written}
    again = importer.import_blocks(spark, raw, importer.stored_ids(spark, base, arc), arc, stop=int(stop))
    assert again.count() == 0
    assert spark.read.parquet(f"{root}/log").count() == len(written)
    totals = spark.read.parquet(f"{root}/log_totals").first()
    assert (totals.blocks, totals.transactions) == (len(written), sum(n for _, _, n, *_ in written))
    docs = A.full_block_rows(storage.archive_read(spark, arc))
    assert sorted((r.id, r.block_id, r.tx_number) for r in docs.collect()) == \
        sorted((h, b, n) for h, b, n, *_ in written)
    assert docs.where(F.col("block_height") != F.col("id")).count() == 0


def test_block_rewards_pay_the_coinbase(spark, sf001):
    rewards = {r.block_id: (r.reward, r.payee) for r in jobs.block_rewards(spark, sf001).collect()}
    outs = jobs.tx_outputs(spark, sf001)
    txs = jobs.block_transactions(spark, sf001).where("tx_index = 0").select("block_id", "tx_id")
    cb = outs.join(txs, ["block_id", "tx_id"]).groupBy("block_id").agg(
        F.sum("value").alias("reward"), F.min_by("address", F.when(F.col("address").isNotNull(), F.col("vout")))
        .alias("payee"))
    assert rewards == {r.block_id: (r.reward, r.payee) for r in cb.collect()}


def test_size_estimates_stay_real_over_many_rounds(spark):
    found = graph.connected_components(spark.range(200).selectExpr("id AS a", "id + 1 AS b"))
    # a join's estimate is the product of its sides; carried on from round to round it gets thousands of bits
    assert int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()).bit_length() < 100
    assert found.where("component = 0").count() == 201


def test_components_of_a_long_path_take_few_rounds(spark):
    rng = random.Random(3)
    order = list(range(4096))
    rng.shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5000), (None, 7), (6001, 6000)], "a long, b long")
    found, rounds = graph._components(links)
    got = {r.node: r.component for r in found.collect()}
    assert got == {**{n: 0 for n in order}, 5000: 5000, 6000: 6000, 6001: 6000}
    assert rounds <= 24
