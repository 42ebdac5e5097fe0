"""Edge cases of the archive jobs on small hand-made tables."""

import json

from pyspark.sql import functions as F

from blockframe.operators import archive as A
from blockframe.operators import audit, ledger
from blockframe.sinks import storage


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id bigint")


def test_archive_stats_empty(spark):
    assert tuple(audit.archive_stats(ids(spark, [])).first()) == (0, -1, 0)


def test_missing_heights(spark):
    assert audit.missing_heights(spark, ids(spark, [0, 1, 2])).count() == 0
    got = sorted(r.height for r in audit.missing_heights(spark, ids(spark, [1, 2, 9])).collect())
    assert got == [0, 3, 4, 5, 6, 7, 8]
    assert audit.missing_heights(spark, ids(spark, [])).count() == 0
    assert audit.missing_heights(spark, ids(spark, []), tip=2).count() == 3


def test_gap_runs_across_buckets(spark):
    got = sorted(tuple(r) for r in audit.gap_runs(ids(spark, [1, 2, 9, 40, 41, 100]),
                                                  bucket_width=8).collect())
    assert got == [(0, 0), (3, 8), (10, 39), (42, 99)]


def test_keyset_pages_visit_every_id_once(spark):
    table = ids(spark, [5, 1, 9, 3, 7, 2])
    seen, cursor = [], -1
    while True:
        page = [r.id for r in audit.keyset_page(table, cursor, 4).collect()]
        if not page:
            break
        seen += page
        cursor = page[-1]
    assert seen == [1, 2, 3, 5, 7, 9]


def _doc(block_id, txs, height=None):
    block = {"block_id": block_id, "tx_number": len(txs), "difficulty": 1,
             "header": {"hash": block_id, "version": 1, "prevHash": "p", "merkleRoot": "m",
                        "time": 1231007105, "bits": 486604799, "nonce": 4294967295}}
    if height is not None:
        block["block_height"] = height
    return json.dumps({"block": block, "tx": txs})


def _tx(h, ins, outs):
    return {"hash": h, "version": 1, "nLockTime": 0, "block_id": "b", "block_time": 1231007105,
            "inputs": [], "outputs": [],
            "tx_in_list": [{"previous_tx_hash": p, "output_tx_id": i, "sequence_no": 4294967295,
                            "script_sig": "s", "address": a} for p, i, a in ins],
            "tx_out_list": [{"script_pub_key": "s", "address": a, "value": v} for a, v in outs]}


def archive(spark):
    # invented documents: a coinbase, a spend of it, and a non-JSON row
    docs = [
        (1, _doc("b1", [_tx("t1", [], [("false", 5000000000)]),
                        _tx("t2", [("t0", 0, "A")], [("B", 700), ("B", 700)])])),
        (2, _doc("b2", [_tx("t3", [("t2", 0, "B"), ("t2", 1, "B"), ("t9", 0, "C")],
                            [("", 100), ("D", 1300)])], height=2)),
        (3, "test"),
    ]
    return spark.createDataFrame(docs, "id bigint, block_json string")


def test_tx_out_detail_follows_the_documents(spark):
    rows = sorted(tuple(r) for r in A.tx_out_detail(A.transactions(archive(spark)))
                  .select("id", "tx_id", "amount", "receiver", "when").collect())
    assert rows[:3] == [("t1:0", "t1", 5000000000, None, 1231007105),
                        ("t2:0", "t2", 700, "B", 1231007105), ("t2:1", "t2", 700, "B", 1231007105)]
    assert len(rows) == 5


def test_ledger_joins(spark):
    txs = A.distinct_transactions(A.transactions(archive(spark)))
    resolved = {(r.tx_id, r.vin): (r.spent_amount, r.spent_address)
                for r in ledger.resolve_inputs(txs).collect()}
    assert resolved[("t3", 0)] == (700, "B") and resolved[("t3", 2)] == (None, None)
    unspent = sorted((r.tx_id, r.vout) for r in ledger.unspent_outputs(txs).collect())
    assert unspent == [("t1", 0), ("t3", 0), ("t3", 1)]
    bal = {r.address: (r.received, r.spent, r.balance, r.unspent_count)
           for r in ledger.address_balances(txs).collect()}
    assert bal["B"] == (1400, 1400, 0, 0) and bal["D"] == (1300, 0, 1300, 1)
    transfers = {r.id: (r.sender, str(r.amount)) for r in ledger.transfers(txs).collect()}
    assert transfers["t3:1"] == ("B", "0.00001300") and transfers["t1:0"] == (None, "50.00000000")
    assert ledger.tx_fees(txs).count() == 0


def test_rejected_documents_have_a_reason(spark):
    assert [tuple(r) for r in A.rejected_documents(archive(spark)).collect()] == [(3, "not_json")]


def test_archive_upsert_replaces_and_is_idempotent(spark):
    path = storage.run_folder(spark, "test-upsert") + "/archive"
    # made-up documents: only their text and heights matter here
    storage.archive_append(spark.createDataFrame([(1, "a"), (2, "b"), (250, "c")],
                                                 "id bigint, block_json string"), path)
    new = spark.createDataFrame([(2, "B"), (3, "C")], "id bigint, block_json string")
    first = sorted(tuple(r) for r in storage.archive_upsert(spark, new, path).collect())
    assert first == [(2, True), (3, False)]
    assert storage.archive_upsert(spark, new, path).count() == 0
    after = sorted(tuple(r) for r in storage.archive_read(spark, path).collect())
    assert after == [(1, "a"), (2, "B"), (3, "C"), (250, "c")]


def test_keyed_table_replay_adds_nothing(spark):
    path = storage.run_folder(spark, "test-keyed")
    # made-up keys, values and orders
    rows = spark.createDataFrame([("k", 1, 10), ("k", 2, 20), ("j", 1, 5)], "key string, v int, o int")
    for _ in range(2):
        storage.write_batch(rows, path, storage.batch_label(0, 0), F.col("o"), drop=("o",))
    latest = sorted(tuple(r) for r in storage.read_latest(spark, path, ["key"], ["key", "v"]).collect())
    assert latest == [("j", 1), ("k", 2)]


def test_archive_conflicts(spark):
    from blockframe.plans.analysis import archive_conflicts
    # made-up block ids: height 2 stores 'x' while the raw export holds 'b' and 'c' there
    docs = spark.createDataFrame([(1, ("a",)), (2, ("x",)), (4, ("e",))],
                                 "id bigint, block struct<block_id: string>")
    decoded = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "b"), (2, "b"), (3, "d")],
                                    "height bigint, block_id string")
    got = [tuple(r) for r in archive_conflicts(docs, decoded).collect()]
    assert got == [(2, "x", ["b", "c"], 2)]


def test_approx_distinct_receivers_within_bound(spark, data_dir):
    import os

    from blockframe.plans import jobs
    folder = os.path.join(data_dir, "sf0.1")
    approx = {r.day: r.receivers for r in jobs.approx_distinct_receivers(spark, folder).collect()}
    outs = A.outputs(A.transactions(jobs._archive(spark, folder))).where(F.col("address").isNotNull())
    exact = {r.day: r.n for r in outs.groupBy(
        F.date_from_unix_date(F.floor(F.col("block_time") / 86400).cast("int")).alias("day")).agg(
        F.count_distinct("address").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for d in exact if abs(approx[d] - exact[d]) <= 0.05 * exact[d])
    assert close >= 0.95 * len(exact)


def test_heavy_receivers_threshold(spark, data_dir):
    import os

    from blockframe.operators import messages
    from blockframe.plans import jobs
    log = jobs._log(spark, os.path.join(data_dir, "sf0.1"))
    counts = {r.address: r.outputs for r in messages.output_address_counts(log).collect()}
    total = sum(counts.values())
    heavy = {r.address: r.outputs for r in messages.heavy_receivers(log).collect()}
    assert heavy == {a: n for a, n in counts.items() if n > 0.01 * total}
    assert all(n >= 0.009 * total for n in heavy.values())


def test_tx_table_rewrite_changes_nothing(spark, sf001):
    from blockframe.plans import jobs
    txs = A.transactions(jobs._archive(spark, sf001))
    rows = txs.select("tx_id", "block_id", "id", "tx_pos")
    path = storage.run_folder(spark, "test-tx-table")
    first = None
    for _ in range(2):
        storage.write_batch(rows, path, storage.batch_label(0, 0), F.struct("id", "tx_pos"),
                            drop=("id", "tx_pos"))
        table = sorted(tuple(r) for r in storage.read_latest(spark, path, ["tx_id"], ["tx_id", "block_id"]).collect())
        first = first or table
        assert table == first
    assert len(first) == txs.select("tx_id").distinct().count()


def test_compaction_keeps_the_latest_rows(spark):
    path = storage.run_folder(spark, "test-compact")
    for batch, rows in enumerate([[("k", 1, 10), ("j", 1, 5)], [("k", 2, 20)], [("k", 0, 1)]]):
        df = spark.createDataFrame(rows, "key string, v int, o int")
        storage.write_batch(df, path, storage.batch_label(0, batch), F.col("o"), drop=("o",))
    before = sorted(tuple(r) for r in storage.read_latest(spark, path, ["key"], ["key", "v"]).collect())
    out = storage.run_folder(spark, "test-compacted")
    after = sorted(tuple(r) for r in storage.compact(spark, path, ["key"], ["key", "v"], out).collect())
    assert before == after == [("j", 1), ("k", 2)]
    later = spark.createDataFrame([("k", 3, 15)], "key string, v int, o int")
    storage.write_batch(later, out, storage.batch_label(1, 0), F.col("o"), drop=("o",))
    assert dict(tuple(r) for r in storage.read_latest(spark, out, ["key"], ["key", "v"]).collect())["k"] == 2


def test_height_falls_back_to_id_and_unsigned_values_survive(spark):
    rows = {r.id: r for r in A.full_block_rows(archive(spark)).collect()}
    assert rows[1].block_height == 1 and rows[2].block_height == 2
    assert rows[1].header.nonce == 4294967295 and rows[1].header.bits == 486604799
    seqs = [r.sequence_no for r in A.inputs(A.transactions(archive(spark))).collect()]
    assert seqs and set(seqs) == {4294967295}


def test_embedded_data_is_text_only_where_it_reads_as_text(spark):
    from blockframe.operators import archive as A
    # made-up scripts: opcode text as the archive holds it
    scripts = ["OP_RETURN 5 0x68656c6c6f", "OP_RETURN OP_PUSHDATA1 2 0xC3A9 1 0x21", "OP_RETURN 2 0xff00", "OP_RETURN",
               "OP_RETURN 2 0x6100", "OP_RETURN 2 0x0a09", "OP_DUP OP_HASH160 2 0x6869", "OP_RETURNED 2 0x6869", None]
    outs = [{"script_pub_key": x, "value": 0} for x in scripts]
    doc = json.dumps({"block": {"block_id": "b"}, "tx": [{"hash": "t", "tx_out_list": outs}]})
    docs = spark.createDataFrame([(1, doc), (2, doc)], "id long, block_json string")
    got = sorted((r.vout, bytes(r.data), r.text)
                 for r in A.embedded_data(A.distinct_transactions(A.transactions(docs, scripts=True))).collect())
    assert got == [(0, b"hello", "hello"), (1, "é!".encode(), "é!"), (2, b"\xff\0", None), (3, b"", None),
                   (4, b"a\0", None), (5, b"\n\t", "\n\t")]
