"""Message classification on a made-up log covering every kind of record."""

import datetime
import json

from blockframe import schemas as S
from blockframe.operators import messages
from blockframe.sources.log import log_range_read

TS = datetime.datetime(2016, 5, 1)


def _j(obj):
    return json.dumps(obj).encode()


def _log(spark):
    # made-up records: current and older dialects, bad values, a repeated position
    cur_tx = _j({"hash": "t1", "version": 1, "nLockTime": 0, "block_id": "b1", "block_time": 5,
                 "tx_in_list": [{"previous_tx_hash": "t0", "output_tx_id": 0, "address": "false"}],
                 "tx_out_list": [{"value": 7, "address": "A"}, {"value": 3, "address": "false"}]})
    old_tx = _j({"hash": "t2", "version": 1, "nLockTime": 0, "block_id": "b1",
                 "inputs": [{"previous_tx_hash": "t1", "output_tx_id": 0}],
                 "outputs": [{"value": 4, "address": "A"}, {"value": 6, "address": "B"}]})
    no_hash = _j({"version": 1, "tx_out_list": [{"value": 1, "address": "A"}]})
    cur_block = _j({"block_id": "b1", "block_height": 10, "tx_number": 2, "difficulty": 1.5,
                    "header": {"hash": "b1", "time": 99, "bits": 4294967295, "nonce": 4294967295}})
    old_block = _j({"block_id": "b0", "tx_number": 1,
                    "header": {"hash": "b0", "time": 98, "difficulty": 2.5}})
    odd_block = _j({"block_id": "b9", "header": {"hash": "b9"}})
    rows = [("tx", 0, 0, cur_tx), ("tx", 0, 0, cur_tx), ("tx", 0, 1, old_tx), ("tx", 1, 0, no_hash),
            ("tx", 1, 1, None), ("tx", 1, 2, b"\xff\xfe"), ("tx", 1, 3, cur_tx[:30]),
            ("tx", 1, 4, b"[1, 2]"),
            ("block", 0, 0, cur_block), ("block", 0, 1, old_block), ("block", 0, 2, odd_block)]
    return spark.createDataFrame([(t, p, o, b"k", v, TS) for t, p, o, v in rows], S.MESSAGE_LOG)


def test_quarantine_reasons(spark):
    got = sorted(tuple(r) for r in messages.quarantine(_log(spark)).collect())
    assert got == [("tx", 1, 0, "no_id", 61), ("tx", 1, 1, "null", None), ("tx", 1, 2, "not_json", 2),
                   ("tx", 1, 3, "not_json", 30), ("tx", 1, 4, "not_json", 6)]


def test_dialects(spark):
    cur = {(r.topic, r.offset): (r.id, r.height, r.time, r.n_in, r.n_out)
           for r in messages.parse_messages(_log(spark)).collect()}
    assert cur == {("tx", 0): ("t1", None, 5, 1, 2), ("block", 0): ("b1", 10, 99, None, None)}
    old = {(r.topic, r.offset): (r.id, r.difficulty, r.n_in, r.n_out, r.out_value)
           for r in messages.parse_legacy_messages(_log(spark)).collect()}
    assert old == {("tx", 1): ("t2", None, 1, 2, 10), ("block", 1): ("b0", 2.5, None, None, None)}


def test_records_and_receivers(spark):
    txs = {r.tx_id: r for r in messages.tx_records(_log(spark)).collect()}
    assert set(txs) == {"t1", "t2"}
    assert txs["t2"].block_time is None and [o.vout for o in txs["t2"].tx_out_list] == [0, 1]
    assert txs["t1"].tx_out_list[1].address is None and txs["t1"].tx_in_list[0].address is None
    blocks = {r.block_id: r for r in messages.block_records(_log(spark)).collect()}
    assert blocks["b0"].difficulty == 2.5 and blocks["b1"].header.nonce == 4294967295
    counts = {r.address: r.outputs for r in messages.output_address_counts(_log(spark)).collect()}
    assert counts == {"A": 3, "B": 1}


def test_range_read_keeps_bad_bytes_as_text(spark):
    got = {r.offset: r.value for r in log_range_read(_log(spark), "tx", 1).collect()}
    assert got[1] is None and got[2] == "��" and got[4] == "[1, 2]"
