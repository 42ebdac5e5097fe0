"""Hash checks of archived blocks against plain hashlib, on blocks made up for the test."""

import hashlib
import json
import struct

from blockframe.operators.integrity import archive_integrity


def double(data):
    return hashlib.sha256(hashlib.sha256(data).digest()).digest()


def count(n):
    return bytes([n]) if n < 253 else b"\xfd" + struct.pack("<H", n)


def made_up_tx(n, script="51"):
    tx = {"version": -2 if n == 1 else 1, "nLockTime": 4294967295,
          "inputs": [{"prevTxId": f"{n:064x}", "outputIndex": 4294967295, "sequenceNumber": n, "script": script}],
          "outputs": [{"satoshis": 5_000_000_000 + n, "script": "ab" * 300}, {"satoshis": 0, "script": ""}]}
    data = struct.pack("<i", tx["version"]) + b"\x01" + bytes.fromhex(f"{n:064x}")[::-1] + b"\xff" * 4
    data += count(len(script) // 2) + bytes.fromhex(script) + struct.pack("<I", n) + b"\x02"
    data += struct.pack("<q", 5_000_000_000 + n) + count(300) + b"\xab" * 300 + bytes(9) + b"\xff" * 4
    return tx | {"hash": double(data)[::-1].hex()}


def made_up_block(n_tx):
    txs = [made_up_tx(n) for n in range(n_tx)]
    level = [bytes.fromhex(t["hash"])[::-1] for t in txs]
    while len(level) > 1:
        level += level[-1:] * (len(level) % 2)
        level = [double(a + b) for a, b in zip(level[::2], level[1::2])]
    header = {"version": 536870914, "prevHash": "0a" * 31 + "0b", "merkleRoot": level[0][::-1].hex(),
              "time": 1463696286, "bits": 403085044, "nonce": 4294967295}
    data = struct.pack("<i", 536870914) + b"\x0b" + b"\x0a" * 31 + level[0]
    data += struct.pack("<III", 1463696286, 403085044, 4294967295)
    name = double(data)[::-1].hex()
    return {"block": {"block_id": name, "tx_number": n_tx, "header": header | {"hash": name}}, "tx": txs}


def checked(spark, docs):
    rows = [(i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    found = archive_integrity(spark.createDataFrame(rows, "id long, block_json string")).collect()
    return {r.id: r for r in found}


def test_sound_blocks_of_any_size(spark):
    blocks = [made_up_block(n) for n in (1, 2, 3, 5, 8, 13)]
    blocks[1]["block"]["block_id"] = blocks[1]["block"]["block_id"].upper()
    found = checked(spark, blocks)
    for i, block in enumerate(blocks):
        assert found[i].header_hash == block["block"]["header"]["hash"]
        assert found[i].merkle_root == block["block"]["header"]["merkleRoot"]
        assert tuple(found[i])[2::2] == (True, True, 0) and found[i].count_ok


def test_damaged_and_missing_fields(spark):
    wrong_nonce, no_time, lost_tx, bad_hash, bad_txs, empty = (made_up_block(4) for _ in range(6))
    wrong_nonce["block"]["header"]["nonce"] = 1
    del no_time["block"]["header"]["time"]
    lost_tx["tx"].pop()
    bad_hash["tx"][0]["hash"] = "xyz"
    bad_txs["tx"][0]["inputs"][0]["script"] = "5"  # half a byte
    bad_txs["tx"][1]["outputs"][0] = None
    bad_txs["tx"][2]["outputs"][0]["satoshis"] += 1
    del bad_txs["tx"][3]["inputs"]
    empty["tx"] = []
    found = checked(spark, [wrong_nonce, no_time, lost_tx, bad_hash, bad_txs, empty, "not json", '{"block":{}}'])
    assert sorted(found) == [0, 1, 2, 3, 4, 5]
    assert found[0].header_hash and not found[0].header_ok and found[0].merkle_ok
    assert found[1].header_hash is None and not found[1].header_ok
    assert not found[2].count_ok and not found[2].merkle_ok and found[2].bad_tx == 0
    assert found[3].merkle_root is None and not found[3].merkle_ok and found[3].bad_tx == 1
    assert found[4].bad_tx == 3 and found[4].merkle_ok
    assert found[5].merkle_root is None and not found[5].count_ok and found[5].bad_tx == 0
