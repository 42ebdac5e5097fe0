"""Repair of archives against a plain walk down the heights, on small chains made up for the test."""

import hashlib
import json
import random
import struct
import uuid

import pytest

from blockframe.operators.archive import valid_documents
from blockframe.plans import reorg
from blockframe.sinks import storage


def made_up_block(prev, nonce):
    """Name and bytes of a block with one coinbase transaction."""
    tx = struct.pack("<i", 1) + b"\x01" + bytes(32) + b"\xff" * 4 + b"\x01\x51" + b"\xff" * 4
    tx += b"\x01" + struct.pack("<q", nonce) + b"\x01\x51" + bytes(4)
    root = hashlib.sha256(hashlib.sha256(tx).digest()).digest()
    head = struct.pack("<i", 1) + bytes.fromhex(prev)[::-1] + root + struct.pack("<III", 1463696286, 403085044, nonce)
    return hashlib.sha256(hashlib.sha256(head).digest()).digest()[::-1].hex(), head + b"\x01" + tx


def document(name, prev):
    return json.dumps({"block": {"block_id": name, "header": {"hash": name, "prevHash": prev}}, "tx": []})


def walk(archive, raw):
    """``archive`` is {height: (name, prev)} and ``raw`` {name: prev}; repairs it in place."""
    found = []
    for h in sorted(archive, reverse=True):
        want = archive.get(h + 1, (None, None))[1]
        if want is not None and want != archive[h][0]:
            found.append((h, archive[h][0], want, want in raw))
            if want in raw:
                archive[h] = (want, raw[want])
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repair_equals_a_walk_down(spark, seed):
    rng = random.Random(seed)
    chains, nonce = [[("00" * 32, None)] for _ in range(3)], 0
    raw, exported = [], {}
    for h in range(40):
        tips = [c[-1][0] for c in chains]
        for c in chains:
            nonce += 1
            prev = rng.choice(tips) if rng.random() < 0.2 else c[-1][0]
            name, data = made_up_block(prev, nonce)
            c.append((name, prev))
            if rng.random() < 0.9:
                exported[name] = prev
                # with the last seed, many blocks are exported under a wrong height
                at = rng.randrange(40) if seed == 3 and rng.random() < 0.5 else h
                raw += [(at, data)] * rng.choice([1, 1, 2])
            else:
                raw.append((h, data[:100]))  # cut off: its header can be read, the block can't
    archive = {h: rng.choice(chains[:2] if h % 9 else chains)[h + 1] for h in range(40) if h not in (11, 25)}
    path = storage.run_folder(spark, "reorg-test")
    rows = [(h, document(*d)) for h, d in archive.items()] + [(25, "not json")]
    storage.archive_append(spark.createDataFrame(rows, "id long, block_json string"), path)
    raws = spark.createDataFrame(raw, "height long, raw binary")
    expected = walk(archive, exported)
    assert sorted(map(tuple, reorg.repair_reorgs(spark, path, raws).collect())) == expected
    assert {r[3] for r in expected} == {True, False}
    after = valid_documents(storage.archive_read(spark, path)).select("id", "block_height", "block.block_id").collect()
    assert {r.id: r.block_id for r in after} == {h: d[0] for h, d in archive.items()}
    assert all(r.id == r.block_height for r in after)
    again = sorted(map(tuple, reorg.repair_reorgs(spark, path, raws).collect()))
    assert again == [r for r in expected if not r[3]]
