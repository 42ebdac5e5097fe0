"""A balance table carried through changing archives equals balances computed from each state alone. All documents are made up."""

import json
import random

import pytest

from blockframe.operators import archive as A
from blockframe.operators import ledger
from blockframe.plans import balances
from blockframe.sinks import storage


def _document(rng, height):
    """Few transaction names, so that documents share them, spend each other's outputs, and disagree on contents."""
    tx = [{"hash": f"t{rng.randrange(12)}", "block_time": height,
           "tx_out_list": [{"value": rng.randrange(5), "address": rng.choice(["a", "b", "c", "false", ""])} for _ in range(rng.randrange(3))],
           "tx_in_list": [{"previous_tx_hash": f"t{rng.randrange(12)}", "output_tx_id": rng.randrange(2)} for _ in range(rng.randrange(3))]}
          for _ in range(rng.randrange(4))]
    return rng.choice([json.dumps({"block": {"block_id": f"b{height}"}, "tx": tx})] * 6 + ["test"])


def _alone(archive):
    return sorted(tuple(r) for r in ledger.address_balances(A.distinct_transactions(A.transactions(archive))).collect())


def _states(spark, seed, n):
    rng, stored = random.Random(seed), {}
    for _ in range(n):
        for height in rng.sample(range(10), 5):
            if height in stored and rng.random() < 0.5:
                del stored[height]
            else:
                stored[height] = _document(rng, height)
        yield spark.createDataFrame(list(stored.items()), "id long, block_json string")


def test_follows_new_replaced_and_dropped_documents(spark):
    root = storage.run_folder(spark, "test-balances")
    for archive in _states(spark, 5, 5):
        got = balances.refresh_balances(spark, archive, root)
        assert sorted(tuple(r) for r in got.collect()) == _alone(archive)
    files = set(spark.read.parquet(f"{root}/balances").inputFiles())
    balances.refresh_balances(spark, archive, root)
    assert set(spark.read.parquet(f"{root}/balances").inputFiles()) == files


def test_a_stopped_refresh_is_made_again(spark, monkeypatch):
    root = storage.run_folder(spark, "test-balances")
    first, second, third = _states(spark, 8, 3)
    balances.refresh_balances(spark, first, root)
    write = balances._write

    def stop_before_documents(spark, rows, root, name, label):
        if name == "documents":
            raise InterruptedError
        write(spark, rows, root, name, label)

    monkeypatch.setattr(balances, "_write", stop_before_documents)
    with pytest.raises(InterruptedError):
        balances.refresh_balances(spark, second, root)
    monkeypatch.undo()
    assert sorted(tuple(r) for r in balances.read_balances(spark, root).collect()) == _alone(first)
    assert sorted(tuple(r) for r in balances.refresh_balances(spark, third, root).collect()) == _alone(third)
