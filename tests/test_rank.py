"""Address ranks against the exact solution of their equations."""

import os
from collections import defaultdict

import numpy as np
import pytest

from blockframe.operators import archive as A
from blockframe.operators import rank
from blockframe.plans import jobs

KIND = ("id long, tx_pos int, tx_id string, block_time long, tx_out_list array<struct<vout:int,value:long,address:string>>,"
        "tx_in_list array<struct<previous_tx_hash:string,output_tx_id:long,sequence_no:long,address:string>>")


def exact(txs, damping=0.85):
    """``{address: (payers, rank)}`` by solving the linear equations as a whole."""
    sides = [({i.address for i in r.tx_in_list} - {None}, {o.address for o in r.tx_out_list} - {None}) for r in txs.collect()]
    names = sorted(set().union(*[a | b for a, b in sides]))
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    payers, steps = defaultdict(set), np.zeros((n, n))
    for ins, outs in sides:
        for a in ins:
            for b in outs - {a}:
                payers[b].add(a)
                steps[at[b], at[a]] += 1
    paid = steps.sum(axis=0)
    steps = np.where(paid > 0, steps / np.where(paid > 0, paid, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - damping * steps, np.full(n, (1 - damping) / n))
    return {a: (len(payers[a]), ranks[at[a]]) for a in names}


def same(rows, want):
    got = {r.address: (r.payers, r.rank) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert {a: p for a, (p, _) in got.items()} == {a: p for a, (p, _) in want.items()}
    assert all(abs(r - want[a][1]) <= 0.01 * want[a][1] for a, (_, r) in got.items())
    unpaid = {r for p, r in got.values() if p == 0}
    assert len(unpaid) <= 1 and all(r >= max(unpaid, default=0) for _, r in got.values())


def test_given_archive(spark, data_dir):
    txs = A.distinct_transactions(A.transactions(jobs._archive(spark, os.path.join(data_dir, "odd")))).checkpoint()
    same(rank.address_rank(txs).collect(), exact(txs))


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_change_and_repeated_addresses(spark, seed):
    rng = np.random.default_rng(seed)
    pick = lambda most: [None if x == 0 else f"a{x}" for x in rng.integers(0, 12, rng.integers(0, most))]
    rows = [(i, 0, f"t{i}", 1, [(k, 1, a) for k, a in enumerate(pick(5))], [("p", 0, 0, a) for a in pick(4)]) for i in range(14)]
    txs = spark.createDataFrame(rows, KIND)
    same(rank.address_rank(txs).collect(), exact(txs))


def test_no_transactions(spark):
    assert rank.address_rank(spark.createDataFrame([], KIND)).collect() == []


def test_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    kept = []
    keep = rank.stored
    monkeypatch.setattr(rank, "stored", lambda df, label: kept.append(df.schema) or keep(df, label))
    txs = spark.createDataFrame([(1, 0, "t1", 0, [(0, 5, "b")], [("t0", 0, 0, "a")]), (2, 0, "t2", 0, [(0, 5, "c")], [("t1", 0, 0, "b")])], KIND)
    rank.address_rank(txs)
    rounds = [schema for schema in kept if "added" in schema.names]
    assert rounds and all(field.dataType.typeName() != "string" for schema in rounds for field in schema)
