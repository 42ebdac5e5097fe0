"""Payments between owners and traced coins against plain walks over the same transactions."""

import os
from collections import defaultdict

import pytest

from blockframe.operators import archive as A
from blockframe.operators import flows, graph
from blockframe.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def txs(spark, data_dir, request):
    found = A.distinct_transactions(A.transactions(jobs._archive(spark, os.path.join(data_dir, request.param))))
    return found.checkpoint()


def _lists(txs):
    return {r.tx_id: ([(i.previous_tx_hash, i.output_tx_id, i.address) for i in r.tx_in_list],
                      [(o.vout, o.value, o.address) for o in r.tx_out_list])
            for r in txs.select("tx_id", "tx_in_list", "tx_out_list").collect()}


def test_entity_payments(txs):
    by_tx = _lists(txs)
    owner = {r.node: r.component for r in graph.address_owners(A.inputs(txs).select("tx_id", "address")).collect()}
    paid = defaultdict(lambda: [set(), 0])
    for tx, (ins, outs) in by_tx.items():
        payers = {owner[a] for _, _, a in ins if a is not None}
        assert len(payers) <= 1
        for payer in payers:
            for _, value, address in outs:
                payee = owner.get(address, address)
                if address is not None and payee != payer:
                    paid[payer, payee][0].add(tx)
                    paid[payer, payee][1] += value or 0
    got = {(r.payer, r.payee): (r.payments, r.amount) for r in flows.entity_payments(txs).collect()}
    assert got == {k: (len(t), v) for k, (t, v) in paid.items()}


def test_owners_are_found_without_growing_estimates(txs):
    found = flows.entity_payments(txs)
    assert int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()).bit_length() < 1000


def test_trace_coins(txs):
    by_tx = _lists(txs)
    outs = {(tx, v): (address, value) for tx, (_, made) in by_tx.items() for v, value, address in made}
    spenders, totals = defaultdict(set), defaultdict(int)
    for tx, (ins, _) in by_tx.items():
        for prev, at, _ in ins:
            spenders[prev, at].add(tx)
    for address, value in outs.values():
        if address is not None:
            totals[address] += value or 0
    start = min(totals, key=lambda a: (-totals[a], a))
    hops = {k: 0 for k, (address, _) in outs.items() if address == start}
    edge, far = list(hops), 0
    while edge:
        far += 1
        new = [(tx, v) for tx in {t for k in edge for t in spenders.get(k, ())} for v, _, _ in by_tx[tx][1]]
        edge = [k for k in new if k not in hops]
        hops.update((k, far) for k in edge)
    got = [tuple(r) for r in flows.trace_coins(txs).collect()]
    assert sorted(got, key=repr) == sorted(((*k, *outs[k], h, k in spenders) for k, h in hops.items()), key=repr)
    assert flows.trace_coins(txs, "no such address").count() == 0
