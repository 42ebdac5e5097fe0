"""Round trips the jobs promise: wire names, indentation, topic messages, stream versus batch."""

import json
from pyspark.sql import functions as F

from blockframe import schemas as S
from blockframe.functions.wire import document_schemas, model_to_wire, wire_to_model
from blockframe.operators import messages
from blockframe.plans import jobs


def test_wire_names_round_trip(spark, sf001):
    wire, model = document_schemas(scripts=True)
    docs = jobs._archive(spark, sf001).select(F.from_json("block_json", wire).alias("w"))
    there = docs.select(wire_to_model(F.col("w"), model).alias("m"))
    back = there.select(wire_to_model(model_to_wire(F.col("m"), wire), model).alias("m2"), "m")
    assert back.where(~F.col("m").eqNullSafe(F.col("m2"))).count() == 0
    tx_fields = model["tx"].dataType.elementType.fieldNames()
    assert tx_fields[0] == "tx_id" and "lock_time" in tx_fields and "nLockTime" not in tx_fields


def test_pretty_text_parses_to_the_same_value(spark, sf001):
    rows = jobs.prettify_json(spark, sf001).join(jobs._archive(spark, sf001), "id").collect()
    for r in rows:
        try:
            original = json.loads(r.block_json)
        except ValueError:
            assert r.pretty is None
            continue
        assert json.loads(r.pretty) == original
        assert r.pretty.startswith("{\n  \"") and not r.pretty.endswith("\n")


def test_topic_messages_carry_the_documents(spark, sf001):
    msgs = jobs.topic_messages(spark, sf001).collect()
    docs = {r.id: json.loads(r.block_json) for r in jobs._archive(spark, sf001).collect()
            if r.block_json.startswith("{")}
    by_height = {}
    for d_id, d in docs.items():
        by_height[d["block"].get("block_height", d_id)] = d
    seen = 0
    for m in msgs:
        doc = by_height[m.height]
        value = json.loads(m.value)
        if m.topic == "block":
            expected = dict(doc["block"], block_height=m.height)
            assert value == expected and m.msg_key == doc["block"]["block_id"] and m.position == 0
        else:
            assert value == doc["tx"][m.position - 1] and m.msg_key == value["hash"]
        seen += 1
    assert seen == len(docs) + sum(len(d["tx"]) for d in docs.values())
