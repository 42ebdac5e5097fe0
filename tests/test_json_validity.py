"""What counts as a JSON document or message, and jobs over odd or missing rows. All texts are made up for the tests."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockframe.functions import wire
from blockframe.operators import ledger, messages

VALID = ['{"a":1}', '\n\t {"a":1} ', '{"b":[]}']
INVALID = ["{'a':1}", '{"a":1} x', '{"a":1}]', '{"a":1},{"a":2}', '{"a":NaN}', "", "test", '{"a":', None]


def test_only_one_whole_json_value_is_accepted(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(VALID + INVALID)], "i int, t string")
    kind = T.StructType.fromDDL("a int")
    got = rows.select("i", wire.is_json(F.col("t")).alias("ok"), wire.strict_json(F.col("t"), kind).alias("v")).collect()
    assert [r.i for r in got if r.ok] == list(range(len(VALID)))
    assert [r.v for r in got if r.v is not None] == [(1,), (1,), (None,)]


def test_messages_with_leading_white_space_are_read(spark):
    texts = ['\n{"hash":"h1","tx_out_list":[]}', "{'hash':'h2'}", '{"hash":"h3"} x', '{"no":1}']
    log = spark.createDataFrame([("tx", 0, i, None, t.encode()) for i, t in enumerate(texts)],
                                "topic string, partition int, offset long, key binary, value binary")
    got = {r.offset: r.reason for r in messages.classify(log).collect()}
    assert got == {0: None, 1: "not_json", 2: "not_json", 3: "no_id"}


def test_half_a_surrogate_pair_stays_an_escape(spark):
    row = spark.createDataFrame([('{"a":"\\ud800"}',)], "t string")
    assert row.select(wire.prettify(F.col("t"))).first()[0] == '{\n  "a" : "\\ud800"\n}'


def test_largest_output_index(spark):
    kind = ("id long, tx_pos int, tx_id string, block_time long, tx_out_list array<struct<vout:int,value:long,"
            "address:string>>, tx_in_list array<struct<previous_tx_hash:string,output_tx_id:long,sequence_no:long,address:string>>")
    txs = spark.createDataFrame([(1, 0, "t", 9, [(0, 5, "a"), (1, 6, "b")], [("t", 4294967295, 0, None), ("t", 1, 0, None)])], kind)
    assert [r.vout for r in ledger.unspent_outputs(txs).collect()] == [0]
