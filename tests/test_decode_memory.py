"""Decoding holds few blocks as Python objects at a time."""

import pyarrow as pa

from blockframe.operators import decode
from blockframe.session import bound_arrow_batches


def test_large_batches_are_decoded_in_portions():
    raws = [bytes(300_000)] * 20 + [None, bytes(3_000_000), b""]  # made up: zeros are no whole block
    batch = pa.record_batch({"height": list(range(len(raws))), "raw": pa.array(raws, pa.binary())})
    got = list(decode._decode_batches([batch], counts_only=True))
    assert len(got) >= 7
    assert [h for b in got for h in b.column("height").to_pylist()] == list(range(len(raws)))
    assert [n for b in got for n in b.column("size").to_pylist()] == [None if r is None else len(r) for r in raws]


def test_batches_sent_to_python_are_small(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "64m")
    bound_arrow_batches(spark)
    assert int(spark.conf.get(key)) <= 8 << 20
    spark.conf.set(key, before)
