"""Hand-built raw blocks: dropped outputs keep their index, witness data stays out of ids."""

import hashlib

from pyspark.sql import functions as F

from blockframe.operators import blocks, decode, fullblock
from blockframe.operators import archive as A
from blockframe.sources.raw import hex_block_scan

H = bytes.fromhex("62e907b15cbf27d5425399ebf6f0fb50ebb88f18")


def _varint(n):
    return bytes([n]) if n < 0xFD else b"\xfd" + n.to_bytes(2, "little")


def _dsha(b):
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


def _tx(inputs, outputs, witness=None, lock=0xFFFFFFFF):
    body = _varint(len(inputs)) + b"".join(
        prev + idx.to_bytes(4, "little") + _varint(len(s)) + s + seq.to_bytes(4, "little")
        for prev, idx, s, seq in inputs)
    body += _varint(len(outputs)) + b"".join(
        v.to_bytes(8, "little") + _varint(len(s)) + s for v, s in outputs)
    version = (2).to_bytes(4, "little")
    stripped = version + body + lock.to_bytes(4, "little")
    if witness is None:
        return stripped, stripped
    wit = b"".join(_varint(len(items)) + b"".join(_varint(len(i)) + i for i in items) for items in witness)
    return version + b"\x00\x01" + body + wit + lock.to_bytes(4, "little"), stripped


def _block(txs, prev=b"\x11" * 32):
    header = (1).to_bytes(4, "little") + prev + b"\x22" * 32 + (1462000000).to_bytes(4, "little") \
        + (486604799).to_bytes(4, "little") + (4294967295).to_bytes(4, "little")
    return header + _varint(len(txs)) + b"".join(t for t, _ in txs)


def _frame(spark, rows):
    return spark.createDataFrame([(h, bytearray(r)) for h, r in rows], "height bigint, raw binary")


def test_unparseable_output_keeps_later_index(spark):
    coinbase = _tx([(b"\0" * 32, 0xFFFFFFFF, b"\x03abc", 0xFFFFFFFF)], [(50, b"\x51")])
    p2pkh = b"\x76\xa9\x14" + H + b"\x88\xac"
    spend = _tx([(b"\x33" * 32, 7, b"\x01\x02", 0xFFFFFFFF)],
                [(1, p2pkh), (2, b"\x4c\x05ab"), (3, b"\x6a")])
    df = decode.decoded_distinct_blocks(_frame(spark, [(5, _block([coinbase, spend]))]))
    outs = sorted((r.vout, r.value, r.address) for r in blocks.tx_outputs(df).collect()
                  if r.tx_id == _dsha(spend[1])[::-1].hex())
    assert outs == [(0, 1, "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"), (2, 3, None)]
    spend_id = _dsha(spend[1])[::-1].hex()
    texts = {(r.side, r.idx): (r.script_hex, r.text) for r in blocks.script_texts(df).collect()
             if r.tx_id == spend_id}
    assert texts == {("in", 0): ("0102", "1 0x02"), ("out", 0): (p2pkh.hex(), texts[("out", 0)][1]),
                     ("out", 1): ("4c056162", None), ("out", 2): ("6a", "OP_RETURN")}
    docs = A.transactions(fullblock.blocks_to_json(fullblock.full_blocks(df)))
    vouts = docs.select("tx_id", F.col("tx_out_list.vout").alias("v")).collect()
    assert sorted(tuple(r.v) for r in vouts) == [(0,), (0, 2)]
    ins = blocks.tx_inputs(df).collect()
    assert [(r.previous_tx_hash, r.output_tx_id, r.sequence_no) for r in ins] == [("33" * 32, 7, 4294967295)]


def test_witness_is_left_out_of_the_id(spark):
    coinbase = _tx([(b"\0" * 32, 0xFFFFFFFF, b"\x03abc", 0xFFFFFFFF)], [(50, b"\x51")])
    seg = _tx([(b"\x44" * 32, 1, b"", 0xFFFFFFFE)], [(9, b"\x00\x14" + H)], witness=[[b"\x30" * 71, b"\x02" * 33]])
    raw = _block([coinbase, seg])
    df = decode.decoded_distinct_blocks(_frame(spark, [(6, raw), (6, raw), (7, raw[:-3])]))
    txs = {r.tx_index: (r.tx_id, r.segwit, r.n_in, r.n_out)
           for r in blocks.block_transactions(df).collect()}
    assert txs[1] == (_dsha(seg[1])[::-1].hex(), True, 1, 1)
    assert txs[0][1] is False
    totals = blocks.ingest_totals(decode.decode_blocks(decode.distinct_raw_rows(
        _frame(spark, [(6, raw), (6, raw), (7, raw[:-3])])))).first()
    assert tuple(totals) == (1, 2, 1)
    empty_script_input = blocks.tx_inputs(df).collect()
    assert [(r.script_sig, r.address) for r in empty_script_input] == [("", None)]
    summary = blocks.block_summary(df).first()
    assert summary.header.nonce == 4294967295 and summary.difficulty == 1.0


def test_block_files_scan_by_height(spark):
    import os

    from blockframe.sinks import storage
    from blockframe.sources.raw import block_file_scan
    root = storage.run_folder(spark, "test-block-files")
    coinbase = _tx([(b"\0" * 32, 0xFFFFFFFF, b"\x03abc", 0xFFFFFFFF)], [(50, b"\x51")])
    raw = _block([coinbase])
    for h, body in [(7, raw), (8, raw), (9, raw[:50])]:
        os.makedirs(f"{root}/height={h}", exist_ok=True)
        with open(f"{root}/height={h}/block.bin", "wb") as fh:
            fh.write(body)
    got = sorted((r.height, bytes(r.raw)) for r in block_file_scan(spark, root, 8, 9).collect())
    assert got == [(8, raw), (9, raw[:50])]


def test_hex_text_is_unquoted_in_one_match(spark, tmp_path):
    # texts made up for the test, some of them deliberately broken
    texts = [('"00ff"\n', b"\x00\xff"), ('00FF', b"\x00\xff"), (' \t" 0aB1 " \r\n', b"\x0a\xb1"), ('"0a', b"\x0a"), (" ", b""), ('""', b""), ('"', b""),
             ('"0"', None), ('"0g"', None), ('"00 ff"', None), ('""00"', None), ('"00\n"\n"', None), ("00\u0085", None), ("$1", None), ("\ufffd", None)]
    for height, (text, _) in enumerate(texts):
        (tmp_path / f"block-{height}.txt").write_bytes(text.encode())
    (tmp_path / "block-99.txt").write_bytes(b'"\xff"')
    found = hex_block_scan(spark, str(tmp_path))
    assert {r.height: r.raw for r in found.collect()} == {h: raw for h, (_, raw) in enumerate(texts)} | {99: None}
    assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString()
