"""Decoding of raw serialized blocks.

Walking a block is inherently sequential (variable-length counts and
scripts), so it runs once per block in a ``mapInArrow`` pass that emits the
block's typed structure with scripts kept as bytes. Everything after that,
text, addresses, flattening and aggregation, is ordinary column work.

Headers alone need no Python: ``block_headers`` reads the fixed 80-byte
prefix with JVM expressions, so it also works for truncated rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from blockframe.functions import bytes as B
from blockframe.functions.difficulty import difficulty
from blockframe.functions.portions import portions
from blockframe.schemas import DECODED_BLOCK
from blockframe.session import bound_arrow_batches
from blockframe.sinks.storage import run_folder

DECODED_BYTES = 1 << 20  # raw bytes decoded at once; their Python objects take some 30 times as much


class TruncatedBlock(ValueError):
    pass


def _display(h: bytes) -> str:
    return h[::-1].hex()


def _dsha(b: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


class _Reader:
    __slots__ = ("buf", "pos", "end")

    def __init__(self, buf: bytes):
        self.buf, self.pos, self.end = buf, 0, len(buf)

    def take(self, n: int) -> bytes:
        if self.pos + n > self.end:
            raise TruncatedBlock(f"needs {n} bytes at offset {self.pos}, {self.end - self.pos} left")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def skip(self, n: int) -> None:
        if self.pos + n > self.end:
            raise TruncatedBlock(f"needs {n} bytes at offset {self.pos}, {self.end - self.pos} left")
        self.pos += n

    def uint(self, n: int) -> int:
        return int.from_bytes(self.take(n), "little")

    def varint(self) -> int:
        first = self.uint(1)
        if first < 0xFD:
            return first
        return self.uint({0xFD: 2, 0xFE: 4, 0xFF: 8}[first])


def decode_transaction(r: _Reader) -> dict:
    start = r.pos
    version = int.from_bytes(r.take(4), "little", signed=True)
    segwit = r.buf[r.pos:r.pos + 2] == b"\x00\x01" if r.pos + 2 <= r.end else False
    if segwit:
        r.take(2)
    body_start = r.pos
    inputs = []
    for _ in range(r.varint()):
        prev = r.take(32)
        index = r.uint(4)
        script = r.take(r.varint())
        inputs.append({"prev_hash": _display(prev), "prev_index": index, "script": script,
                       "sequence": r.uint(4)})
    outputs = []
    for _ in range(r.varint()):
        value = int.from_bytes(r.take(8), "little", signed=True)
        outputs.append({"value": value, "script": r.take(r.varint())})
    body_end = r.pos
    if segwit:
        for _ in inputs:
            for _ in range(r.varint()):
                r.take(r.varint())
    lock_time = r.uint(4)
    if segwit:
        stripped = r.buf[start:start + 4] + r.buf[body_start:body_end] + r.buf[r.pos - 4:r.pos]
    else:
        stripped = r.buf[start:r.pos]
    return {"tx_id": _display(_dsha(stripped)), "version_no": version, "lock_time": lock_time,
            "segwit": segwit, "inputs": inputs, "outputs": outputs}


def skip_transaction(r: _Reader) -> None:
    """Step over one transaction, keeping nothing of it; truncation is found as in ``decode_transaction``."""
    r.skip(4)
    segwit = r.buf[r.pos:r.pos + 2] == b"\x00\x01" if r.pos + 2 <= r.end else False
    if segwit:
        r.skip(2)
    n_in = r.varint()
    for _ in range(n_in):
        r.skip(36)
        r.skip(r.varint())
        r.skip(4)
    for _ in range(r.varint()):
        r.skip(8)
        r.skip(r.varint())
    if segwit:
        for _ in range(n_in):
            for _ in range(r.varint()):
                r.skip(r.varint())
    r.skip(4)


def decode_block(height: int, raw: bytes, counts_only: bool = False) -> dict:
    """One decoded block; ``error`` says why a row could not be decoded completely.

    With ``counts_only``, ``tx_number`` stands in for the transactions.
    """
    row = {"height": height, "size": len(raw), "block_id": None, "header": None,
           "tx_number" if counts_only else "tx": None, "error": None}
    try:
        r = _Reader(raw)
        head = r.take(80)
        row["block_id"] = _display(_dsha(head))
        row["header"] = {
            "hash": row["block_id"],
            "version": int.from_bytes(head[0:4], "little", signed=True),
            "prev_hash": _display(head[4:36]), "merkle_root": _display(head[36:68]),
            "time": int.from_bytes(head[68:72], "little"),
            "bits": int.from_bytes(head[72:76], "little"),
            "nonce": int.from_bytes(head[76:80], "little"),
        }
        number = r.varint()
        txs = [skip_transaction(r) if counts_only else decode_transaction(r) for _ in range(number)]
        if r.pos != r.end:
            raise TruncatedBlock(f"{r.end - r.pos} bytes left after the last transaction")
        row["tx_number" if counts_only else "tx"] = number if counts_only else txs
    except (TruncatedBlock, KeyError) as exc:
        row["error"] = f"undecodable: {exc}"
    return row


#: Decoded blocks without their transactions.
COUNTED_BLOCK = StructType([StructField("tx_number", IntegerType()) if f.name == "tx" else f for f in DECODED_BLOCK.fields])


def _decode_batches(batches: Iterator[pa.RecordBatch], counts_only: bool) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(COUNTED_BLOCK if counts_only else DECODED_BLOCK)
    for batch in portions(batches, "raw", DECODED_BYTES):
        heights = batch.column("height").to_pylist()
        raws = batch.column("raw").to_pylist()
        rows = [decode_block(h, r, counts_only) if r is not None else
                {"height": h, "size": None, "error": "undecodable: NULL bytes"}
                for h, r in zip(heights, raws)]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def decode_blocks(raw: DataFrame, counts_only: bool = False) -> DataFrame:
    """Decode ``(height, raw)`` rows into ``DECODED_BLOCK`` rows, one per input row.

    Jobs that need no more than headers and the number of transactions ask for
    ``counts_only``: blocks are then read to their end, so that truncated ones
    are found, but no transaction, script or hash is built (``COUNTED_BLOCK``).

    Undecodable rows are kept with ``error`` set and ``tx`` NULL, so a caller
    can report or divert them; ``decodable()`` keeps the rest. Filter heights
    before calling: predicates do not pass through the Python stage.
    """
    bound_arrow_batches(raw.sparkSession)
    return raw.select("height", "raw").mapInArrow(
        lambda batches: _decode_batches(batches, counts_only), COUNTED_BLOCK if counts_only else DECODED_BLOCK)


def decodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def distinct_raw_rows(raw: DataFrame) -> DataFrame:
    """Drop exact repeated ``(height, raw)`` rows without shuffling the block bytes.

    Only a digest per row is shuffled to find the repeats. The ids of the
    surplus copies are written once, so that Spark knows their size when it
    chooses how to remove them with an anti-join. Rows are
    told apart by ``monotonically_increasing_id``, which is reproducible only
    over a narrow plan (a scan, filters, broadcast joins): call this before
    any shuffle.
    """
    keyed = raw.select("height", "raw", F.monotonically_increasing_id().alias("_row"))
    digests = keyed.select("height", F.sha2("raw", 256).alias("_digest"), "_row")
    keep = digests.groupBy("height", "_digest").agg(F.min("_row").alias("_keep"),
                                                    F.count("*").alias("_n"))
    surplus = (digests.join(keep.where("_n > 1"), ["height", "_digest"])
               .where(F.col("_row") != F.col("_keep")).select("_row"))
    path = run_folder(raw.sparkSession, "surplus-rows")
    surplus.write.parquet(path)
    side = raw.sparkSession.read.schema("_row bigint").parquet(path)
    return keyed.join(side, "_row", "left_anti").drop("_row")


def decoded_distinct_blocks(raw: DataFrame, counts_only: bool = False) -> DataFrame:
    """Decodable blocks, exact repeats once, competing blocks all kept."""
    return decodable(decode_blocks(distinct_raw_rows(raw), counts_only))


def block_headers(raw: DataFrame) -> DataFrame:
    """Header fields of every row of at least 80 bytes, one row per (height, hash).

    Pure JVM expressions over the first 80 bytes, so truncated rows still
    give their header.
    """
    head = F.substring("raw", 1, 80)
    rows = raw.where(F.length("raw") >= 80).select("height", head.alias("h"))
    out = rows.select(
        "height",
        B.double_sha256_display(F.col("h")).alias("hash"),
        B.int32_le(F.col("h"), 0).alias("version"),
        B.hash_display(F.col("h"), 4).alias("prev_hash"),
        B.hash_display(F.col("h"), 36).alias("merkle_root"),
        B.uint32_le(F.col("h"), 68).alias("time"),
        B.uint32_le(F.col("h"), 72).alias("bits"),
        B.uint32_le(F.col("h"), 76).alias("nonce"),
    )
    return out.dropDuplicates(["height", "hash"])


def block_difficulty(raw: DataFrame) -> DataFrame:
    """Difficulty of each distinct (height, block hash) from its compact bits."""
    return block_headers(raw).select("height", F.col("hash").alias("block_id"), "bits",
                                     difficulty(F.col("bits")).alias("difficulty"))


# Equivalent SQL (DuckDB, over a view ``raw_blocks``): header fields from the
# first 80 bytes as hex text; byte order reversed pair by pair.
BLOCK_HEADERS_SQL = """
WITH rows AS (
  SELECT DISTINCT height, substr(lower(hex(raw)), 1, 160) AS h FROM raw_blocks WHERE octet_length(raw) >= 80
), parts AS (
  SELECT height, h,
         array_to_string(list_reverse(regexp_extract_all(sha256(unhex(sha256(unhex(h)))), '..')), '') AS hash,
         CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 1, 8), '..')), '')) AS BIGINT) AS v,
         array_to_string(list_reverse(regexp_extract_all(substr(h, 9, 64), '..')), '') AS prev_hash,
         array_to_string(list_reverse(regexp_extract_all(substr(h, 73, 64), '..')), '') AS merkle_root,
         CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 137, 8), '..')), '')) AS BIGINT) AS time,
         CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 145, 8), '..')), '')) AS BIGINT) AS bits,
         CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 153, 8), '..')), '')) AS BIGINT) AS nonce
  FROM rows
)
SELECT DISTINCT height, hash, CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INT) AS version,
       prev_hash, merkle_root, time, bits, nonce
FROM parts"""

BLOCK_DIFFICULTY_SQL = "WITH headers AS (" + BLOCK_HEADERS_SQL + """)
SELECT height, hash AS block_id, bits,
       CASE WHEN bits & 16777215 <> 0
            THEN 65535.0 / CAST(bits & 16777215 AS DOUBLE) * pow(256.0, 29 - (bits >> 24)) END AS difficulty
FROM headers"""
