"""Check archived blocks against their own hashes.

A document keeps each transaction's original inputs and outputs next to the
enriched lists. From those and the header fields the hashed bytes are put
together again as hex text, so every check runs inside the JVM, in one pass
over the archive and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockframe.functions.bytes import double_sha256, double_sha256_display, reverse_hex
from blockframe.functions.wire import strict_json, with_columns_once

SIGNED_DOCUMENT = """
block struct<block_id: string, tx_number: bigint, header: struct<
  hash: string, version: bigint, prevHash: string, merkleRoot: string, time: bigint, bits: bigint, nonce: bigint>>,
tx array<struct<hash: string, version: bigint, nLockTime: bigint,
  inputs: array<struct<prevTxId: string, outputIndex: bigint, sequenceNumber: bigint, script: string>>,
  outputs: array<struct<satoshis: bigint, script: string>>>>"""

NOT_HEX = "!"  # stands for a missing part; makes the whole text undecodable


def _little_endian(number: Column, size: int) -> Column:
    """Hex of an integer in ``size`` bytes, low byte first; NULL if it does not fit."""
    text = reverse_hex(F.substring(F.lpad(F.hex(number), 16, "0"), -2 * size, 2 * size))
    return text if size == 8 else F.when(number.between(-(1 << (8 * size - 1)), (1 << (8 * size)) - 1), text)


def _stored_hash(shown: Column) -> Column:
    """Hex of a hash in the order it is hashed in; NULL unless it has 32 bytes."""
    return F.when(shown.rlike(r"^[0-9a-fA-F]{64}\z"), reverse_hex(shown))


def _counted(number: Column) -> Column:
    """Hex of a length in the chain's variable-size form."""
    return (F.when(number < 0xFD, _little_endian(number, 1))
            .when(number <= 0xFFFF, F.concat(F.lit("fd"), _little_endian(number, 2)))
            .otherwise(F.concat(F.lit("fe"), _little_endian(number, 4))))


def _script(script: Column) -> Column:
    size = F.length(script)
    return F.when((size % 2 == 0) & script.rlike(r"^[0-9a-fA-F]*\z"),
                  F.concat(_counted((size / 2).cast("bigint")), script))


def _listed(items: Column, one) -> Column:
    return F.concat(_counted(F.size(items).cast("bigint")), F.array_join(F.transform(items, one), "", NOT_HEX))


def transaction_bytes(tx: Column) -> Column:
    """A transaction without witness data, as its id is computed from; NULL if a field is missing or malformed."""
    spent = lambda i: F.concat(_stored_hash(i["prevTxId"]), _little_endian(i["outputIndex"], 4), _script(i["script"]),
                               _little_endian(i["sequenceNumber"], 4))
    paid = lambda o: F.concat(_little_endian(o["satoshis"], 8), _script(o["script"]))
    return F.unhex(F.concat(_little_endian(tx["version"], 4), _listed(tx["inputs"], spent),
                            _listed(tx["outputs"], paid), _little_endian(tx["nLockTime"], 4)))


def header_bytes(header: Column) -> Column:
    """The 80 bytes of a block header; NULL if a field is missing or malformed."""
    return F.unhex(F.concat(
        _little_endian(header["version"], 4), _stored_hash(header["prevHash"]), _stored_hash(header["merkleRoot"]),
        *[_little_endian(header[name], 4) for name in ("time", "bits", "nonce")]))


def merkle_root(hashes: Column) -> Column:
    """Merkle root of shown hashes, as shown; NULL for an empty list or a malformed hash.

    Each step halves the list; a level of odd length repeats its last hash.
    No list has more than 2^31 elements, so 31 steps always reach the root.
    """
    def above(level: Column, _: Column) -> Column:
        last = F.size(level) - 1
        pairs = F.transform(F.sequence(F.lit(0), F.floor(last / 2).cast("int")), lambda i: double_sha256(
            F.concat(F.get(level, 2 * i), F.get(level, F.least(2 * i + 1, last)))))
        return F.when(last > 0, pairs).otherwise(level)

    leaves = F.transform(hashes, lambda h: F.unhex(_stored_hash(h)))
    root = F.aggregate(F.sequence(F.lit(1), F.lit(31)), leaves, above, lambda level: F.get(level, F.lit(0)))
    return F.lower(reverse_hex(F.hex(root)))


def archive_integrity(archive: DataFrame) -> DataFrame:
    """Hash checks of every usable document of ``archive(id, block_json)``.

    Returns ``id, header_hash, header_ok, merkle_root, merkle_ok, count_ok,
    bad_tx``. A hash is NULL if a field it needs is missing or malformed, and
    its check then is false. ``bad_tx`` counts transactions whose hash does not
    follow from their inputs and outputs; those without these lists are left
    out.
    """
    parsed = with_columns_once(archive.select("id", "block_json"), d=strict_json(
        F.col("block_json"), T.StructType.fromDDL(SIGNED_DOCUMENT)))
    docs = parsed.where("d.block.block_id is not null and d.tx is not null").select("id", "d.block", "d.tx")
    header = F.col("block.header")
    wrong = F.filter("tx", lambda t: t["inputs"].isNotNull() & t["outputs"].isNotNull() & ~F.coalesce(
        double_sha256_display(transaction_bytes(t)) == F.lower(t["hash"]), F.lit(False)))
    hashed = with_columns_once(
        docs.select("id", "block", F.size("tx").alias("n"), "tx"), header_hash=double_sha256_display(header_bytes(header)),
        merkle_root=merkle_root(F.col("tx.hash")), bad_tx=F.size(wrong).cast("bigint"))
    true = lambda check: F.coalesce(check, F.lit(False))
    return hashed.select(
        "id", "header_hash",
        true((F.col("header_hash") == F.lower(header["hash"])) & (F.col("header_hash") == F.lower("block.block_id")))
        .alias("header_ok"),
        "merkle_root", true(F.col("merkle_root") == F.lower(header["merkleRoot"])).alias("merkle_ok"),
        true(F.col("block.tx_number") == F.col("n")).alias("count_ok"), "bad_tx")
