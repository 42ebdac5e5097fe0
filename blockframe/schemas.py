"""Spark schemas of the chain records, the JSON wire form and the raw inputs.

Model schemas carry the column names users query. Wire schemas carry the
names used inside JSON documents and messages. Both list the same fields in
the same order, so a positional ``cast`` from one to the other renames every
field, including inside arrays of structs (see ``functions.wire``).

Integers that are unsigned 32-bit on the chain (``time``, ``bits``, ``nonce``,
``sequence_no``, ``lock_time``) are ``BIGINT`` so that 4294967295 survives.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, BOOL = (T.StringType(), T.IntegerType(), T.LongType(),
                       T.DoubleType(), T.BinaryType(), T.BooleanType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- model
BLOCK_HEADER = _struct(("hash", S), ("version", I), ("prev_hash", S), ("merkle_root", S),
                       ("time", L), ("bits", L), ("nonce", L))
BLOCK = _struct(("block_id", S), ("block_height", L), ("tx_number", I), ("difficulty", D),
                ("header", BLOCK_HEADER))
TX_INPUT = _struct(("previous_tx_hash", S), ("output_tx_id", L), ("script_sig", S),
                   ("sequence_no", L), ("address", S))
# ``vout`` is the output's original position; outputs without a script are
# dropped from the list, so list position and vout can differ.
TX_OUTPUT = _struct(("value", L), ("script_pub_key", S), ("address", S), ("vout", I))
TX = _struct(("tx_id", S), ("block_id", S), ("block_time", L), ("version_no", I),
             ("tx_in_list", T.ArrayType(TX_INPUT)), ("tx_out_list", T.ArrayType(TX_OUTPUT)),
             ("lock_time", L))
TX_OUT_DETAIL = _struct(("id", S), ("tx_id", S), ("amount", L), ("receiver", S), ("when", L))
FULL_BLOCK = _struct(("block", BLOCK), ("tx", T.ArrayType(TX)))

# ---------------------------------------------------------------- wire
# Same field order as the model; only five names differ.
WIRE_HEADER = _struct(("hash", S), ("version", I), ("prevHash", S), ("merkleRoot", S),
                      ("time", L), ("bits", L), ("nonce", L))
WIRE_BLOCK = _struct(("block_id", S), ("block_height", L), ("tx_number", I), ("difficulty", D),
                     ("header", WIRE_HEADER))
WIRE_TX = _struct(("hash", S), ("block_id", S), ("block_time", L), ("version", I),
                  ("tx_in_list", T.ArrayType(TX_INPUT)), ("tx_out_list", T.ArrayType(TX_OUTPUT)),
                  ("nLockTime", L))
WIRE_FULL_BLOCK = _struct(("block", WIRE_BLOCK), ("tx", T.ArrayType(WIRE_TX)))

# ---------------------------------------------------------------- older message dialect
# Block messages put difficulty inside the header and have no height; tx
# messages carry the enriched lists under ``inputs`` / ``outputs``.
LEGACY_HEADER = _struct(("hash", S), ("version", I), ("prevHash", S), ("merkleRoot", S),
                        ("time", L), ("bits", L), ("nonce", L), ("difficulty", D))
LEGACY_BLOCK = _struct(("block_id", S), ("tx_number", I), ("header", LEGACY_HEADER))
LEGACY_TX = _struct(("hash", S), ("block_id", S), ("version", I),
                    ("inputs", T.ArrayType(TX_INPUT)), ("outputs", T.ArrayType(TX_OUTPUT)),
                    ("nLockTime", L))

# A tx message as either dialect may carry it: the union of both layouts.
ANY_TX_MESSAGE = _struct(("hash", S), ("block_id", S), ("block_time", L), ("version", I),
                         ("tx_in_list", T.ArrayType(TX_INPUT)),
                         ("tx_out_list", T.ArrayType(TX_OUTPUT)),
                         ("inputs", T.ArrayType(TX_INPUT)), ("outputs", T.ArrayType(TX_OUTPUT)),
                         ("nLockTime", L))
ANY_BLOCK_MESSAGE = _struct(("block_id", S), ("block_height", L), ("tx_number", I),
                            ("difficulty", D), ("header", LEGACY_HEADER))

# ---------------------------------------------------------------- raw inputs
RAW_BLOCKS = _struct(("height", L), ("raw", B))
ARCHIVE = _struct(("id", L), ("block_json", S))
MESSAGE_LOG = _struct(("topic", S), ("partition", I), ("offset", L), ("key", B), ("value", B),
                      ("timestamp", T.TimestampType()))
OFFSETS = _struct(("topic", S), ("partition", I), ("offset", L))
INGEST_LOG = _struct(("ts", T.TimestampType()), ("height", L), ("tx_number", I),
                     ("write_ms", L))

# ---------------------------------------------------------------- decoded raw blocks
# What the byte decoder emits per raw row: scripts stay binary so that text
# and addresses are derived only by the jobs that need them.
DECODED_INPUT = _struct(("prev_hash", S), ("prev_index", L), ("script", B), ("sequence", L))
DECODED_OUTPUT = _struct(("value", L), ("script", B))
DECODED_TX = _struct(("tx_id", S), ("version_no", I), ("lock_time", L), ("segwit", BOOL),
                     ("inputs", T.ArrayType(DECODED_INPUT)),
                     ("outputs", T.ArrayType(DECODED_OUTPUT)))
DECODED_BLOCK = _struct(("height", L), ("size", I), ("block_id", S), ("header", BLOCK_HEADER),
                        ("tx", T.ArrayType(DECODED_TX)), ("error", S))
