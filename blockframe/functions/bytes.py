"""Column expressions over raw bytes, evaluated inside the JVM.

Chain hashes are shown byte-reversed and integers are little-endian. Spark
has no byte-order functions, so both go through hex text: the hex string is
split into byte pairs, the pairs are reversed and joined again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reverse_hex(hex_col: Column) -> Column:
    """Reverse the byte order of a hex string (``0a0b`` becomes ``0b0a``)."""
    return F.array_join(F.reverse(F.regexp_extract_all(hex_col, F.lit("(..)"), 1)), "")


def slice_bytes(binary: Column, offset: int, length: int) -> Column:
    """Bytes ``[offset, offset + length)`` of a binary column, 0-based."""
    return F.substring(binary, offset + 1, length)


def hash_display(binary: Column, offset: int) -> Column:
    """A 32-byte hash stored at ``offset``, as byte-reversed lowercase hex."""
    return F.lower(reverse_hex(F.hex(slice_bytes(binary, offset, 32))))


def uint32_le(binary: Column, offset: int) -> Column:
    """Unsigned little-endian 32-bit integer at ``offset`` as BIGINT."""
    return F.conv(reverse_hex(F.hex(slice_bytes(binary, offset, 4))), 16, 10).cast("bigint")


def int32_le(binary: Column, offset: int) -> Column:
    """Signed little-endian 32-bit integer at ``offset`` as INT."""
    u = uint32_le(binary, offset)
    return F.when(u >= F.lit(2 ** 31), u - F.lit(2 ** 32)).otherwise(u).cast("int")


def double_sha256(binary: Column) -> Column:
    """SHA-256 applied twice, as binary in natural byte order."""
    return F.unhex(F.sha2(F.unhex(F.sha2(binary, 256)), 256))


def double_sha256_display(binary: Column) -> Column:
    """Double SHA-256 shown the chain's way: byte-reversed lowercase hex."""
    return F.lower(reverse_hex(F.sha2(F.unhex(F.sha2(binary, 256)), 256)))
