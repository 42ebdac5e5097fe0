"""Block difficulty from the compact target ``bits``.

difficulty = 65535 / (bits & 0xffffff) * 256 ^ (29 - (bits >> 24)), the
ratio of the easiest target to the block's target.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def difficulty(bits: Column) -> Column:
    """Difficulty as a DOUBLE; NULL when the mantissa is zero."""
    mantissa = bits.bitwiseAND(F.lit(0xFFFFFF))
    exponent = F.shiftright(bits, 24)
    return F.when(mantissa != 0,
                  F.lit(65535.0) / mantissa.cast("double")
                  * F.pow(F.lit(256.0), F.lit(29) - exponent))
