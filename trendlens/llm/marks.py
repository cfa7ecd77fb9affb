"""Tables of fixed size that tell tasks which keys may occur elsewhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Marks:
    """Which remainders of the keys in ``rows`` occur, one bit each.

    However many keys there are, the table holds ``slots`` bits.  It never
    misses a key; the fuller it is, the more others pass too, so what it lets
    through must still be compared.
    """

    def __init__(self, rows: DataFrame, key: str, slots: int):
        self.slots = slots
        slot = F.pmod(F.col(key), F.lit(slots)) + 1
        found = rows.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
        )
        self.bits = np.zeros(-(-slots // 32768) * 4096, np.uint8)
        for at, bits in found.collect():
            self.bits[(at - 1) * 4096 : at * 4096] = np.frombuffer(bits, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For each signed 64-bit key whether its remainder occurs."""
        slot = keys % self.slots
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
