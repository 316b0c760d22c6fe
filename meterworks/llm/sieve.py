"""A small table by which tasks pass over rows that a later join would drop."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 28  # log2 of the largest table's bits: 32 MB


class Sieve:
    """Tells of a 64-bit hash whether it may be among those put in.

    All that were put in pass. Each sets three bits, so of the others about one in a thousand passes
    with 32 bits a key, one in thirty with 8, and more once the table has its full size.
    """

    def __init__(self, keys: DataFrame, column: str, bits_per_key: int = 32):
        self.bits = max(16, min(MOST_BITS, math.ceil(math.log2(bits_per_key * keys.count() + 1))))
        self.shifts = (64 - self.bits, (64 - self.bits) // 2, 0)
        places = F.array(*[F.shiftrightunsigned(column, s).bitwiseAND(F.lit((1 << self.bits) - 1)).cast("int") for s in self.shifts])
        filled = (keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 5).alias("at"))
                  .agg(F.bit_or(F.expr("shiftleft(1, place & 31)")).alias("bits")).toArrow())
        self.table = np.zeros(1 << (self.bits - 5), np.uint32)
        self.table[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        passed = np.arange(len(keys))
        for shift in self.shifts:
            place = (keys[passed] >> np.uint64(shift)) & np.uint64((1 << self.bits) - 1)
            bits = self.table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)
            passed = passed[bits & np.uint32(1) == 1]
        found = np.zeros(len(keys), bool)
        found[passed] = True
        return found
