"""A set of 64-bit numbers as a bitmap of bounded size, to skip rows before a join.

The bitmap may hold numbers that are not in the set, but misses none that are, so an exact join after it
finds everything. Its size has a fixed limit, so it can be sent to all executors whatever the data size; with
very many numbers it only skips fewer rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per number, and the least and greatest size of a bitmap as powers of two (1 KB to 16 MB).
BITS_EACH = 32
SIZES = (13, 27)


class Membership:
    """Which numbers may be in a set; see the module."""

    def __init__(self, words: np.ndarray, power: int) -> None:
        self.words = words
        self.power = power

    @classmethod
    def of(cls, numbers: DataFrame, column: str, bits_each: int = BITS_EACH, most: int = SIZES[1]) -> Membership:
        """The bitmap of a column of long values that are spread evenly; nulls are left out.

        ``most`` is the greatest size, as a power of two.
        """
        count = numbers.count()
        power = min(most, max(SIZES[0], (bits_each * max(1, count)).bit_length()))
        top = F.shiftrightunsigned(column, 64 - power)
        words = numbers.where(F.col(column).isNotNull()).groupBy(F.shiftright(top, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - power}) & 63 as int))")).alias("bits")
        )
        found = words.toArrow()
        bits = np.zeros(1 << (power - 6), dtype=np.uint64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits, power)

    def column(self, numbers: Column) -> Column:
        """A condition for a column of long values."""

        @F.arrow_udf("boolean")
        def held(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

        return held(numbers)

    def may_hold(self, numbers: np.ndarray) -> np.ndarray:
        """A mask of the unsigned 64-bit ``numbers`` that may be in the set."""
        top = numbers >> np.uint64(64 - self.power)
        return (self.words[(top >> np.uint64(6)).astype(np.int64)] >> (top & np.uint64(63))) & np.uint64(1) != 0
