"""Deterministic pseudorandom values derived only from a seed and a row key.

Unlike ``rand``, the values are stable across task retries, row reordering and
repartitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersieve.functions.money import MONEY_TYPE, decimal_lit

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator for rows identified by ``key``. Different salts give independent values."""

    key: Column | str
    seed: int

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.key)

    def unit(self, salt: str) -> Column:
        """Return a uniform double in [0, 1)."""
        return (
            F.shiftrightunsigned(self.bits(salt), 64 - _MANTISSA_BITS)
            / 2.0**_MANTISSA_BITS
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.unit(salt) < probability

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform bigint from ``low`` to ``high`` inclusive, or null for an empty range."""
        if high < low:
            return F.lit(None).cast("bigint")
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def money(self, salt: str, low: float, high: float) -> Column:
        """Return a uniform amount in whole cents, from ``low`` to ``high`` dollars inclusive."""
        cents = self.integer(salt, round(low * 100), round(high * 100))
        return (cents * decimal_lit(0.01)).cast(MONEY_TYPE)

    def choice(self, salt: str, options: Sequence) -> Column:
        """Select one of ``options`` uniformly at random."""
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )
