"""Deterministic row hashes. They depend only on column values, so they are stable across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row fingerprint, as two columns, to shuffle in place of the row's values.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    Spark's hash functions skip nulls, so rows with the same value in different columns could collide.
    The null flags are hashed as well to prevent this.
    """
    null_flags = [F.col(name).isNull() for name in columns]
    return [
        F.xxhash64(F.lit(seed), *null_flags, *columns).alias(f"fingerprint_{seed}")
        for seed in range(2)
    ]


def uniform_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined by the column values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)
