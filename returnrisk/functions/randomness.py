"""Deterministic pseudorandom numbers generated by hashing column values.

``rand(seed)`` depends on partitioning and row order, so it varies across clusters and task
retries. These functions do not. ``salt`` keeps draws from the same columns independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_STEPS = 2**53


def uniform_long(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)


def uniform_int(
    upper_bound: int, seed: int, salt: str, *columns: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return F.pmod(uniform_long(seed, salt, *columns), F.lit(upper_bound))


def uniform_double(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return uniform_int(_DOUBLE_STEPS, seed, salt, *columns) / _DOUBLE_STEPS
