"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles at each step. Appending to an accumulator would copy it for every element.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def run_scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, apply_step)

    return let(values, run_scan)
