"""Array column expressions that Spark does not provide."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at each reference in a lambda, for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on every pass, so n elements take O(n log n) steps. Appending to an array in
    a single pass would copy it n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        nullable_array = F.transform(array, lambda _, i: F.get(array, i))
        return F.aggregate(
            F.sequence(F.lit(0), max_exponent), nullable_array, scan_step
        )

    return let(values, scan)


def running_sum(values: Column) -> Column:
    return running(values, lambda a, b: a + b)
