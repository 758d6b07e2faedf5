"""Vector expressions over ARRAY<FLOAT> factor columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_double(left: Column, right: Column) -> Column:
    """Dot product in double precision of two float arrays, added left to right.

    Both arrays must have the same length; a shorter one makes the result NULL.
    """
    products = F.zip_with(
        left, right, lambda a, b: a.cast("double") * b.cast("double")
    )
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def float32_fold_sum(values: Column) -> Column:
    """Sum an ARRAY<FLOAT> left to right with every addition rounded to float32.

    The fold starts from the first value, so ``[16777216, 1, 1]`` gives
    ``16777216``.  Returns FLOAT; an empty array gives NULL.
    """
    return F.when(
        F.size(values) > 0,
        F.aggregate(
            F.slice(values, 2, F.size(values)), values[0], lambda acc, v: acc + v
        ),
    )
