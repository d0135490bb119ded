"""Column expressions for numbers and vectors."""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of sums that fit in one code-generated aggregate.
_MAX_SEPARATE_SUMS = 64


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite; null for null input.

    Spark orders NaN above infinity, so two comparisons are enough, and both can be pushed down to
    a Parquet scan.
    """
    number = F.col(number) if isinstance(number, str) else number
    return (number > -math.inf) & (number < math.inf)


def all_finite(vector: Column | str) -> Column:
    """Check whether an array is non-empty with no null, NaN or infinite elements; never null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_null_or_nan = ~F.array_contains(vector, math.nan)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(no_null_or_nan & is_bounded, F.lit(False))


def is_valid_vector(vector: Column | str, width: int) -> Column:
    """Check whether an array contains exactly ``width`` finite numbers; never null."""
    return (F.size(vector) == width) & all_finite(vector)


def euclidean_norm(vector: Column) -> Column:
    """Return the L2 norm of a vector of doubles."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def divide_by_scalar(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``, which is evaluated once per row, not per element."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda a, b: a / b
    )


def sum_vectors(column: str, width: int, weight: str | None = None) -> Column:
    """Sum an array column element-wise across rows, with partial aggregation before the shuffle."""
    if width <= _MAX_SEPARATE_SUMS:
        weight_sql = f" * `{weight}`" if weight else ""
        sums_sql = ", ".join(f"sum(`{column}`[{i}]{weight_sql})" for i in range(width))
        return F.expr(f"array({sums_sql})")
    weight_col = F.col(weight).cast("double") if weight else None
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column)), weight_col))


def rank_key(value: Column | str, decimals: int) -> Column:
    """Return a sort key that treats values as tied if they agree to ``decimals`` places.

    Floating-point sums vary slightly with partitioning; ranking by this key keeps reports stable.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * 10.0**decimals)
