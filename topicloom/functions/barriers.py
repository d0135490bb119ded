"""Optimisation barriers that stop Catalyst from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use at most once per ``select``.

    Predicate pushdown normally duplicates a computed column's expression into the filter.
    A filter cannot be pushed below a generator whose output it references, but filters on other
    columns still can.
    """
    return F.explode_outer(F.array(expression))
