"""Prevent predicate pushdown from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator, to be added to a DataFrame as a column.

    Spark pushes a filter through a projection by inlining the projected expression at every
    reference, so a season filter would parse each date nine times. A generator acts as an
    optimization barrier: only filters on other columns are pushed through it.
    """
    return F.explode(F.array(expr))
