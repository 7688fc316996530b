"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter. For a parsed column, this runs
    the parser once per reference without skipping any data. Generator output is never inlined, so
    the expression is wrapped in a single-row generator.
    """
    return explode(array(expr))
