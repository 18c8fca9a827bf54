"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into downstream filters."""
    return explode(array(expr))
