"""Aggregate functions whose behaviour differs from the Spark built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import var_pop, when


def population_variance(column: Column | str) -> Column:
    """Compute the population variance, returning exactly 0 for a constant column.

    Merging partial aggregates can leave ``var_pop`` slightly above 0 due to floating-point error.
    Dividing by that value gives an arbitrary number where the result should be undefined.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(var_pop(column))
