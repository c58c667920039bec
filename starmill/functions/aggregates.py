"""Aggregate expressions. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions import ColumnOrName, as_column


def first_non_null(value: ColumnOrName, order: ColumnOrName = "row_seq") -> Column:
    """Return the first non-null value by ``order``. Unlike ``first``, the result does not depend on partitioning."""
    value = as_column(value)
    return F.min_by(value, F.when(value.isNotNull(), as_column(order)))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
