"""Numeric parsing and monetary amounts. In the source data, both NaN and null mean a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"\A-?\d{1,18}\z"
DECIMAL_PATTERN = r"\A-?\d{1,18}(?:\.\d+)?\z"
SCIENTIFIC_PATTERN = r"\A-?\d{1,18}(?:\.\d+)?(?:[eE][+-]?\d{1,2})?\z"

# Larger amounts are treated as corrupt.
MAX_AMOUNT = 1e12


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_real(text: ColumnOrName) -> Column:
    """Parse an integer with an optional fractional part as a double. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_loose_whole(text: ColumnOrName) -> Column:
    """Like ``parse_whole``, but accept the trailing ``.0`` that export tools add to columns with missing values."""
    return parse_whole(F.regexp_replace(text, r"\.0+\z", ""))


def parse_loose_real(text: ColumnOrName) -> Column:
    """Like ``parse_real``, but accept scientific notation."""
    text = as_column(text)
    return F.when(text.rlike(SCIENTIFIC_PATTERN), text.try_cast("double"))


def nan_to_null(column: ColumnOrName) -> Column:
    return F.nanvl(column, F.lit(None))


def cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents via decimal, rounding half away from zero. Missing and corrupt amounts become 0."""
    amount = as_column(amount)
    return F.when(
        F.abs(amount) <= MAX_AMOUNT,
        (amount.try_cast("decimal(15, 2)") * 100).cast("long"),
    ).otherwise(0)
