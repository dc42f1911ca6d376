"""Helpers for numeric parsing, validation and arithmetic."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, all_of, as_column

# An ASCII decimal with optional sign, exponent and padding. A plain cast would also accept "1d",
# "0x1p3" and "NaN". The quantifiers are possessive, so matching runs in linear time.
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity (Spark sorts NaN above infinity), and null for null."""
    return F.abs(value) < math.inf


def all_finite(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return all_of(is_finite(name) for name in column_names)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def nullify_non_finite(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Replace NaN and +/-infinity with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in column_names})


def is_valid_price(value: ColumnOrName) -> Column:
    """Check for a finite, positive value. Both predicates push down to a Parquet scan."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double: infinite on overflow (e.g. 1e999), null if invalid."""
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null for any other text."""
    # Unlike `finite_or_null`, this references the value once, so the regex and cast run only once.
    value = F.array(parse_decimal(text))
    return F.get(F.array_remove(F.array_remove(value, math.inf), -math.inf), 0)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `value / base - 1`, or null if the base is null or 0."""
    return F.try_divide(value, base) - 1
