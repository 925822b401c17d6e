"""String helpers for free text, names, and number parsing and formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit, trim, when

from wardbook.functions.columns import ColumnLike, as_column, holds

_UNSIGNED_DECIMAL_PATTERN = r"\A *[0-9]+(\.[0-9]+)? *\z"


def is_filled(text: ColumnLike) -> Column:
    """Check whether the text contains anything other than spaces. Null input returns false."""
    return holds(trim(text) != "")


def contains_ignore_case(text: ColumnLike, substring: str) -> Column:
    """Check whether the text contains a literal substring, ignoring case for ASCII letters only."""
    return as_column(text).rlike("(?i)" + re.escape(substring))


def concat_with_spaces(first: ColumnLike, *rest: ColumnLike) -> Column:
    """Concatenate columns with spaces. Unlike `concat_ws`, the result is null if any input is null."""
    return concat(first, *[part for column in rest for part in (lit(" "), column)])


def plain_number(text: ColumnLike) -> Column:
    """Parse an unsigned decimal such as '12' or ' 11.5'. Other formats ('12,5', '<0.1', '1e3') return null."""
    text = as_column(text)
    return when(text.rlike(_UNSIGNED_DECIMAL_PATTERN), text.try_cast("double"))


def two_decimals(number: ColumnLike) -> Column:
    """Format a number with two decimal places, rounding half away from zero."""
    number = as_column(number)
    overflow_fallback = when(number.isNotNull(), format_string("%.2f", number))
    return coalesce(number.try_cast("decimal(38,2)").cast("string"), overflow_fallback)
