"""Number expressions for feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.schema import MISSING_TOKENS, MONEY

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """Null when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_decimal(c, data_type: T.DecimalType = MONEY) -> Column:
    """Parse plain decimal text; anything else, or an overflow, is null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast(data_type))


def parse_double(c) -> Column:
    """Parse plain decimal text to a double; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast(T.DoubleType()))
