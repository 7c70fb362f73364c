"""Date expressions: parsing the feed's dates, month labels and ISO text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Month/day/year with one- or two-digit month and day and a four-digit year,
# nothing before or after.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c) -> Column:
    """Parse ``M/d/yyyy`` text to a date; any other text, or no real day, is null."""
    c = _col(c)
    parsed = F.try_to_date(c, "M/d/yyyy")
    return F.when(c.rlike(US_DATE_PATTERN) & (F.year(parsed) >= 1), parsed)


def is_valid_us_date(c) -> Column:
    """True when ``c`` parses with :func:`parse_us_date`; false for null."""
    return F.coalesce(parse_us_date(c).isNotNull(), F.lit(False))


def coerce_date(c) -> Column:
    """Convert to a date; values that are not dates become null."""
    return _col(c).try_cast(T.DateType())


def strict_date(c, label: str = "value") -> Column:
    """Convert to a date and fail the job on a non-null value that is not one."""
    c = _col(c)
    converted = c.try_cast(T.DateType())
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"not a date in {label}: "), c.cast("string"))),
    ).otherwise(converted)


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_end_after(last, months_after) -> Column:
    """Last day of the month ``months_after`` months after the month of ``last``."""
    return F.last_day(F.add_months(_col(last), months_after))


def next_month(c) -> Column:
    """The same day one month later, clamped to the month's last day."""
    return F.add_months(_col(c), 1)


def format_date(c) -> Column:
    """Render a date as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_timestamp(c) -> Column:
    """Render a timestamp as ISO 8601 text in UTC with no zone suffix.

    Microseconds are appended as ``.ffffff`` only when they are not zero.
    """
    c = _col(c)
    wall = F.to_utc_timestamp(c, F.current_timezone())
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    return F.when(
        micros == 0, F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def iso_timestamp_ntz(c) -> Column:
    """ISO 8601 text of a timestamp without time zone."""
    c = _col(c)
    micros = F.pmod(F.unix_micros(F.to_timestamp(c)), F.lit(1_000_000))
    return F.when(
        micros == 0, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def iso_temporals(df: DataFrame) -> DataFrame:
    """Render every date and timestamp column as ISO 8601 text.

    Dates become ``yyyy-MM-dd``; timestamps ``yyyy-MM-ddTHH:mm:ss`` with
    microseconds only when non-zero.  Other columns pass unchanged.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, T.DateType):
            out.append(format_date(name).alias(name))
        elif isinstance(field.dataType, T.TimestampType):
            out.append(iso_timestamp(name).alias(name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            out.append(iso_timestamp_ntz(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
