"""The cleaning job: raw invoice feed to validated invoice rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.numbers import null_if_missing
from shelfcast.operators import cleaning as C
from shelfcast.schema import PRODUCTS_COLUMNS
from shelfcast.session import freeze
from shelfcast.sources.feed import type_feed

logger = logging.getLogger(__name__)


@dataclass
class CleanResult:
    rows: DataFrame  # cleaned invoice rows: the 17 stored columns (plus position, if asked)
    first_rows: DataFrame  # the first raw line of every id, before any value rule
    invalid_dates: DataFrame  # first lines whose date is missing or invalid, original text kept


def clean_sales(lines: DataFrame, within: Sequence[str] = (), keep_position: bool = False, check: bool = True) -> CleanResult:
    """Turn raw feed lines (text fields) into validated invoice rows.

    Steps, in this order: the input must have rows and a ``date`` column;
    keep the first line per invoice id in feed order (within each unit of
    ``within``, e.g. per landed file); parse the date and set aside the lines
    whose date is invalid; fill a missing id with ``Unknown``; keep rows whose
    unit price and quantity are at least zero.  Only the id is read before
    the deduplication; the other fields are typed after it, so repeats are
    never parsed.  With ``check`` these first lines are written once to the
    checkpoint folder, the cleaned rows and the invalid dates are both read from
    there, a warning tells how many dates are invalid, and the cleaned rows
    must not be empty.
    """
    if check:
        C.require_rows(lines, "invoice feed")
    C.require_columns(lines, ["date"])
    if "invoice_id" in lines.columns:
        lines = lines.withColumn("invoice_id", null_if_missing("invoice_id"))
    first = type_feed(C.keep_first(lines, within=within))
    first = freeze(first) if check else first
    extra = [c for c in ("drop_id", "line_no", "arrived_at") if keep_position and c in lines.columns]
    return clean_first_lines(first, extra, check)


def clean_first_lines(first: DataFrame, extra: Sequence[str] = (), check: bool = True) -> CleanResult:
    """Apply the rules for dates and values to the typed first line of every invoice.

    The cleaned rows also have the columns in ``extra``.  With ``check``, ``first`` is read
    several times, so it should be a written table.
    """
    invalid = C.invalid_date_rows(first)
    cleaned = C.validate_first_rows(first).select(*extra, *PRODUCTS_COLUMNS)
    if check:
        if count := invalid.count():
            logger.warning("%d invoices left out: their date is missing or invalid", count)
        C.require_rows(cleaned, "cleaned invoice set")
    return CleanResult(cleaned, first, invalid)
