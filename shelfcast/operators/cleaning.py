"""Cleaning operators over the typed feed.

Cleaning keeps the first line of every invoice id in feed order, then drops
lines with an invalid sale date, fills a missing id with ``Unknown`` and keeps
lines whose unit price and quantity are numbers of at least zero.  The order
matters: an invalid first line also removes its valid repeats, and at most
one line with a missing id survives per cleaning unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_valid_us_date, parse_us_date
from shelfcast.schema import FEED_ORDER, STORED_NAMES, UNKNOWN_ID

# Rules in the order cleaning applies them to the first line of an id.
REASON_DUPLICATE = "duplicate"
REASON_INVALID_DATE = "invalid_date"
REASON_BAD_UNIT_PRICE = "bad_unit_price"
REASON_BAD_QUANTITY = "bad_quantity"


def keep_first(df: DataFrame, key: str = "invoice_id", order: Sequence[str] = FEED_ORDER, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per ``key`` in ``order``; null keys form one group.

    ``within`` names columns that split the data into independent units (for
    example ``drop_id`` to deduplicate each landed file on its own).  Spark
    plans this as a partial per-partition top-1 before the shuffle, so a hot
    key is reduced to one row per map task before it moves.
    """
    w = Window.partitionBy(*within, key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def standardize_columns(df: DataFrame, renames: dict[str, str] = STORED_NAMES) -> DataFrame:
    """Rename feed columns to stored names by exact name; absent names are ignored."""
    found = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(found) if found else df


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raise ``ValueError`` naming the first required column that is absent."""
    for name in columns:
        if name not in df.columns:
            raise ValueError(f"the {name!r} column is missing from the data")
    return df


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no rows; otherwise return it unchanged."""
    if df.isEmpty():
        raise ValueError(f"the {what} is empty")
    return df


def present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null; pushed down to the scan as IsNotNull filters."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(present(columns))


def fill_missing_id(df: DataFrame, key: str = "invoice_id") -> DataFrame:
    """Give rows with a null id the id ``Unknown``."""
    return df.withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_ID)))


def non_negative_filter(df: DataFrame, price: str = "unit_price", quantity: str = "quantity") -> DataFrame:
    """Keep rows whose price and quantity are present and at least zero."""
    return df.filter((F.col(price) >= 0) & (F.col(quantity) >= 0))


def rejection_reason(date_col: str = "date", price: str = "unit_price", quantity: str = "quantity") -> Column:
    """First cleaning rule a first-of-its-id line fails, or null when it is kept."""
    return (
        F.when(~is_valid_us_date(date_col), F.lit(REASON_INVALID_DATE))
        .when(F.coalesce(F.col(price) < 0, F.lit(True)), F.lit(REASON_BAD_UNIT_PRICE))
        .when(F.coalesce(F.col(quantity) < 0, F.lit(True)), F.lit(REASON_BAD_QUANTITY))
    )


def invalid_date_rows(first_rows: DataFrame, date_col: str = "date") -> DataFrame:
    """Deduplicated rows whose date is missing or not a valid ``M/d/yyyy`` date."""
    return first_rows.filter(~is_valid_us_date(date_col)).select(
        "drop_id", "line_no", "invoice_id", F.col(date_col).alias("date_text")
    )


def validate_first_rows(first_rows: DataFrame) -> DataFrame:
    """Apply the value rules to deduplicated rows and shape the cleaned rows."""
    renamed = standardize_columns(first_rows.withColumn("date", parse_us_date("date")))
    dated = drop_missing(renamed, ["sale_date"])
    return non_negative_filter(fill_missing_id(dated))


def _distinct_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collapse stored copies of a line (equal drop_id and line_no) with their count."""
    return lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def line_classes(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per distinct raw line: its copies, whether it is the first of its id, and its reason.

    The first line per id is found with an aggregate (partial, so a hot id is
    combined before the shuffle) and joined back on id *and* position; the
    position in the join key keeps a hot id spread over many tasks.
    """
    keep = ["drop_id", "line_no", "arrived_at", "invoice_id", "date", "unit_price", "quantity"]
    distinct = _distinct_lines(lines.select(*keep), keep)
    group = [*within, "invoice_id"]
    firsts = distinct.groupBy(*group).agg(F.min(F.struct(*FEED_ORDER)).alias("_first")).select(
        *[F.col(c).alias(f"_k_{c}") for c in group],
        *[F.col(f"_first.{c}").alias(f"_f_{c}") for c in FEED_ORDER],
    )
    cond = [distinct[c].eqNullSafe(firsts[f"_k_{c}"]) for c in group] + [
        distinct[c] == firsts[f"_f_{c}"] for c in FEED_ORDER
    ]
    joined = distinct.join(firsts, cond, "left")
    return joined.select(
        *keep,
        "copies",
        F.col("_f_drop_id").isNotNull().alias("is_first"),
        rejection_reason().alias("rule_reason"),
    )


def quarantine_rejected_rows(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Every raw line cleaning rejects, with the first rule it failed.

    A line that is not the first of its id is a ``duplicate``; extra stored
    copies of a first line are duplicates too.  The first line of an id is
    rejected by the first failing rule: ``invalid_date``, ``bad_unit_price``
    or ``bad_quantity``.  Kept plus quarantined lines equal the input lines.
    """
    classes = line_classes(lines, within)
    dup = F.lit(REASON_DUPLICATE)
    reasons = F.when(~F.col("is_first"), F.array_repeat(dup, F.col("copies").cast("int"))).otherwise(
        F.concat(
            F.array_repeat(dup, (F.col("copies") - 1).cast("int")),
            F.when(F.col("rule_reason").isNotNull(), F.array(F.col("rule_reason"))).otherwise(
                F.array().cast("array<string>")
            ),
        )
    )
    return classes.select(
        "drop_id", "line_no", "invoice_id", F.explode(reasons).alias("reason")
    )


def clean_audit_counts(lines: DataFrame, first_rows: DataFrame) -> DataFrame:
    """One row of counts that add up: lines = duplicates + rule rejections + kept.

    All lines and the first line of every id are stacked and counted in one
    aggregate, so the feed is scanned once for the line count and once by the
    deduplication.
    """
    tagged = lines.select(
        F.lit(True).alias("_line"),
        F.lit(False).alias("_first"),
        F.lit(None).cast("string").alias("_reason"),
        F.lit(False).alias("_missing_id"),
    ).unionByName(
        first_rows.select(
            F.lit(False).alias("_line"),
            F.lit(True).alias("_first"),
            rejection_reason().alias("_reason"),
            F.col("invoice_id").isNull().alias("_missing_id"),
        )
    )
    kept = F.col("_first") & F.col("_reason").isNull()
    counts = tagged.agg(
        F.count_if("_line").alias("lines"),
        F.count_if("_first").alias("firsts"),
        F.count_if(F.col("_reason") == REASON_INVALID_DATE).alias("invalid_dates"),
        F.count_if(F.col("_reason") == REASON_BAD_UNIT_PRICE).alias("bad_unit_price"),
        F.count_if(F.col("_reason") == REASON_BAD_QUANTITY).alias("bad_quantity"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & F.col("_missing_id")).alias("unknown_ids"),
    )
    return counts.select(
        F.col("lines").cast("bigint"),
        (F.col("lines") - F.col("firsts")).cast("bigint").alias("duplicates"),
        F.col("invalid_dates").cast("bigint"),
        F.col("bad_unit_price").cast("bigint"),
        F.col("bad_quantity").cast("bigint"),
        F.col("kept").cast("bigint"),
        F.col("unknown_ids").cast("bigint"),
    )


def duplicate_invoice_report(lines: DataFrame, feed_columns: Sequence[str]) -> DataFrame:
    """Invoice ids sent on two or more lines, with the number of distinct versions."""
    content = F.struct(*[F.col(c) for c in feed_columns])
    return (
        lines.groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(content).alias("versions"),
            F.min(F.struct(*FEED_ORDER)).alias("_first"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("lines") >= 2)
        .select(
            "invoice_id",
            F.col("lines").cast("bigint"),
            F.col("versions").cast("bigint"),
            F.col("_first.drop_id").alias("first_drop_id"),
            "last_arrived_at",
        )
    )


def late_arrivals(lines: DataFrame, days: int = 5) -> DataFrame:
    """For every landed file: when it landed, its lines, and those sold more than ``days`` days before.

    Copies of a line count once, and days are days in UTC.  A line without a valid
    date counts among the lines but is never late.
    """
    once = lines.groupBy("drop_id", "line_no").agg(F.max("arrived_at").alias("arrived_at"), F.min(parse_us_date("date")).alias("sale_date"))
    landed = once.withColumn("arrived_at", F.max("arrived_at").over(Window.partitionBy("drop_id")))
    landed_on = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    late = F.coalesce(F.datediff(landed_on, "sale_date") > days, F.lit(False))
    return landed.groupBy("drop_id").agg(F.max("arrived_at").alias("arrived_at"), F.count("*").alias("lines"), F.count_if(late).alias("late_lines"))
