"""Time-series shaping: daily totals, dense daily series and series arrays.

Totals are computed with partial aggregation, so the raw rows of a hot
branch or product are combined on every map task before the shuffle.  A
series array holds one point per day (or month) of its own date range, so
its size is bounded by the calendar, not by the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from shelfcast.operators.cleaning import present
from shelfcast.schema import MONEY_SUM

MIN_SEASONAL_POINTS = 24


def daily_sales(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact revenue per observed sale date (and keys), rows with a null date or total dropped."""
    kept = sales.filter(present([*keys, "sale_date", "total_sale"])) if keys else sales.filter(present(["sale_date", "total_sale"]))
    return kept.groupBy(*keys, "sale_date").agg(F.sum("total_sale").cast(MONEY_SUM).alias("total_sales"))


def daily_sales_by_branch(sales: DataFrame) -> DataFrame:
    """Revenue and row count per branch and sale date; a null branch is its own group."""
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("branch", "sale_date")
        .agg(F.sum("total_sale").cast(MONEY_SUM).alias("total_sales"), F.count(F.lit(1)).alias("row_count"))
    )


def daily_product_quantity(inventory: DataFrame, keys: Sequence[str] = ("product_name",), date_col: str = "restock_date") -> DataFrame:
    """Quantity per product and date: exact sum of stock_quantity, 0 when all are null."""
    keys = list(keys)
    return (
        inventory.filter(present([*keys, date_col]))
        .groupBy(*keys, date_col)
        .agg(F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast(MONEY_SUM).alias("quantity"))
    )


def distinct_products(inventory: DataFrame) -> DataFrame:
    """The distinct non-null product names of the demand rows."""
    return inventory.select("product_name").filter(F.col("product_name").isNotNull()).distinct()


def last_observed_date(inventory: DataFrame, keys: Sequence[str] = ("product_name",)) -> DataFrame:
    """Latest restock_date per key, ignoring rows with a null key or date."""
    keys = list(keys)
    return inventory.filter(present([*keys, "restock_date"])).groupBy(*keys).agg(F.max("restock_date").alias("last_date"))


def ordered_series(daily: DataFrame, keys: Sequence[str] = ("product_name",), date_col: str = "restock_date", value_col: str = "quantity") -> DataFrame:
    """Collect each key's daily points into one date-ordered array, gaps not filled."""
    keys = list(keys)
    point = F.struct(F.col(date_col).alias("demand_date"), F.col(value_col).alias("quantity"))
    return daily.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("points"))


def densify_daily(daily: DataFrame, keys: Sequence[str] = ("product_name",), date_col: str = "restock_date", value_col: str = "quantity") -> DataFrame:
    """One row per key and every day from its first to its last date; missing days are null.

    The calendar of each key is generated from its own date range and joined
    to the totals on (key, day), so no key's rows meet in a single task.
    """
    keys = list(keys)
    ranges = daily.groupBy(*keys).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    calendar = ranges.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("demand_date"))
    totals = daily.select(*keys, F.col(date_col).alias("demand_date"), F.col(value_col).alias(value_col))
    return calendar.join(totals, [*keys, "demand_date"], "left")


def min_length_series(daily: DataFrame, keys: Sequence[str] = ("product_name",), date_col: str = "restock_date") -> DataFrame:
    """Observed and dense day counts per key; kept when the range spans at least two days."""
    keys = list(keys)
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observed_days"),
        (F.datediff(F.max(date_col), F.min(date_col)) + 1).cast("bigint").alias("dense_days"),
    ).select(*keys, F.col("observed_days").cast("bigint"), "dense_days", (F.col("dense_days") >= 2).alias("kept"))


def observed_series(daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str) -> DataFrame:
    """Per key: the observed values in date order as ``y`` (array<double>), with first and last date."""
    keys = list(keys)
    point = F.struct(F.col(date_col).alias("d"), F.col(value_col).cast("double").alias("v"))
    grouped = daily.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("_pts"))
    return grouped.select(
        *keys,
        F.transform("_pts", lambda p: p["v"]).alias("y"),
        F.element_at("_pts", 1)["d"].alias("first_date"),
        F.element_at("_pts", -1)["d"].alias("last_date"),
    )


def dense_series(daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str, gaps: str = "zero", unit: str = "day") -> DataFrame:
    """Per key: values for every day (or month) from first to last, missing ones 0 or null.

    Returns keys, ``y`` (array<double>), ``first_date``, ``last_date``,
    ``observed`` (points with rows) and ``points`` (length of ``y``).
    """
    keys = list(keys)
    if gaps not in ("zero", "null"):
        raise ValueError("gaps must be 'zero' or 'null'")
    step = F.expr("INTERVAL 1 DAY") if unit == "day" else F.expr("INTERVAL 1 MONTH")
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(date_col), F.col(value_col).cast("double"))))
    grouped = daily.groupBy(*keys).agg(
        entries.alias("_m"), F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"), F.count(F.lit(1)).alias("observed")
    )
    fill = F.lit(0.0) if gaps == "zero" else F.lit(None).cast("double")
    y = F.transform(F.sequence("first_date", "last_date", step), lambda d: F.coalesce(F.try_element_at("_m", d), fill))
    return grouped.select(*keys, y.alias("y"), "first_date", "last_date", "observed").withColumn("points", F.size("y"))
