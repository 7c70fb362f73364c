"""Forecast jobs: revenue with Holt-Winters, demand with Holt's linear trend.

Daily totals are computed first (a partial aggregate over the whole history)
and frozen; every later step works on one row per series and date.  Many
series (per branch, per product, per branch and product) are fitted in
parallel, one series per row.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import format_date, month_end_after, month_start, next_month
from shelfcast.operators import series as S
from shelfcast.operators.cleaning import present
from shelfcast.operators import smoothing as M
from shelfcast.session import freeze

logger = logging.getLogger(__name__)

ALL = "_series"


@dataclass
class DemandForecast:
    rows: DataFrame  # product_name, forecast_month, forecast_inventory
    skipped: DataFrame  # product_name and first_date of products with a single day


@dataclass
class SalesForecast:
    rows: DataFrame  # forecast_month, forecast_sales_next_month
    status: str  # ok or too_short
    points: int


def _single(df: DataFrame) -> DataFrame:
    return df.withColumn(ALL, F.lit(0))


def _require_dates(sales: DataFrame) -> None:
    if sales.filter(F.col("sale_date").isNotNull()).isEmpty():
        raise ValueError("no valid sale date in the sales table")


def series_from_daily(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Daily revenue totals (``sale_date``, ``total_sales``) as one date-ordered array per key."""
    group = list(keys) if keys else [ALL]
    source = daily if keys else _single(daily)
    return S.observed_series(source, group, "sale_date", "total_sales")


def revenue_series(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Observed daily revenue per key (or for the whole chain) as a date-ordered array."""
    return series_from_daily(S.daily_sales(sales, keys), keys)


def forecast_sales(sales: DataFrame, grid=None) -> SalesForecast:
    """Forecast 12 daily steps of chain revenue, weights chosen from the grid.

    Raises when no row has a sale date or no daily total remains.  Fewer than
    24 observed dates gives status ``too_short`` and no rows.  Steps are
    labelled with month ends starting at the last sale's month.
    """
    _require_dates(sales)
    return forecast_sales_from_daily(S.daily_sales(sales), grid)


def forecast_sales_from_daily(daily: DataFrame, grid=None) -> SalesForecast:
    """The chain's sales forecast from daily revenue totals (``sale_date``, ``total_sales``).

    The series (one row) is frozen so the checks and the fit read it once.
    """
    series = freeze(series_from_daily(daily))
    first = series.select(F.size("y")).first()
    if first is None:
        raise ValueError("no daily revenue total remains after dropping rows without a date or total")
    points = first[0]
    if points < S.MIN_SEASONAL_POINTS:
        empty = series.sparkSession.createDataFrame([], "forecast_month date, forecast_sales_next_month double")
        return SalesForecast(empty, "too_short", points)
    fitted = M.fit_holt_winters(series, [ALL], grid)
    rows = _forecast_rows(fitted.join(series.select(ALL, "last_date"), ALL), [ALL]).select(
        "forecast_month", F.col("forecast").alias("forecast_sales_next_month")
    )
    return SalesForecast(rows, "ok", points)


def _forecast_rows(fitted: DataFrame, keys: Sequence[str], label_offset: int = -1) -> DataFrame:
    """Explode a fit's forecasts to one row per step with its month-end label."""
    exploded = fitted.select("*", F.posexplode("forecasts").alias("_pos", "forecast"))
    return exploded.select(
        *[F.col(k) for k in keys],
        (F.col("_pos") + 1).cast("int").alias("step"),
        month_end_after("last_date", F.col("_pos") + 1 + label_offset).alias("forecast_month"),
        "forecast",
        *[c for c in ("alpha", "beta", "gamma", "sse") if c in fitted.columns],
    )


def holt_winters_forecast(sales: DataFrame, alpha: float = 0.5, beta: float = 0.1, gamma: float = 0.2) -> DataFrame:
    """12-step forecast of the chain's daily revenue at given weights, with the fit's SSE."""
    series = revenue_series(sales).filter(F.size("y") >= S.MIN_SEASONAL_POINTS)
    fit = series.select(M.holt_winters_fold(F.col("y"), F.lit(alpha), F.lit(beta), F.lit(gamma)).alias("fit"))
    return fit.select(F.posexplode("fit.forecasts").alias("_pos", "forecast"), F.col("fit.sse").alias("sse")).select(
        (F.col("_pos") + 1).cast("int").alias("step"), "forecast", "sse"
    )


def branch_sales_alerts(sales: DataFrame, factor: float = 3.0, least: float = 0.01, grid=None) -> DataFrame:
    """Days on which a branch's revenue departs sharply from what its own forecast model expected.

    Each branch has the weights of :func:`branch_sales_forecast`.  A day is alerted
    when its revenue misses the model's one-step forecast by more than ``factor``
    times the branch's typical error (the root of the mean squared miss over all its days),
    and by ``least`` or more.
    """
    kept = sales.filter(present(["branch", "sale_date", "total_sale"]))
    series = S.ordered_series(S.daily_sales(kept, ["branch"]), ["branch"], "sale_date", "total_sales")
    series = series.filter(F.size("points") >= S.MIN_SEASONAL_POINTS)
    series = freeze(series.withColumn("y", F.transform("points", lambda p: p["quantity"].cast("double"))))
    fitted = M.fit_holt_winters(series, ["branch"], grid, expected_series=max(series.count(), 1)).select("branch", "alpha", "beta", "gamma", "sse")
    expected = M.holt_winters_expectations(F.col("y"), F.col("alpha"), F.col("beta"), F.col("gamma"))
    days = series.join(fitted, "branch").select("branch", F.sqrt(F.col("sse") / F.size("y")).alias("typical_error"), F.explode(F.arrays_zip("points", expected.alias("expected"))).alias("day"))
    rows = days.select("branch", F.col("day.points.demand_date").alias("sale_date"), F.col("day.points.quantity").cast("double").alias("actual"), F.round("day.expected", 4).alias("expected"), "typical_error")
    rows = rows.withColumn("deviation", F.col("actual") - F.col("expected"))
    sharp = (F.abs("deviation") > factor * F.col("typical_error")) & (F.abs("deviation") >= least)
    return rows.filter(sharp).select("branch", "sale_date", "actual", "expected", "deviation", "typical_error")


def holt_winters_fit(sales: DataFrame, grid=None) -> DataFrame:
    """The grid candidate with least SSE for the chain's daily revenue (no row below 24 points)."""
    series = revenue_series(sales).filter(F.size("y") >= S.MIN_SEASONAL_POINTS)
    fitted = M.fit_holt_winters(series, [ALL], grid)
    return fitted.select("alpha", "beta", "gamma", "sse", "n_points", "candidates")


def forecast_backtest(sales: DataFrame, grid=None) -> DataFrame:
    """How well the sales forecast meets the last 12 observed days.

    Weights and forecasts come from the days before them alone.  One row per
    held-out day with its error, and the mean error without sign on each; no
    rows when fewer than 24 days remain to learn from.
    """
    days = M.HORIZON
    series = S.ordered_series(_single(S.daily_sales(sales)), [ALL], "sale_date", "total_sales")
    series = series.filter(F.size("points") >= S.MIN_SEASONAL_POINTS + days)
    y = F.transform(F.slice("points", F.lit(1), F.size("points") - days), lambda p: p["quantity"].cast("double"))
    series = freeze(series.select(ALL, y.alias("y"), F.slice("points", -days, days).alias("held_out")))
    fitted = M.fit_holt_winters(series, [ALL], grid).select(ALL, "forecasts").join(series.select(ALL, "held_out"), ALL)

    def compare(point, forecast):
        actual, rounded = point["quantity"].cast("double"), F.round(forecast, 4)
        return F.struct(point["demand_date"].alias("sale_date"), actual.alias("actual"), rounded.alias("forecast"), (rounded - actual).alias("error"))

    compared = fitted.select(F.zip_with("held_out", "forecasts", compare).alias("days"))
    total = F.aggregate("days", F.lit(0.0), lambda done, day: done + F.abs(day["error"]))
    rows = compared.select(F.posexplode("days").alias("place", "day"), (total / days).alias("mean_abs_error"))
    return rows.select((F.col("place") + 1).cast("int").alias("step"), "day.*", "mean_abs_error")


def holt_winters_tuned_fit(sales: DataFrame) -> DataFrame:
    """Holt-Winters weights refined by continuous search from the grid's best, with 12 forecasts."""
    series = freeze(revenue_series(sales).filter(F.size("y") >= S.MIN_SEASONAL_POINTS))
    fitted = M.fit_holt_winters(series, [ALL])
    tuned = M.tune_holt_winters(fitted, series, [ALL])
    rows = _forecast_rows(tuned.join(series.select(ALL, "last_date"), ALL), [ALL])
    return rows.select("step", "forecast_month", "forecast", "alpha", "beta", "gamma", "sse")


def branch_sales_forecast(sales: DataFrame, grid=None) -> DataFrame:
    """Per branch: 12 daily revenue forecasts from the branch's own grid choice."""
    kept = sales.filter(present(["branch", "sale_date", "total_sale"]))
    series = freeze(revenue_series(kept, ["branch"]).filter(F.size("y") >= S.MIN_SEASONAL_POINTS))
    n_series = series.count()
    fitted = M.fit_holt_winters(series, ["branch"], grid, expected_series=max(n_series, 1))
    rows = _forecast_rows(fitted.join(series.select("branch", "last_date"), "branch"), ["branch"])
    return rows.select("branch", "step", "forecast_month", "forecast", "alpha", "beta", "gamma")


def demand_series(inventory: DataFrame, keys: Sequence[str] = ("product_name",), gaps: str = "zero") -> DataFrame:
    """Gap-filled daily demand per key from the inventory rows."""
    daily = S.daily_product_quantity(inventory, keys)
    return S.dense_series(daily, keys, "restock_date", "quantity", gaps=gaps)


def _linear_forecast(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    slots = dense.sparkSession.sparkContext.defaultParallelism
    kept = M.spread(dense.filter(F.col("points") >= 2), slots * 64, list(keys))
    fit = kept.select(*keys, "last_date", M.holt_linear_least_squares_fold(F.col("y")).alias("fit"))
    return fit.select(
        *keys, next_month("last_date").alias("forecast_month"), F.col("fit.forecast").alias("forecast_inventory")
    )


def forecast_inventory(inventory: DataFrame, gaps: str = "zero") -> DemandForecast:
    """Next-day demand per product with Holt's linear trend (0.8, 0.2), least-squares start.

    Every day between a product's first and last date is a point (missing
    days 0); products with a single day are skipped and reported.  Labelled one
    month after the last date.
    """
    return forecast_inventory_from_daily(S.daily_product_quantity(inventory), gaps)


def forecast_inventory_from_daily(daily: DataFrame, gaps: str = "zero") -> DemandForecast:
    """The per-product demand forecast from daily totals (``product_name``, ``restock_date``, ``quantity``).

    The series (one row for each product) are frozen, so that the forecast and the
    report of skipped products read the history once.
    """
    series = freeze(S.dense_series(daily, ["product_name"], "restock_date", "quantity", gaps=gaps))
    skipped = series.filter("points < 2").select("product_name", "first_date")
    if count := skipped.count():
        logger.warning("%d products not forecast: they have a single day of demand", count)
    return DemandForecast(_linear_forecast(series, ["product_name"]), skipped)


def holt_linear_forecast(inventory: DataFrame) -> DataFrame:
    """One-step demand forecast per product started from its first two points, with SSE."""
    dense = demand_series(inventory).filter(F.col("points") >= 2)
    fit = dense.select("product_name", M.holt_linear_fold(F.col("y")).alias("fit"))
    return fit.select("product_name", F.col("fit.forecast").alias("forecast"), F.col("fit.sse").alias("sse"))


def invoice_branches(sales: DataFrame) -> DataFrame:
    """The branch of each invoice id: set only when all its sales rows carry one same non-null branch.

    A partial aggregate, so an id stored many times is combined before the
    shuffle.
    """
    per_id = sales.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("branch").alias("_nb"),
        F.min("branch").alias("_lo"),
        F.max("branch").alias("_hi"),
    )
    branch = F.when((F.col("_n") == F.col("_nb")) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
    return per_id.select("invoice_id", branch.alias("branch"))


def inventory_with_branch(inventory: DataFrame, sales: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Inventory quantities per (invoice, grain) with each invoice's branch attached.

    Inventory rows are first summed per invoice id and grain, so an id stored
    on many rows (such as ``Unknown``) reaches the join as a bounded number of
    rows; every inventory row is counted once whatever the sales matches.
    """
    pre = inventory.groupBy("invoice_id", *grain).agg(
        F.sum("stock_quantity").alias("stock_quantity"), F.count(F.lit(1)).alias("row_count")
    )
    return pre.join(invoice_branches(sales), "invoice_id", "left")


def branch_product_demand_forecast(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Next-day demand per branch and product with Holt's linear trend (0.8, 0.2)."""
    inv = inventory.filter(present(["product_name", "restock_date"]))
    joined = inventory_with_branch(inv, sales, ["product_name", "restock_date"]).filter(F.col("branch").isNotNull())
    dense = demand_series(joined, ["branch", "product_name"])
    return _linear_forecast(dense, ["branch", "product_name"]).select(
        "branch", "product_name", "forecast_month", "forecast_inventory"
    )


def _complete_month_bounds(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """First and last calendar month lying wholly within [first, last], as month starts."""
    start = first if first.day == 1 else (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    following = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    end_exclusive = following if (following - dt.timedelta(days=1)) == last else last.replace(day=1)
    end = (end_exclusive - dt.timedelta(days=1)).replace(day=1)
    return start, end


def complete_months(inventory: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last month (as month starts) that lie wholly within the dates of all demand rows, if there is one."""
    kept = inventory.filter(present(["product_name", "restock_date"]))
    first, last = kept.agg(F.min("restock_date"), F.max("restock_date")).first()
    if first is None:
        return None
    start, end = _complete_month_bounds(first, last)
    return (start, end) if start <= end else None


def monthly_revenue_series(sales: DataFrame) -> tuple[DataFrame, dt.date | None, dt.date | None]:
    """Revenue per complete month as one series (months without rows 0), with its month range."""
    kept = sales.filter(present(["sale_date", "total_sale"]))
    monthly = freeze(
        kept.groupBy(month_start("sale_date").alias("month")).agg(
            F.sum("total_sale").alias("total"), F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi")
        )
    )
    bounds = monthly.agg(F.min("_lo"), F.max("_hi")).first()
    if bounds[0] is None:
        return monthly.limit(0), None, None
    start, end = _complete_month_bounds(bounds[0], bounds[1])
    lo, hi = F.lit(start), F.lit(end)
    inside = monthly.filter((F.col("month") >= lo) & (F.col("month") <= hi))
    entries = F.map_from_entries(F.collect_list(F.struct("month", F.col("total").cast("double"))))
    months = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    series = inside.agg(entries.alias("_m")).select(
        F.lit(0).alias(ALL),
        F.transform(months, lambda d: F.coalesce(F.try_element_at("_m", d), F.lit(0.0))).alias("y"),
    )
    return series, start, end


def monthly_sales_forecast(sales: DataFrame, grid=None) -> DataFrame:
    """Forecast the next 12 calendar months of revenue from complete months."""
    series, start, end = monthly_revenue_series(sales)
    if start is None or start > end:
        return sales.sparkSession.createDataFrame([], "forecast_month date, forecast_sales double")
    series = series.filter(F.size("y") >= S.MIN_SEASONAL_POINTS)
    fitted = M.fit_holt_winters(series, [ALL], grid).withColumn("last_date", F.lit(end))
    rows = _forecast_rows(fitted, [ALL], label_offset=0)
    return rows.select("forecast_month", F.col("forecast").alias("forecast_sales"))


def monthly_demand_forecast(inventory: DataFrame) -> DataFrame:
    """Next month's demand per product from complete months, Holt's linear trend (0.8, 0.2)."""
    kept = inventory.filter(present(["product_name", "restock_date"]))
    monthly = freeze(
        kept.groupBy("product_name", month_start("restock_date").alias("month")).agg(
            F.coalesce(F.sum("stock_quantity"), F.lit(0)).alias("quantity"),
            F.min("restock_date").alias("_lo"),
            F.max("restock_date").alias("_hi"),
        )
    )
    bounds = monthly.agg(F.min("_lo"), F.max("_hi")).first()
    if bounds[0] is None:
        return inventory.sparkSession.createDataFrame([], "product_name string, forecast_month date, forecast_inventory double")
    start, end = _complete_month_bounds(bounds[0], bounds[1])
    inside = monthly.filter((F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end)))
    dense = S.dense_series(inside, ["product_name"], "month", "quantity", unit="month")
    fit = dense.filter(F.col("points") >= 2).select(
        "product_name", "last_date", M.holt_linear_least_squares_fold(F.col("y")).alias("fit")
    )
    return fit.select(
        "product_name",
        F.last_day(F.add_months("last_date", 1)).alias("forecast_month"),
        F.col("fit.forecast").alias("forecast_inventory"),
    )


def forecast_status(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Whether each series can be forecast: ``ok``, ``too_short`` or ``has_gaps``."""
    # A global aggregate has its one row even when no sales remain.
    observed = revenue_series(sales).agg(F.coalesce(F.max(F.size("y")), F.lit(0)).cast("bigint").alias("points"))
    chain = observed.select(
        F.lit("sales").alias("kind"),
        F.lit(None).cast("string").alias("product_name"),
        "points",
        F.when(F.col("points") < S.MIN_SEASONAL_POINTS, "too_short").otherwise("ok").alias("status"),
    )
    daily = S.daily_product_quantity(inventory)
    per_product = daily.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("_observed"),
        (F.datediff(F.max("restock_date"), F.min("restock_date")) + 1).alias("_dense"),
    )
    products = per_product.select(
        F.lit("product").alias("kind"),
        "product_name",
        F.col("_dense").cast("bigint").alias("points"),
        F.when(F.col("_dense") < 2, "too_short")
        .when(F.col("_observed") < F.col("_dense"), "has_gaps")
        .otherwise("ok")
        .alias("status"),
    )
    return chain.unionByName(products)


def zip_forecasts(sales_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """Pair the sales and product forecasts by position, padding the shorter side.

    Sales rows are ordered by month and product rows by name (UTF-8 byte
    order).  Both inputs are bounded (12 rows and one row per product line),
    so the global ordering windows are cheap.
    """
    s = sales_rows.select(
        F.row_number().over(Window.orderBy("forecast_month")).alias("row_no"),
        F.col("forecast_month").alias("sales_month"),
        "forecast_sales_next_month",
    )
    i = inventory_rows.select(
        F.row_number().over(Window.orderBy("product_name")).alias("row_no"),
        "product_name",
        F.col("forecast_month").alias("inventory_month"),
        "forecast_inventory",
    )
    return s.join(i, "row_no", "full").select(
        F.col("row_no").cast("int"),
        "sales_month",
        "forecast_sales_next_month",
        "product_name",
        "inventory_month",
        "forecast_inventory",
    )


def sales_trend(sales: DataFrame, grid=None) -> DataFrame:
    """Monthly revenue history followed by the 12 monthly forecasts."""
    kept = sales.filter(present(["sale_date", "total_sale"]))
    actual = kept.groupBy(F.last_day("sale_date").alias("month_end")).agg(
        F.sum("total_sale").cast("double").alias("total")
    ).select(F.lit("actual").alias("kind"), "month_end", "total")
    forecast = monthly_sales_forecast(sales, grid).select(
        F.lit("forecast").alias("kind"), F.col("forecast_month").alias("month_end"), F.col("forecast_sales").alias("total")
    )
    return actual.unionByName(forecast)


def format_forecast_month(rows: DataFrame) -> DataFrame:
    """The paired forecast rows with the sales month as ``yyyy-MM-dd`` text."""
    return rows.withColumn("sales_month", format_date("sales_month"))
