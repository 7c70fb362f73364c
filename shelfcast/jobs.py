"""One function per job, each reading a folder of stored tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``invoice_drops``, ``products``, ``sales_history`` and ``inventory`` as
Parquet, and returns the job's result as a DataFrame.  Jobs that write
tables or files take their output locations as further arguments and live
in :mod:`shelfcast.plans` and :mod:`shelfcast.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions import dates as D
from shelfcast.functions.numbers import null_if_missing
from shelfcast.operators import cleaning as C
from shelfcast.operators import reports as R
from shelfcast.operators import series as S
from shelfcast.plans import forecast as FC
from shelfcast.plans import ingest as I
from shelfcast.plans import star
from shelfcast.plans import stock as K
from shelfcast.plans.clean import clean_sales as _clean
from shelfcast.schema import FEED_COLUMNS, POSITION_COLUMNS
from shelfcast.session import scratch_path
from shelfcast.sources.feed import type_feed
from shelfcast.sources.store import TableStore, current_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, tables_dir, name))


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice lines as sent: position columns and 17 text fields."""
    return _table(spark, tables_dir, "invoice_drops")


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice lines with missing tokens nulled and numbers typed."""
    return type_feed(raw_feed(spark, tables_dir))


def _sales(spark, d):
    return _table(spark, d, "sales_history")


def _inventory(spark, d):
    return _table(spark, d, "inventory")


def _products(spark, d):
    return _table(spark, d, "products")


# Feed reading and cleaning --------------------------------------------------


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line, fields bound by name and typed, with its source position."""
    return typed_feed(spark, tables_dir).select(*POSITION_COLUMNS, *FEED_COLUMNS)


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with feed column names renamed to stored names; values unchanged."""
    return C.standardize_columns(raw_feed(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed unchanged, after checking that it has a date column."""
    return C.require_columns(raw_feed(spark, tables_dir), ["date"])


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of every invoice id in feed order; missing ids are one group."""
    return C.keep_first(typed_feed(spark, tables_dir)).select("invoice_id", "drop_id", "line_no")


def invalid_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated lines whose date is missing or not a valid M/d/yyyy date."""
    return C.invalid_date_rows(C.keep_first(typed_feed(spark, tables_dir)))


def fill_missing_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with a missing invoice id given the id Unknown."""
    return C.fill_missing_id(typed_feed(spark, tables_dir)).select("drop_id", "line_no", "invoice_id")


def non_negative_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose unit price and quantity are numbers of at least zero."""
    return C.non_negative_filter(typed_feed(spark, tables_dir)).select(
        "drop_id", "line_no", "invoice_id", "unit_price", "quantity"
    )


def parse_us_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's raw date text and its parsed M/d/yyyy date (null when invalid)."""
    raw = raw_feed(spark, tables_dir)
    return raw.select("drop_id", "line_no", F.col("date").alias("date_text"), D.parse_us_date("date").alias("sale_date"))


def date_validity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a valid and with an invalid date; the job fails when none is valid."""
    feed = typed_feed(spark, tables_dir)
    counts = feed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(D.is_valid_us_date("date")).alias("valid_dates"))
    return counts.select(
        F.col("lines").cast("bigint"),
        F.when(F.col("valid_dates") == 0, F.raise_error(F.lit("no line has a valid sale date")))
        .otherwise(F.col("valid_dates"))
        .cast("bigint")
        .alias("valid_dates"),
        (F.col("lines") - F.col("valid_dates")).cast("bigint").alias("invalid_dates"),
    )


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned invoice rows of the whole feed."""
    return _clean(raw_feed(spark, tables_dir)).rows


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five cleaned rows in feed order, numbered."""
    rows = _clean(raw_feed(spark, tables_dir), keep_position=True).rows
    first = rows.orderBy("arrived_at", "drop_id", "line_no").limit(5)
    return first.select(
        F.row_number().over(Window.orderBy("arrived_at", "drop_id", "line_no")).cast("int").alias("row_no"),
        "invoice_id",
        "sale_date",
    )


def clean_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in, duplicates, rejections by rule and kept rows, which add up."""
    feed = typed_feed(spark, tables_dir)
    return C.clean_audit_counts(feed, C.keep_first(feed))


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with the first rule it failed."""
    return C.quarantine_rejected_rows(typed_feed(spark, tables_dir))


def duplicate_invoice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids sent on more than one line, with their number of versions."""
    # Versions are compared as text, so 10 and 10.0 are two of them.
    feed = raw_feed(spark, tables_dir).withColumns({name: null_if_missing(name) for name in FEED_COLUMNS})
    return C.duplicate_invoice_report(feed, FEED_COLUMNS)


def iso_temporals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's landing time as ISO 8601 text."""
    return D.iso_temporals(raw_feed(spark, tables_dir).select("drop_id", "line_no", "arrived_at"))


# Stored tables ---------------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str, name: str = "products") -> DataFrame:
    """Every row of one stored table, the name checked against the stored tables."""
    return TableStore(spark, tables_dir).read(name)


def projected_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the ingest keys of the stored sales table."""
    return TableStore(spark, tables_dir).read("sales_history").select("invoice_id", "sale_date")


def require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table unchanged, after checking that it has rows."""
    return C.require_rows(_sales(spark, tables_dir), "sales table")


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows that have both a sale date and a total."""
    return C.drop_missing(_sales(spark, tables_dir), ["sale_date", "total_sale"])


def sales_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored invoice rows shaped as sales rows."""
    return I.sales_projection(_products(spark, tables_dir))


def inventory_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored invoice rows shaped as inventory (demand) rows."""
    return I.inventory_projection(_products(spark, tables_dir))


def new_rows_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed rows whose (invoice_id, sale_date) pair is not in the sales table."""
    return I.new_rows_anti_join(_clean(raw_feed(spark, tables_dir)).rows, _sales(spark, tables_dir))


def coerce_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sale dates converted to dates, non-dates null."""
    return _sales(spark, tables_dir).select("invoice_id", D.coerce_date("sale_date").alias("sale_date"))


def strict_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored restock dates as dates; the job fails on any value that is not a date."""
    return _inventory(spark, tables_dir).select("invoice_id", D.strict_date("restock_date", "restock_date").alias("restock_date"))


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sale date with its yyyy-MM-dd text."""
    dates = _sales(spark, tables_dir).select("sale_date").filter(F.col("sale_date").isNotNull()).distinct()
    return dates.select("sale_date", D.format_date("sale_date").alias("sale_date_text"))


def month_end_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 month-end labels of the sales forecast, from the last sale's month."""
    last = _sales(spark, tables_dir).agg(F.max("sale_date").alias("last"))
    steps = last.filter(F.col("last").isNotNull()).select("last", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("step"))
    return steps.select(F.col("step").cast("int"), D.month_end_after("last", F.col("step") - 1).alias("forecast_month"))


# Series ----------------------------------------------------------------------


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per observed sale date."""
    return S.daily_sales(_sales(spark, tables_dir))


def daily_sales_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and row count per branch and sale date."""
    return S.daily_sales_by_branch(_sales(spark, tables_dir))


def daily_product_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per product line and date."""
    return S.daily_product_quantity(_inventory(spark, tables_dir))


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product lines that have demand rows."""
    return S.distinct_products(_inventory(spark, tables_dir))


def last_observed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest demand date per product line."""
    return S.last_observed_date(_inventory(spark, tables_dir))


def next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's last demand date and the same day a month later (clamped)."""
    last = S.last_observed_date(_inventory(spark, tables_dir))
    return last.select("product_name", "last_date", D.next_month("last_date").alias("next_month"))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's daily demand as one date-ordered list of points."""
    return S.ordered_series(S.daily_product_quantity(_inventory(spark, tables_dir)))


def densify_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's daily demand on every day from its first to last date."""
    return S.densify_daily(S.daily_product_quantity(_inventory(spark, tables_dir)))


def min_length_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product series are long enough to forecast."""
    return S.min_length_series(S.daily_product_quantity(_inventory(spark, tables_dir)))


# Forecasts -------------------------------------------------------------------


def forecast_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12 Holt-Winters forecasts of daily chain revenue."""
    return FC.forecast_sales(_sales(spark, tables_dir)).rows


def forecast_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-step demand forecast per product line; a warning tells how many have too few days."""
    return FC.forecast_inventory(_inventory(spark, tables_dir)).rows


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the sales forecast on the last 12 observed days."""
    return FC.forecast_backtest(_sales(spark, tables_dir))


def holt_winters_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters forecasts of daily revenue at weights 0.5, 0.1, 0.2."""
    return FC.holt_winters_forecast(_sales(spark, tables_dir))


def holt_winters_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best grid weights for daily revenue."""
    return FC.holt_winters_fit(_sales(spark, tables_dir))


def holt_winters_tuned_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously tuned Holt-Winters weights and their 12 forecasts."""
    return FC.holt_winters_tuned_fit(_sales(spark, tables_dir))


def holt_linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step demand forecasts started from the first two points, with SSE."""
    return FC.holt_linear_forecast(_inventory(spark, tables_dir))


def forecast_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each series can be forecast."""
    return FC.forecast_status(_sales(spark, tables_dir), _inventory(spark, tables_dir))


def zip_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales and product forecasts side by side by position."""
    sales = FC.forecast_sales(_sales(spark, tables_dir)).rows
    return FC.zip_forecasts(sales, FC.forecast_inventory(_inventory(spark, tables_dir)).rows)


def monthly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12 monthly revenue forecasts from complete months."""
    return FC.monthly_sales_forecast(_sales(spark, tables_dir))


def monthly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's demand per product line from complete months."""
    return FC.monthly_demand_forecast(_inventory(spark, tables_dir))


def branch_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12 daily revenue forecasts per branch."""
    return FC.branch_sales_forecast(_sales(spark, tables_dir))


def branch_product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-step demand forecast per branch and product line."""
    return FC.branch_product_demand_forecast(_inventory(spark, tables_dir), _sales(spark, tables_dir))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue history with the 12 monthly forecasts."""
    return FC.sales_trend(_sales(spark, tables_dir))


# Reports ---------------------------------------------------------------------


def stack_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the three base tables aligned by column name."""
    return R.stack_tables(_products(spark, tables_dir), _sales(spark, tables_dir), _inventory(spark, tables_dir))


def sales_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and invoices for every grouping of city, branch, product line and month."""
    return R.sales_drilldown(_products(spark, tables_dir))


def product_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, gross income, rating and invoices per product line."""
    return R.product_insights(_products(spark, tables_dir))


def stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity moved per branch, product line and month."""
    return R.stock_levels(_inventory(spark, tables_dir), _sales(spark, tables_dir))


def approx_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct invoices per branch and month."""
    return R.approx_invoice_counts(_products(spark, tables_dir))


def branch_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment method in the revenue of every branch and month."""
    return R.branch_payment_mix(_sales(spark, tables_dir))


def base_table_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids missing from some of the base tables."""
    return R.base_table_consistency(_products(spark, tables_dir), _sales(spark, tables_dir), _inventory(spark, tables_dir))


def restock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch and product pairs whose stock runs low."""
    return K.restock_alerts(_table(spark, tables_dir, "stock_counts"), _inventory(spark, tables_dir), _sales(spark, tables_dir))


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's order and surplus of every branch and product."""
    return K.replenishment_plan(_table(spark, tables_dir, "stock_counts"), _inventory(spark, tables_dir), _sales(spark, tables_dir))


def stock_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's transfers between branches, and what is left to buy."""
    return K.stock_transfer_plan(replenishment_plan(spark, tables_dir))


def stock_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stock of every branch and product moved by month."""
    return K.stock_movement(_table(spark, tables_dir, "stock_counts"), _inventory(spark, tables_dir), _sales(spark, tables_dir))


def branch_sales_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a branch's revenue departs sharply from its forecast model."""
    return FC.branch_sales_alerts(_sales(spark, tables_dir))


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue of every member of a star schema published from the stored invoices."""
    store = star.star_store(spark, scratch_path(spark, "star"))
    star.publish_star_schema(_products(spark, tables_dir), store)
    return star.member_sales(store)
