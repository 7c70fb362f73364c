"""Column names, types and shared constants of the invoice tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
# Sums of money keep four places and gain ten digits of head room.
MONEY_SUM = T.DecimalType(28, 4)

# Position of a raw line in the feed: landed file, line within it, landing time.
POSITION_COLUMNS = ("drop_id", "line_no", "arrived_at")
FEED_ORDER = ("arrived_at", "drop_id", "line_no")

# The 17 columns of a landed invoice file, header names in lower snake case.
FEED_COLUMNS = (
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5_percent",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
)

# Feed columns read as decimal money or quantities, and as doubles.
FEED_DECIMAL_COLUMNS = ("unit_price", "quantity", "tax_5_percent", "total", "cogs", "gross_income")
FEED_DOUBLE_COLUMNS = ("gross_margin_percentage", "rating")

# Text that counts as a missing value in a landed file (compared exactly, no trimming).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Feed column names that the stored tables call differently.
STORED_NAMES = {"tax_5_percent": "tax", "date": "sale_date"}

UNKNOWN_ID = "Unknown"

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", MONEY),
        T.StructField("tax", MONEY),
        T.StructField("total", MONEY),
        T.StructField("sale_date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("cogs", MONEY),
        T.StructField("gross_margin_percentage", T.DoubleType()),
        T.StructField("gross_income", MONEY),
        T.StructField("rating", T.DoubleType()),
    ]
)
PRODUCTS_COLUMNS = tuple(f.name for f in PRODUCTS_SCHEMA.fields)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("quantity_sold", MONEY),
        T.StructField("total_sale", MONEY),
        T.StructField("branch", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_type", T.StringType()),
    ]
)
SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("stock_quantity", MONEY),
        T.StructField("restock_date", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", MONEY),
    ]
)
INVENTORY_COLUMNS = tuple(f.name for f in INVENTORY_SCHEMA.fields)

FORECAST_SALES_SCHEMA = T.StructType(
    [
        T.StructField("forecast_month", T.DateType()),
        T.StructField("forecast_sales_next_month", T.DoubleType()),
    ]
)

FORECAST_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("forecast_month", T.DateType()),
        T.StructField("forecast_inventory", T.DoubleType()),
    ]
)

# Which base tables hold an invoice of a date.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("in_products", T.BooleanType()),
        T.StructField("in_sales", T.BooleanType()),
        T.StructField("in_inventory", T.BooleanType()),
    ]
)

FEED_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

# The base tables an ingest run writes, and the two forecast tables.
BASE_TABLES = ("products", "sales_history", "inventory")
TABLE_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "sales_history": SALES_SCHEMA,
    "inventory": INVENTORY_SCHEMA,
    "forecast_sales": FORECAST_SALES_SCHEMA,
    "forecast_inventory": FORECAST_INVENTORY_SCHEMA,
}
