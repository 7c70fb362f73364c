"""CSV exports and the JDBC round trip on small hand-made tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from shelfcast.schema import SALES_SCHEMA
from shelfcast.sources.store import TableStore

# Made-up sales rows with commas, quotes, line breaks and non-ASCII text.
ROWS = [
    ("IV00-1", dt.date(2024, 1, 5), Decimal("2.5000"), Decimal("10.1250"), "S001", 'Say "hi"', "Nørhaven, East", "Member"),
    ("IV00-2", None, Decimal("1.0000"), None, "S002", "line\nbreak", "São Arvel", ""),
    ("IV00-2", None, Decimal("1.0000"), None, "S002", "line\nbreak", "São Arvel", ""),
]


def test_forecast_columns(spark, scratch):
    from shelfcast.sources.store import forecast_columns

    store = TableStore(spark, f"{scratch}/store")
    store.seed("forecast_inventory", spark.createDataFrame([("Food", dt.date(2024, 2, 1), 3.5)], "product_name string, forecast_month date, forecast_inventory double"))
    assert forecast_columns(store, "forecast_inventory").columns == ["forecast_month", "predicted_inventory"]
    with pytest.raises(ValueError):
        forecast_columns(store, "forecast_sales")


def test_replace_drops_old_rows_and_columns(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.seed("forecast_inventory", spark.createDataFrame([("Old", dt.date(2020, 1, 1), 1.0, "x")], "product_name string, forecast_month date, forecast_inventory double, note string"))
    new = spark.createDataFrame([("Food", dt.date(2024, 2, 1), 3.5)], "product_name string, forecast_month date, forecast_inventory double")
    store.replace("forecast_inventory", new)
    back = store.read("forecast_inventory")
    assert back.columns == ["product_name", "forecast_month", "forecast_inventory"]
    assert [tuple(r) for r in back.collect()] == [("Food", dt.date(2024, 2, 1), 3.5)]


def test_append_matches_columns_by_name(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.seed("sales_history", spark.createDataFrame(ROWS[:1], SALES_SCHEMA))
    shuffled = spark.createDataFrame(ROWS[1:2], SALES_SCHEMA).select("city", "invoice_id", "sale_date", "quantity_sold", "total_sale", "branch", "payment_method", "customer_type")
    store.append("sales_history", shuffled)
    back = store.read("sales_history")
    assert back.columns == list(SALES_SCHEMA.fieldNames())
    assert sorted(r.city for r in back.collect()) == ["Nørhaven, East", "São Arvel"]
    store.append("inventory", spark.createDataFrame([("IV9", None, dt.date(2024, 1, 1), "Food", None)], "invoice_id string, stock_quantity decimal(18,4), restock_date date, product_name string, quantity decimal(18,4)"))
    assert store.read("inventory").count() == 1


def test_an_unreadable_table_is_not_an_absent_one(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read_or_empty("inventory").count() == 0
    os.makedirs(f"{scratch}/inventory.parquet")
    with pytest.raises(Exception):
        store.read_or_empty("inventory").count()
