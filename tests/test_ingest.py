"""Incremental load: two keys, reruns and restarts, and the per-file plan."""

import datetime as dt

import pytest

from feeds import DIRTY_LINES, feed_frame
from shelfcast.plans import ingest as I
from shelfcast.plans.clean import clean_sales
from shelfcast.schema import INVENTORY_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from shelfcast.sources.store import TableStore

T0 = dt.datetime(2019, 1, 10, 8, 0, 0)


def _seeded_store(spark, root):
    store = TableStore(spark, root)
    d1, d0 = dt.date(2019, 1, 5), dt.date(2018, 12, 31)
    products = [("A-1", "A", "North", "Member", "Female", "Food", None, None, None, None, d1, None, None, None, None, None, None),
                ("A-5", "B", "South", "Member", "Male", "Home", None, None, None, None, d0, None, None, None, None, None, None)]
    store.seed("products", spark.createDataFrame(products, PRODUCTS_SCHEMA))
    store.seed("sales_history", spark.createDataFrame([("A-1", d1, None, None, "A", "Cash", "North", "Member"), ("A-5", d0, None, None, "B", "Cash", "South", "Member")], SALES_SCHEMA))
    store.seed("inventory", spark.createDataFrame([("A-1", None, d1, "Food", None), ("A-5", None, d0, "Home", None)], INVENTORY_SCHEMA))
    return store


def _ids(df, flag=None):
    rows = df.collect()
    return sorted(r.invoice_id for r in rows if flag is None or r[flag])


def test_two_runs(spark, scratch):
    store = _seeded_store(spark, scratch)
    feed = feed_frame(spark, [(1, T0, DIRTY_LINES)])
    first = I.ingest_sales(feed, store).delta()
    assert _ids(first) == ["A-5", "A-6", "A-9", "Unknown"]
    assert _ids(first, "to_products") == ["A-5", "A-6", "A-9", "Unknown"]
    assert _ids(first, "to_sales") == ["A-6", "A-9", "Unknown"]
    assert _ids(first, "to_inventory") == ["A-6", "A-9", "Unknown"]
    second = I.ingest_sales(feed, store).delta()
    assert _ids(second) == ["A-5"]
    assert _ids(second, "to_products") == []
    assert store.read("products").count() == 6
    assert store.read("sales_history").count() == 5
    assert store.read("inventory").count() == 5


def _sequential(spark, root, files):
    """Load files one after another, each as its own ingest run."""
    store = _seeded_store(spark, root)
    appended = []
    for drop_id, arrived, lines in files:
        feed = feed_frame(spark, [(drop_id, arrived, lines)])
        try:
            delta = I.ingest_sales(feed, store).delta().collect()
        except ValueError:
            continue
        for r in delta:
            for flag in ("to_products", "to_inventory", "to_sales"):
                if r[flag]:
                    appended.append((flag, drop_id, r.invoice_id, r.sale_date))
    return store, sorted(appended)


def test_new_rows_anti_join_matches_null_keys(spark):
    rows = spark.createDataFrame([(None, dt.date(2019, 1, 1)), ("A", None), ("B", dt.date(2019, 1, 2))], "invoice_id string, sale_date date")
    sales = spark.createDataFrame([(None, dt.date(2019, 1, 1)), ("A", None)], "invoice_id string, sale_date date")
    assert [r.invoice_id for r in I.new_rows_anti_join(rows, sales).collect()] == ["B"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)
