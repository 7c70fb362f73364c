"""Changes to stored rows: atomic replace, corrected invoices and repair, also after a stop at any write."""

import datetime as dt
from decimal import Decimal as D

import pytest

from feeds import feed_frame
from shelfcast.plans.changes import apply_corrections, repair_base_tables
from shelfcast.schema import BASE_TABLES, INVENTORY_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from shelfcast.sources.store import TableStore

T0 = dt.datetime(2024, 3, 10, 6, 0, 0)
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _sale(invoice, day, quantity, total, city="North"):
    return (invoice, day, D(quantity), total if total is None else D(total), "S001", "Cash", city, "Member")


def _line(invoice, day, quantity, total, price="10"):
    return [invoice, "S009", "Elsewhere", "Normal", "Male", "Toys", price, quantity, "1", total, day, "10:00", "Ewallet", "1", "1", "1", "1"]


def test_a_stopped_replace_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.seed("sales_history", spark.createDataFrame([_sale("A", D1, 1, 1)], SALES_SCHEMA))
    old = store.read("sales_history")
    # What a stop during a replace leaves: files of the new version without the marker.
    half = spark.createDataFrame([_sale("HALF", D1, 1, 1)], SALES_SCHEMA).write
    half.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/sales_history.versions/1")
    assert [r.invoice_id for r in store.read("sales_history").collect()] == ["A"]
    # A table may be replaced from itself, and a reader of the old one is not disturbed.
    store.replace("sales_history", old.unionByName(old))
    assert store.read("sales_history").count() == 2 and old.count() == 1
    store.append("sales_history", old)
    assert store.read("sales_history").count() == 3


def test_corrections_change_only_the_rows_they_concern(spark, scratch):
    store = TableStore(spark, scratch)
    sales = [_sale("A", D1, 1, 10), _sale("A", D2, 2, 20, "South"), _sale("B", D1, 1, None), _sale("C", D1, 1, 10), _sale("Unknown", D1, 1, 10), _sale("D", D1, 1, 10)]
    store.seed("sales_history", spark.createDataFrame(sales, SALES_SCHEMA))
    # Made-up re-sent lines: later files hold later versions; broken ones don't count.
    feed = feed_frame(spark, [
        (2, T0 + dt.timedelta(hours=1), [_line("A", "3/2/2024", "2", "20"), _line("B", "3/1/2024", "1", "7.5"), _line("NEW", "3/1/2024", "1", "1")]),
        (1, T0, [_line("A", "3/9/2024", "9", "90"), _line("C", "3/1/2024", "1.0", "10.00"), _line("Unknown", "3/9/2024", "9", "9"), _line("NA", "3/9/2024", "9", "9")]),
        (3, T0 + dt.timedelta(hours=2), [_line("D", "2/30/2024", "5", "50"), _line("D", "3/1/2024", "5", "$50"), _line("D", "3/1/2024", "5", "50", "-1")]),
    ])
    changed = _rows(apply_corrections(feed, store))
    assert changed == [("A", D2, D(2), D(20), 1, D(10)), ("B", D1, D(1), D("7.5"), 1, D("7.5"))]
    expected = [_sale("A", D2, 2, 20), _sale("A", D2, 2, 20, "South"), _sale("B", D1, 1, "7.5"), *sales[3:]]
    assert _rows(store.read("sales_history")) == _rows(spark.createDataFrame(expected, SALES_SCHEMA))
    path = store.path("sales_history")
    assert apply_corrections(feed, store).count() == 0 and store.path("sales_history") == path


def _broken_tables(spark, root):
    """Made-up tables as loads leave them that stopped between writes or ran twice."""
    def product(invoice, day, line="Toys"):
        return (invoice, "S001", "North", "Member", "Male", line, D(2), D(3), D(1), D(7), day, "10:00", "Cash", D(6), 1.0, D(1), 5.0)

    def stock(invoice, day, name="Toys"):
        return (invoice, D(3), day, name, D(3))

    store = TableStore(spark, root)
    products = [product("A", D1), product("A", D1), product("A", D2), product("B", D2, "Late"), product("B", D1, "Early"), product("B", D1, "Earlier"), product("C", D1), *[product("Unknown", D1)] * 3]
    store.seed("products", spark.createDataFrame(products, PRODUCTS_SCHEMA))
    store.seed("sales_history", spark.createDataFrame([_sale("A", D2, 3, 7), _sale("A", D1, 3, 7), _sale("Unknown", D1, 3, 7), _sale("Unknown", D1, 3, 7), _sale("ONLY", D1, 3, 7)], SALES_SCHEMA))
    store.seed("inventory", spark.createDataFrame([stock("A", D1), stock("C", D1), stock("C", D1)], INVENTORY_SCHEMA))
    return store


def _tables(store):
    return {name: _rows(store.read(name)) for name in BASE_TABLES}


def test_repair_leaves_one_row_each_and_adds_missing_ones(spark, scratch):
    store = _broken_tables(spark, scratch)
    changes = _rows(repair_base_tables(store))
    assert changes == [
        ("inventory", "B", 0, 1), ("inventory", "C", 1, 0), ("products", "A", 1, 0), ("products", "B", 1, 0),
        ("sales_history", "A", 1, 0), ("sales_history", "B", 0, 1), ("sales_history", "C", 0, 1),
    ]
    tables = _tables(store)
    assert [(r[0], r[1]) for r in tables["sales_history"]] == [("A", D1), ("B", D1), ("C", D1), ("ONLY", D1), ("Unknown", D1), ("Unknown", D1)]
    assert sorted((r[0], r[2]) for r in tables["inventory"]) == [("A", D1), ("B", D1), ("C", D1)]
    assert sorted((r[0], r[10]) for r in tables["products"]) == [("A", D1), ("A", D2), ("B", D1), ("B", D2), ("C", D1), *[("Unknown", D1)] * 3]
    assert repair_base_tables(store).count() == 0 and _tables(store) == tables


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_repair_completes_after_a_stop_at_any_write(spark, scratch, stop):
    whole = _broken_tables(spark, f"{scratch}/whole")
    repair_base_tables(whole)
    store = _broken_tables(spark, f"{scratch}/stopped")
    replace, writes = store.replace, []

    def stop_at(name, rows):
        writes.append(name)
        if len(writes) == stop:
            raise RuntimeError("stopped at a write")
        replace(name, rows)

    store.replace = stop_at
    with pytest.raises(RuntimeError):
        repair_base_tables(store)
    store.replace = replace
    repair_base_tables(store)
    assert _tables(store) == _tables(whole)
