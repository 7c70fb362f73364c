"""Stored tables brought into large files, and published as a star schema."""

import datetime as dt
from decimal import Decimal as D
from pyspark.sql import functions as F
from shelfcast.plans.compaction import compact_table, compact_tables, file_sizes
from shelfcast.plans.star import DIMENSIONS, FACT, member_sales, publish_star_schema, star_store
from shelfcast.schema import BASE_TABLES, INVENTORY_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from shelfcast.sources.store import TableStore

D1 = dt.date(2024, 3, 1)


def _counted(df):
    return sorted(map(repr, df.groupBy(*df.columns).count().collect()))


def _many_files(spark, root):
    """Made-up tables in 40 files each: a third of the rows on one day, repeated rows and nulls."""
    store = TableStore(spark, root)
    numbers = spark.range(12000).repartition(40)
    day = F.when(F.col("id") % 3 == 0, F.lit(D1)).otherwise(F.date_add(F.lit(D1), (F.col("id") % 90).cast("int")))
    values = {"invoice_id": F.sha2(F.floor(F.col("id") / 2).cast("string"), 256), "sale_date": day, "restock_date": day, "city": F.when(F.col("id") % 5 == 0, " Zürich ")}
    for name, schema in (("products", PRODUCTS_SCHEMA), ("sales_history", SALES_SCHEMA), ("inventory", INVENTORY_SCHEMA)):
        columns = (values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in schema.fields)
        store.seed(name, numbers.select(*columns))
    return store


def test_compaction_keeps_rows_and_brings_files_to_the_target(spark, scratch):
    store, target = _many_files(spark, scratch), 60_000
    old = {name: store.read(name) for name in BASE_TABLES}
    expected = {name: _counted(rows) for name, rows in old.items()}
    report = {row.table_name: row for row in compact_tables(store, target).collect()}
    for name in BASE_TABLES:
        sizes = file_sizes(store, name, target)
        assert sizes.small <= 1 and sizes.largest <= 2 * target and 1 < sizes.files < 40
        assert (report[name].row_count, report[name].files_before, report[name].files_after) == (12000, 40, sizes.files)
        assert store.read(name).schema == old[name].schema
        # Whoever reads the old files still can.
        assert _counted(store.read(name)) == expected[name] == _counted(old[name])
    paths = [store.path(name) for name in BASE_TABLES]
    assert not any(compact_table(store, name, target) for name in BASE_TABLES)
    assert [store.path(name) for name in BASE_TABLES] == paths


def test_empty_table_is_left_alone(spark, scratch):
    store = TableStore(spark, scratch)
    store.seed("products", spark.createDataFrame([], PRODUCTS_SCHEMA))
    assert not compact_table(store, "products")


def _sold(city, total, branch="S001"):
    return ("A", branch, city, "Member", "Male", "Toys", D(2), D(3), D(1), total, D1, "10:00", "Cash", D(6), 1.0, D(1), 5.0)


def test_star_schema_merges_spellings_and_links_every_row_once(spark, scratch):
    # Made-up spellings: the most frequent one names the member, ties go to the smallest.
    cities = ["Köln", "Köln", " KÖLN", "köln ", "bonn", "Bonn", None, "  ", "UNKNOWN", "unknown", "Ulm"]
    products = spark.createDataFrame([_sold(city, None if city == "Ulm" else D(index)) for index, city in enumerate(cities)], PRODUCTS_SCHEMA)
    store = star_store(spark, scratch)
    publish_star_schema(products, store)
    found = {row.member: (row.fact_rows, row.revenue) for row in member_sales(store).filter("dimension = 'city'").collect()}
    assert found == {"Köln": (4, D(6)), "Bonn": (2, D(9)), "Unknown": (4, D(30)), "Ulm": (1, D(0))}

    fact = store.read(FACT)
    assert fact.count() == len(cities)
    for name in DIMENSIONS:
        key = f"{name}_key"
        assert fact.join(store.read(f"dim_{name}"), key).count() == len(cities)
    # Members stay when their last row is gone, for readers of the old fact table.
    publish_star_schema(products.filter("city = 'Ulm'"), store)
    assert store.read("dim_city").count() == 4
    assert [row.member for row in member_sales(store).filter("dimension = 'city'").collect()] == ["Ulm"]


def test_star_schema_of_no_invoices_is_empty(spark, scratch):
    store = star_store(spark, scratch)
    publish_star_schema(spark.createDataFrame([], PRODUCTS_SCHEMA), store)
    assert member_sales(store).count() == 0
