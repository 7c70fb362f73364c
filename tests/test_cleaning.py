"""Cleaning rules on a hand-made dirty feed."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeds import DIRTY_LINES, HEADER, feed_frame, write_csv_file
from shelfcast.operators import cleaning as C
from shelfcast.operators.series import daily_sales
from shelfcast.plans.clean import clean_sales
from shelfcast.plans.ingest import sales_projection
from shelfcast.sources.feed import read_feed_csv, snake_header, type_feed

T0 = dt.datetime(2019, 1, 10, 8, 0, 0)


def test_snake_header():
    assert snake_header("Invoice ID") == "invoice_id"
    assert snake_header("Tax 5%") == "tax_5_percent"
    assert snake_header("gross margin percentage") == "gross_margin_percentage"


def test_clean_csv_file(spark, scratch):
    path = write_csv_file(scratch, DIRTY_LINES)
    result = clean_sales(read_feed_csv(spark, path))
    rows = {(r.invoice_id, r.sale_date) for r in result.rows.collect()}
    assert rows == {
        ("A-1", dt.date(2019, 1, 5)),
        ("Unknown", dt.date(2019, 1, 6)),
        ("A-5", dt.date(2019, 1, 7)),
        ("A-6", dt.date(2019, 1, 8)),
        ("A-9", dt.date(2019, 1, 5)),
    }
    invalid = {r.invoice_id for r in result.invalid_dates.collect()}
    assert invalid == {"A-2", "A-7"}
    daily = {r.sale_date: r.total_sales for r in daily_sales(sales_projection(result.rows)).collect()}
    assert daily == {dt.date(2019, 1, 5): Decimal("31.5000"), dt.date(2019, 1, 6): Decimal("21.0000"), dt.date(2019, 1, 7): Decimal("0.0000")}


def test_feed_positions_follow_file_order(spark, scratch):
    path = write_csv_file(scratch, DIRTY_LINES)
    feed = read_feed_csv(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in feed] == list(range(1, len(DIRTY_LINES) + 1))
    assert feed[1].quantity == "3"


def test_header_only_file_raises(spark, scratch):
    path = write_csv_file(scratch, [], name="empty.csv")
    with pytest.raises(ValueError):
        clean_sales(read_feed_csv(spark, path))


def test_missing_date_column_raises(spark, scratch):
    header = HEADER.replace(",Date,", ",Day,")
    path = write_csv_file(scratch, DIRTY_LINES[:2], name="nodate.csv", header=header)
    with pytest.raises(ValueError, match="date"):
        clean_sales(read_feed_csv(spark, path))


def test_all_rows_rejected_raises(spark):
    feed = feed_frame(spark, [(1, T0, [DIRTY_LINES[2], DIRTY_LINES[6]])])
    with pytest.raises(ValueError):
        clean_sales(feed)


def test_quarantine_and_audit_add_up(spark):
    # The same file landed twice: every line of the second copy is a duplicate,
    # and one line is stored twice identically.
    lines = DIRTY_LINES + [DIRTY_LINES[0]]
    feed = feed_frame(spark, [(1, T0, lines), (2, T0 + dt.timedelta(hours=1), lines)])
    feed = feed.unionByName(feed.filter((F.col("drop_id") == 1) & (F.col("line_no") == 9)))
    typed = type_feed(feed)
    kept = clean_sales(feed).rows.count()
    quarantined = C.quarantine_rejected_rows(typed).collect()
    assert kept + len(quarantined) == feed.count()
    audit = C.clean_audit_counts(typed, C.keep_first(typed)).first()
    assert audit.lines == audit.duplicates + audit.invalid_dates + audit.bad_unit_price + audit.bad_quantity + audit.kept
    assert audit.kept == kept
    reasons = {}
    for r in quarantined:
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons["invalid_date"] == audit.invalid_dates == 2
    assert reasons["duplicate"] == audit.duplicates


def test_missing_tokens_and_numbers(spark):
    line = "NA,A,North,Normal,Male,Sports,$12.50,12,50,N/A,1/7/2019,7.05 pm,Ewallet,20,nan,1, 6"
    typed = type_feed(feed_frame(spark, [(1, T0, [line])])).first()
    assert typed.invoice_id is None
    assert typed.unit_price is None
    assert typed.quantity == Decimal("12.0000")
    assert typed.total is None
    assert typed.gross_margin_percentage is None
    assert typed.rating is None
    assert typed.time == "7.05 pm"



def test_dirty_feed_through_the_series(spark):
    from shelfcast.operators import series as SR
    from shelfcast.plans import forecast as FC
    from shelfcast.plans.ingest import inventory_projection

    rows = clean_sales(feed_frame(spark, [(1, T0, DIRTY_LINES)])).rows
    inventory = inventory_projection(rows)
    daily = SR.daily_product_quantity(inventory)
    food = sorted((r.demand_date, r.quantity) for r in SR.densify_daily(daily).filter("product_name = 'Food'").collect())
    assert [q for _, q in food] == [Decimal("3.0000"), None, None, Decimal("4.0000")]
    skipped = {r.product_name: r.dense_days for r in SR.min_length_series(daily).filter("NOT kept").collect()}
    assert skipped == {"Home": 1, "Sports": 1}
    forecast = FC.forecast_sales(sales_projection(rows))
    assert forecast.status == "too_short" and forecast.points == 3 and forecast.rows.count() == 0


def test_holt_winters_needs_two_seasons(spark):
    from shelfcast.plans import forecast as FC
    from shelfcast.schema import SALES_SCHEMA

    start = dt.date(2024, 1, 1)
    rows = [(f"IV{i}", start + dt.timedelta(days=i), None, Decimal(100 + i), None, None, None, None) for i in range(23)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    assert FC.holt_winters_forecast(sales).count() == 0
    assert FC.holt_winters_fit(sales).count() == 0
    more = spark.createDataFrame(rows + [("IV23", start + dt.timedelta(days=23), None, Decimal(123), None, None, None, None)], SALES_SCHEMA)
    assert FC.holt_winters_forecast(more).count() == 12


def test_files_are_bound_by_their_own_headers(spark, scratch):
    # Made-up invoices in two files whose columns stand in different order.
    for name, order in (("a.csv", ["Invoice ID", "Branch", "Tax 5%", "Rating"]), ("b.csv", ["Rating", "Tax 5%", "Invoice ID", "Branch"])):
        row = {"Invoice ID": f"IV-{name}", "Branch": "S, 1", "Tax 5%": "1.5", "Rating": "8"}
        with open(f"{scratch}/{name}", "w") as file:
            file.write(",".join(order) + "\n" + ",".join(f'"{row[title]}"' for title in order) + "\n")
    rows = read_feed_csv(spark, scratch).select("invoice_id", "branch", "tax_5_percent", "rating", "line_no").collect()
    assert sorted(map(tuple, rows)) == [("IV-a.csv", "S, 1", "1.5", "8", 1), ("IV-b.csv", "S, 1", "1.5", "8", 1)]


def test_header_with_too_many_columns_raises(spark, scratch):
    titles = [f"extra {i}" for i in range(64)] + ["Invoice ID"]
    with open(f"{scratch}/wide.csv", "w") as out:
        out.write(",".join(titles) + "\n" + ",".join("x" * 65) + "\n")
    with pytest.raises(Exception, match="more than 64 columns"):
        read_feed_csv(spark, scratch).select("invoice_id").collect()
