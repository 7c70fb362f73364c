"""Continuous ingest: per-file loads, restart after a failure, no duplicates."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feeds import DIRTY_LINES, feed_frame
from shelfcast.operators.series import daily_sales
from shelfcast.schema import INVENTORY_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from shelfcast.sources.feed import json_lines, json_rows
from shelfcast.sources.store import TableStore

T0 = dt.datetime(2019, 1, 10, 8, 0, 0)


def _files():
    # Made-up landed files: re-sent invoices with moved dates and a file
    # whose lines are all rejected.
    l = DIRTY_LINES
    moved = [x.replace("1/5/2019", "1/15/2019") for x in l]
    return [
        (1, T0, l[:5]),
        (2, T0 + dt.timedelta(hours=1), moved[:4] + l[8:]),
        (3, T0 + dt.timedelta(hours=2), [l[2], l[6]]),
        (4, T0 + dt.timedelta(hours=3), l),
        (5, T0 + dt.timedelta(hours=4), moved),
    ]


def _land(spark, folder):
    for rank, (drop_id, arrived, lines) in enumerate(_files()):
        path = f"{folder}/drop-{drop_id}"
        feed_frame(spark, [(drop_id, arrived, lines)]).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.utime(os.path.join(path, name), (1_600_000_000 + rank, 1_600_000_000 + rank))
                os.replace(os.path.join(path, name), os.path.join(folder, f"drop-{drop_id}.parquet"))
    return folder


def _empty_store(spark, root):
    store = TableStore(spark, root)
    store.seed("products", spark.createDataFrame([], PRODUCTS_SCHEMA))
    store.seed("sales_history", spark.createDataFrame([], SALES_SCHEMA))
    store.seed("inventory", spark.createDataFrame([], INVENTORY_SCHEMA))
    return store


def _tables(store):
    return {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in ("products", "sales_history", "inventory")}


class Crash(Exception):
    pass


def _land_csv(folder):
    import csv

    from shelfcast.schema import FEED_COLUMNS

    for rank, (drop_id, arrived, lines) in enumerate(_files()):
        path = os.path.join(folder, f"drop-{drop_id}.csv")
        with open(path, "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh)
            writer.writerow(["drop_id", "line_no", "arrived_at", *FEED_COLUMNS])
            for i, line in enumerate(lines, start=1):
                writer.writerow([drop_id, i, arrived.strftime("%Y-%m-%dT%H:%M:%S"), *line.split(",")])
        os.utime(path, (1_600_000_000 + rank, 1_600_000_000 + rank))
    return folder


def _plain_levels(counts, store):
    """Stock levels by walking through the stored tables row by row."""
    branches = defaultdict(set)
    for row in store.read("sales_history").collect():
        branches[row.invoice_id].add(row.branch)
    sold = defaultdict(lambda: defaultdict(D))
    for row in store.read("inventory").collect():
        own = branches[row.invoice_id]
        if len(own) == 1 and None not in own:
            sold[min(own), row.product_name][row.restock_date] += row.stock_quantity or 0
    bays = defaultdict(dict)
    for count_id, branch, bay, product, day, quantity in sorted(counts, key=lambda count: (count[4], count[0])):
        if None not in (branch, product, quantity):
            bays[branch, product][bay] = (day, quantity)
    levels = set()
    for pair, own in bays.items():
        counted_on, counted = max(day for day, _ in own.values()), sum(quantity for _, quantity in own.values())
        so_far, ran_out = D(0), counted_on if counted <= 0 else None
        for day in sorted(day for day in sold[pair] if day > counted_on):
            so_far += sold[pair][day]
            ran_out = ran_out or (day if so_far >= counted else None)
        levels.add((*pair, counted_on, counted, so_far, counted - so_far, ran_out))
    return levels


def test_json_lines_keep_every_value(spark):
    # Made-up lines with missing and empty fields, line breaks, quotes and microseconds.
    odd = [None, "", "a\nb", '"\\', "São", "\r\t", " x "]
    lines = [[odd[(i + k) % len(odd)] for k in range(17)] for i in range(len(odd))]
    feed = feed_frame(spark, [(1, dt.datetime(2019, 1, 10, 8, 0, 0, 123456), lines)])
    files = json_lines(feed).agg(F.array_join(F.collect_list(F.col("line").cast("string")), "\n").cast("binary").alias("content"))
    assert sorted(map(tuple, json_rows(files).collect()), key=repr) == sorted(map(tuple, feed.collect()), key=repr)
    # A deliberately broken line.
    with pytest.raises(Exception, match="(?i)malformed"):
        json_rows(spark.createDataFrame([(b'{"drop_id": 1',)], "content binary")).collect()
