"""Changes to rows that are stored already: corrected invoices, and repair after broken loads.

Each table is rewritten as a whole new version and takes effect in one step
(see :mod:`shelfcast.sources.store`), and only if something in it changes.  What
to change follows from the tables alone, so a run after a stop does what is left
and ends in the same tables, and a further run changes nothing.  The next load
notices the new version and brings the invoice register up to date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_us_date
from shelfcast.operators.cleaning import non_negative_filter, present
from shelfcast.plans.ingest import inventory_projection, sales_projection
from shelfcast.schema import FEED_ORDER, MONEY_SUM, UNKNOWN_ID
from shelfcast.session import freeze
from shelfcast.sources.feed import type_feed
from shelfcast.sources.store import TableStore

ID = "invoice_id"


def last_versions(lines: DataFrame) -> DataFrame:
    """The newest usable line of every invoice id: its date, quantity and total.

    A line is usable if cleaning would accept its date, price and quantity, its
    total is a number, and it has an id of its own.
    """
    typed = type_feed(lines.select(*FEED_ORDER, ID, "date", "unit_price", "quantity", "total"))
    dated = typed.withColumn("sale_date", parse_us_date("date"))
    usable = non_negative_filter(dated.filter(present([ID, "sale_date", "total"]) & (F.col(ID) != UNKNOWN_ID)))
    # A maximum is combined in every task first, so an id sent very often is no burden.
    newest = usable.groupBy(ID).agg(F.max(F.struct(*FEED_ORDER, "sale_date", "quantity", "total")).alias("last"))
    return newest.select(ID, F.col("last.sale_date").alias("new_date"), F.col("last.quantity").alias("new_quantity"), F.col("last.total").alias("new_total"))


def apply_corrections(lines: DataFrame, store: TableStore) -> DataFrame:
    """Bring stored sales up to date with the last usable version of each invoice in the feed.

    Date, quantity and total of the stored rows take the version's values; other
    columns and other rows stay, and invoices that are not stored are not added.
    Returns one row for each corrected invoice: the new values, how many stored
    rows changed, and by how much its revenue did.
    """
    sales = store.read("sales_history")
    versions = freeze(last_versions(lines))
    same = F.col("sale_date").eqNullSafe(F.col("new_date")) & F.col("quantity_sold").eqNullSafe(F.col("new_quantity")) & F.col("total_sale").eqNullSafe(F.col("new_total"))
    changed = sales.select(ID, "sale_date", "quantity_sold", "total_sale").join(versions, ID).filter(~same)
    gain = F.sum(F.col("new_total") - F.coalesce("total_sale", F.lit(0)))
    corrected = freeze(changed.groupBy(ID, "new_date", "new_quantity", "new_total").agg(F.count("*").alias("rows_changed"), gain.cast(MONEY_SUM).alias("revenue_change")))
    if not corrected.isEmpty():
        fresh = {"sale_date": "new_date", "quantity_sold": "new_quantity", "total_sale": "new_total"}
        # The corrected invoices are few and written, so Spark sends them to the table if they are small.
        marked = sales.join(corrected.drop("rows_changed", "revenue_change").withColumn("_new", F.lit(True)), ID, "left")
        store.replace("sales_history", marked.select(*(F.when(F.col("_new"), F.col(fresh[name])).otherwise(F.col(name)).alias(name) if name in fresh else name for name in sales.columns)))
    return corrected.select(ID, F.col("new_date").alias("sale_date"), F.col("new_quantity").alias("quantity_sold"), F.col("new_total").alias("total_sale"), "rows_changed", "revenue_change")


def _first_each(rows: DataFrame, key: Sequence[str], date: str) -> DataFrame:
    """One row for each key: the earliest, chosen by all its values so that reruns agree."""
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_last(date), *(name for name in rows.columns if name != date))
    return rows.withColumn("_place", F.row_number().over(order)).filter("_place = 1").drop("_place")


def _known(name: str = ID) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != UNKNOWN_ID)


def _mend(store: TableStore, name: str, key: Sequence[str], date: str, missing: DataFrame | None = None) -> DataFrame:
    """Leave one row for each key of a table and add the ``missing`` rows; returns the changes by invoice."""
    table = store.read(name)
    repeated = freeze(table.filter(_known() & present(key)).groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1"))
    removed = repeated.groupBy(ID).agg(F.sum(F.col("copies") - 1).alias("rows_removed"))
    added = freeze(missing) if missing is not None else table.limit(0)
    changes = freeze(removed.join(added.groupBy(ID).agg(F.count("*").alias("rows_added")), ID, "full"))
    if not changes.isEmpty():
        # Only rows of repeated keys are compared with each other; the others stay where they are read.
        kept = _first_each(table.join(repeated.select(*key), list(key), "left_semi"), key, date)
        rest = table.join(repeated.select(*key), list(key), "left_anti")
        store.replace(name, rest.select(*table.columns).unionByName(kept).unionByName(added))
    counts = (F.coalesce(count, F.lit(0)).cast("long").alias(count) for count in ("rows_removed", "rows_added"))
    return changes.select(F.lit(name).alias("table_name"), ID, *counts)


def repair_base_tables(store: TableStore) -> DataFrame:
    """Remove rows that broken or repeated loads stored twice, and add those that they left out.

    ``products`` keeps one row for each invoice and date, ``sales_history`` and
    ``inventory`` one for each invoice, the earliest.  An invoice that only
    ``products`` has gets its row in the other two from its earliest row there.
    Invoices without an id of their own stay as they are.  Returns one row for each
    table and invoice that changed.
    """
    changes = [_mend(store, "products", [ID, "sale_date"], "sale_date")]
    products = store.read("products").filter(_known())
    for name, date, shaped in (("sales_history", "sale_date", sales_projection), ("inventory", "restock_date", inventory_projection)):
        missing = freeze(products.select(ID).distinct().join(store.read(name).select(ID), ID, "left_anti"))
        source = _first_each(products.join(missing, ID, "left_semi"), [ID], "sale_date")
        changes.append(_mend(store, name, [ID], date, shaped(source)))
    return changes[0].unionByName(changes[1]).unionByName(changes[2])
