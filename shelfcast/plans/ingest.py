"""Incremental load of cleaned invoices into products, inventory and sales_history.

The load has two keys.  A cleaned row is *new* (in the delta) when its
``(invoice_id, sale_date)`` pair is not in ``sales_history``.  A new row is
appended to ``products`` unless its pair is already there, and to
``inventory`` and ``sales_history`` unless its id alone is already there.

Which ids and pairs are stored already is looked up in the invoice register (see
:mod:`shelfcast.plans.register`), which every load keeps current; no load reads
the history.  The plan (which row goes where) is computed in bulk and frozen
before any table is written; ``sales_history`` is written last.  A rerun on the same feed
finds nothing new, and a rerun after a stop between writes finds the same
delta and appends only what is missing.

When the rows come from several landed files that must be loaded one after
another (a stream micro-batch), every file sees the tables as the earlier
files left them.  That ordering is resolved without a loop: for each id and
pair, the first file that carries it (a ``min`` over the file order) is the
one that appends it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_us_date
from shelfcast.functions.numbers import null_if_missing
from shelfcast.operators.cleaning import keep_first, require_columns, require_rows
from shelfcast.plans.clean import clean_first_lines
from shelfcast.plans.register import InvoiceRegister
from shelfcast.schema import PRODUCTS_COLUMNS, UNKNOWN_ID
from shelfcast.session import freeze
from shelfcast.sources.feed import type_feed
from shelfcast.sources.store import TableStore

FLAGS = ("to_products", "to_inventory", "to_sales")
# What the stored tables hold of a row: its id and date in sales_history and products, its id in sales_history and inventory.
STORED = ("_s_pair", "_p_pair", "_s_id", "_i_id")
ID = "invoice_id"
PAIR = ["invoice_id", "sale_date"]


def sales_projection(rows: DataFrame) -> DataFrame:
    """Cleaned invoice rows shaped as sales_history rows."""
    return rows.select(
        "invoice_id",
        "sale_date",
        F.col("quantity").alias("quantity_sold"),
        F.col("total").alias("total_sale"),
        "branch",
        F.col("payment").alias("payment_method"),
        "city",
        "customer_type",
    )


def inventory_projection(rows: DataFrame) -> DataFrame:
    """Cleaned invoice rows shaped as inventory rows: each sale recorded as demand."""
    return rows.select(
        "invoice_id",
        F.col("quantity").alias("stock_quantity"),
        F.col("sale_date").alias("restock_date"),
        F.col("product_line").alias("product_name"),
        "quantity",
    )


def new_rows_anti_join(cleaned: DataFrame, sales: DataFrame) -> DataFrame:
    """Cleaned rows whose (invoice_id, sale_date) pair is not in ``sales``; nulls match nulls.

    Only stored keys of the cleaned rows' ids are looked up (see
    :func:`keys_for_ids`), deduplicated by a partial aggregate, so neither
    the whole history nor a pair stored many times reaches the join.
    """
    keys = keys_for_ids(sales, PAIR, _ids_of(cleaned)).select(
        F.col("invoice_id").alias("_k_id"), F.col("sale_date").alias("_k_date")
    )
    cond = cleaned["invoice_id"].eqNullSafe(keys["_k_id"]) & cleaned["sale_date"].eqNullSafe(keys["_k_date"])
    return cleaned.join(keys, cond, "left_anti")


def _is(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def keys_for_ids(stored: DataFrame, cols: list[str], ids: DataFrame) -> DataFrame:
    """Distinct stored keys (``cols``) whose id is one of ``ids``; a null id matches a null id."""
    probe = ids.select(F.col(ID).alias("_probe_id"))
    keys = stored.select(*cols)
    return keys.join(probe, keys[ID].eqNullSafe(probe["_probe_id"]), "left_semi").distinct()


def _ids_of(rows: DataFrame) -> DataFrame:
    """The distinct ids of ``rows``, as a written table.

    Its size in bytes is then known, so Spark sends it to the scans of the
    stored tables if it is within ``spark.sql.autoBroadcastJoinThreshold`` and
    joins by shuffle beyond.
    """
    return freeze(rows.select(ID).distinct())


def _known(keys: DataFrame) -> DataFrame:
    """What the stored tables hold, one row for each id, from the register's entries for the ids of a load.

    ``_s_dates`` and ``_p_dates`` are the dates on which an id is in ``sales_history`` and in ``products``.
    """
    dates = {"_s_dates": "in_sales", "_p_dates": "in_products"}
    listed = (F.collect_set(F.when(F.col(flag), F.col("sale_date"))).alias(name) for name, flag in dates.items())
    return keys.groupBy(ID).agg(F.bool_or("in_sales").alias("_s_id"), F.bool_or("in_inventory").alias("_i_id"), *listed)


def _stored_on(date: Column) -> dict[str, Column]:
    """Whether ``sales_history`` and ``products`` hold a row's id with its date."""
    return {name: F.coalesce(F.array_contains(dates, date), F.lit(False)) for name, dates in (("_s_pair", "_s_dates"), ("_p_pair", "_p_dates"))}


def _flagged(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Where each row of one load goes, from what is stored of its id."""
    is_new = ~F.col("_s_pair")
    return rows.select(
        *columns,
        is_new.alias("is_new"),
        (is_new & ~F.col("_p_pair")).alias("to_products"),
        (is_new & ~_is("_i_id")).alias("to_inventory"),
        (is_new & ~_is("_s_id")).alias("to_sales"),
    )


def first_lines_and_stored(lines: DataFrame, register: InvoiceRegister) -> DataFrame:
    """The first line of every invoice of a feed, typed, and what the stored tables hold of its id.

    The lines move once: they are compared with the register where the first of each id is found.
    A missing id is empty text there, which no id is, and is stored as ``Unknown``.
    """
    lines = lines.withColumn(ID, null_if_missing(ID)) if ID in lines.columns else lines.withColumn(ID, F.lit(None).cast("string"))
    # Missing ids may be many, so Unknown is asked for once instead.
    unknown = lines.sparkSession.range(1).select(F.lit(UNKNOWN_ID).alias(ID))
    known = _known(register.look_up(lines.select(ID).filter(F.col(ID).isNotNull()).unionByName(unknown)))
    keys = F.when(F.col(ID) == UNKNOWN_ID, F.array(F.col(ID), F.lit(""))).otherwise(F.array(ID))
    known = known.withColumn("_id", F.explode(keys)).drop(ID).hint("merge")
    first = type_feed(keep_first(lines.withColumn("_id", F.coalesce(ID, F.lit(""))), key="_id"), keep=["_id"])
    rows = first.join(known, "_id", "left").withColumns(_stored_on(parse_us_date("date")))
    return rows.drop("_id", "_s_dates", "_p_dates")


def plan_ingest(cleaned: DataFrame, register: InvoiceRegister, by_file: bool = False) -> DataFrame:
    """Flag every cleaned row: ``is_new`` and where it is appended.

    What is stored already comes from the register, which must cover the tables.

    ``cleaned`` holds the 17 product columns; with ``by_file`` it also holds
    ``arrived_at`` and ``drop_id`` and each file is loaded after the files
    landed before it.  Returns the cleaned rows with ``is_new``,
    ``to_products``, ``to_inventory`` and ``to_sales``.

    Everything is decided among the rows of one id, so the rows move once.
    """
    # The rows move to where the register has their ids; with files, they are then compared by id there.
    known = _known(register.look_up(cleaned.select(ID))).hint("merge")
    rows = cleaned.join(known, ID, "left").withColumns(_stored_on(F.col("sale_date")))
    if not by_file:
        return _flagged(rows, cleaned.columns)

    of_id, of_pair = Window.partitionBy(ID), Window.partitionBy(*PAIR)
    rows = rows.withColumn("_u", F.struct("arrived_at", "drop_id"))
    # The first file with an id that is not in sales_history yet appends it there.
    rows = rows.withColumns({"_first_u": F.min("_u").over(of_id), "_pair_u": F.min("_u").over(of_pair)})
    at_first = F.col("_u") == F.col("_first_u")
    is_new = ~F.col("_s_pair") & (_is("_s_id") | at_first | (F.col("_pair_u") != F.col("_first_u")))
    rows = rows.withColumn("is_new", is_new)
    new_u = F.when(F.col("is_new"), F.col("_u"))
    rows = rows.withColumns({"_first_new_u": F.min(new_u).over(of_id), "_first_new_pair_u": F.min(new_u).over(of_pair)})
    # A task for each core: else every batch writes a file for each part of the register.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    return rows.select(
        *cleaned.columns,
        "is_new",
        (F.col("is_new") & ~F.col("_p_pair") & (F.col("_u") == F.col("_first_new_pair_u"))).alias("to_products"),
        (F.col("is_new") & ~_is("_i_id") & (F.col("_u") == F.col("_first_new_u"))).alias("to_inventory"),
        (F.col("is_new") & ~_is("_s_id") & at_first).alias("to_sales"),
    )


@dataclass
class LoadCounts:
    products: int
    inventory: int
    sales_history: int


def apply_plan(plan: DataFrame, store: TableStore, guarded: bool = False) -> LoadCounts:
    """Append a frozen plan's rows: products, then inventory, then sales_history last.

    With ``guarded`` (replaying a plan that may have been partly applied),
    each append skips rows whose key its target already holds.
    """
    counts = plan.agg(*[F.count_if(f).alias(f) for f in FLAGS]).first()
    targets = (
        ("products", "to_products", plan.filter("to_products").select(*PRODUCTS_COLUMNS), PAIR),
        ("inventory", "to_inventory", inventory_projection(plan.filter("to_inventory")), [ID]),
        ("sales_history", "to_sales", sales_projection(plan.filter("to_sales")), [ID]),
    )
    for table, flag, rows, key in targets:
        if counts[flag] == 0:
            continue
        if guarded:
            rows = rows.join(keys_for_ids(store.read_or_empty(table), key, _ids_of(rows)), key, "left_anti")
        store.append(table, rows)
    return LoadCounts(counts["to_products"], counts["to_inventory"], counts["to_sales"])


@dataclass
class IngestResult:
    plan: DataFrame  # read from a frozen table: cleaned rows with is_new and the three append flags
    counts: LoadCounts
    invalid_dates: DataFrame  # first lines of the feed that were left out for their date

    def delta(self) -> DataFrame:
        """One row per new cleaned row: id, date and where it was appended."""
        return self.plan.filter("is_new").select("invoice_id", "sale_date", *FLAGS)


def ingest_sales(lines: DataFrame, store: TableStore) -> IngestResult:
    """Clean raw feed lines (as one unit) and load the new invoices into the store.

    Cleaning errors are raised before any of the base tables is written.
    """
    require_columns(require_rows(lines, "invoice feed"), ["date"])
    register = InvoiceRegister(store)
    register.refresh()
    cleaned = clean_first_lines(freeze(first_lines_and_stored(lines, register)), STORED)
    plan = _flagged(cleaned.rows, PRODUCTS_COLUMNS)
    counts = apply_plan(plan, store)
    register.add(plan)
    return IngestResult(plan, counts, cleaned.invalid_dates)


def insert_new_products(delta: DataFrame, products: DataFrame) -> DataFrame:
    """Delta rows whose (invoice_id, sale_date) pair is absent from ``products``."""
    new = delta.join(keys_for_ids(products, PAIR, _ids_of(delta)), PAIR, "left_anti")
    return new.select(*PRODUCTS_COLUMNS)


def insert_new_inventory(delta: DataFrame, inventory: DataFrame) -> DataFrame:
    """Delta rows, shaped as inventory rows, whose id is absent from ``inventory``."""
    return inventory_projection(delta).join(keys_for_ids(inventory, [ID], _ids_of(delta)), ID, "left_anti")


def insert_new_sales(delta: DataFrame, sales: DataFrame) -> DataFrame:
    """Delta rows, shaped as sales rows, whose id is absent from ``sales``."""
    return sales_projection(delta).join(keys_for_ids(sales, [ID], _ids_of(delta)), ID, "left_anti")


def append_new(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Freeze ``rows``, append them to ``table`` and return them (the appended rows)."""
    frozen = freeze(rows)
    if not frozen.isEmpty():
        store.append(table, frozen)
    return frozen


__all__ = [
    "apply_plan",
    "ingest_sales",
    "insert_new_inventory",
    "insert_new_products",
    "insert_new_sales",
    "inventory_projection",
    "new_rows_anti_join",
    "plan_ingest",
    "sales_projection",
]
