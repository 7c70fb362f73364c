"""Compaction: rewrite stored tables of many small files into few large ones.

The rewritten table is a new version of the stored one, so it takes effect in one
step and readers of the old files are not disturbed.  As with every replace, no
other job may write to the table meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.plans.register import InvoiceRegister
from shelfcast.sources.store import TableStore

TARGET_BYTES = 128 * 1024 * 1024
# The date by which the rows of a table stay together, so that filters on it skip files.
CLUSTER_BY = {"products": "sale_date", "sales_history": "sale_date", "inventory": "restock_date"}
# Rows take fewer bytes in large files than in small ones, so the number of files may need correcting.
ATTEMPTS = 4


def file_sizes(store: TableStore, name: str, target: int) -> Row:
    """``files``, ``bytes``, ``small`` (files under half the target) and ``largest`` of a stored table."""
    # Only the listing is read, not the content.
    listed = store.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(store.path(name))
    small = F.count_if(F.col("length") * 2 < target)
    return listed.agg(F.count("*").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"), small.alias("small"), F.coalesce(F.max("length"), F.lit(0)).alias("largest")).first()


def compact_table(store: TableStore, name: str, target: int = TARGET_BYTES) -> bool:
    """Rewrite a table unless its files have about the target size; tells whether it did.

    Afterwards one file at most is smaller than half the target and none is
    larger than twice the target.
    """
    for attempt in range(ATTEMPTS):
        sizes = file_sizes(store, name, target)
        if sizes.small <= 1 and sizes.largest <= 2 * target:
            return attempt > 0
        rows = store.read(name)
        # A row's place in its file splits days with many rows, also equal ones, and is the same when a task runs again.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        files = max(1, round(sizes.bytes / target))
        store.replace(name, rows.withColumn("_place", place).repartitionByRange(files, CLUSTER_BY[name], "_place").drop("_place"))
    raise RuntimeError(f"the files of {name!r} cannot be brought to about {target} bytes")


def compact_tables(store: TableStore, target: int = TARGET_BYTES) -> DataFrame:
    """Compact the base tables; ``table_name``, ``row_count``, ``files_before`` and ``files_after`` of each."""
    register = InvoiceRegister(store)
    results = []
    for name in CLUSTER_BY:
        before = file_sizes(store, name, target).files
        known = register.covers_tables()
        if compact_table(store, name, target) and known:
            # The same rows in other files are nothing new to the register.
            register.confirm()
        results.append((name, store.read(name).count(), before, file_sizes(store, name, target).files))
    return store.spark.createDataFrame(results, "table_name string, row_count long, files_before long, files_after long")
