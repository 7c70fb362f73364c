"""A folder of named Parquet tables: the application's stored tables.

A table starts at ``<root>/<name>.parquet`` (a Parquet file or folder).  Replacing
its content writes a new version beside it, ``<root>/<name>.versions/<n>``.  The
newest version whose write was completed is the table, so a replace takes
effect in one step: one that stops halfway leaves the old table as it was, and
whoever reads during a replace gets all of the old one.  Versions are never
deleted here; remove those that no reader needs any more.

The store knows the application's table names and their schemas; a name given
by a user is checked against the tables that actually exist before anything
is read, so a name can never change what is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.schema import TABLE_SCHEMAS
from shelfcast.session import child_names, path_exists


def _version_numbers(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers of a table's versions, complete or not, the newest first."""
    return sorted((int(found) for found in child_names(spark, f"{root}/{name}.versions") if found.isdigit()), reverse=True)


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the content of a table of a store lies now."""
    root = root.rstrip("/")
    versions = (f"{root}/{name}.versions/{number}" for number in _version_numbers(spark, root, name))
    # Spark writes the marker last, once all files of the version are in place.
    return next((path for path in versions if path_exists(spark, f"{path}/_SUCCESS")), f"{root}/{name}.parquet")


class TableStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(TABLE_SCHEMAS if schemas is None else schemas)

    def path(self, name: str) -> str:
        return current_path(self.spark, self.root, name)

    def _load(self, name: str) -> DataFrame | None:
        # Only a missing path is an absent table; any other fault is raised, as
        # taking it for an empty history would load every row again.
        path = self.path(name)
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def exists(self, name: str) -> bool:
        return name in self.schemas and self._load(name) is not None

    def table_names(self) -> list[str]:
        """Names of the stored tables that exist, in registry order."""
        return [name for name in self.schemas if self._load(name) is not None]

    def check_name(self, name: str) -> str:
        """Return ``name`` if it is exactly a stored table's name, else raise."""
        if not isinstance(name, str) or name not in self.schemas or self._load(name) is None:
            raise ValueError(f"no stored table named {name!r}")
        return name

    def read(self, name: str) -> DataFrame:
        """Every row of a stored table, columns in table order."""
        self.check_name(name)
        return self._load(name)

    def read_all(self, names=("products", "sales_history", "inventory")) -> dict[str, DataFrame]:
        """Several stored tables at once (each read on its own, name checked)."""
        return {name: self.read(name) for name in names}

    def read_or_empty(self, name: str) -> DataFrame:
        """The stored table, or an empty one of its schema when it is absent."""
        df = self._load(name) if name in self.schemas else None
        if df is None:
            return self.spark.createDataFrame([], self.schemas[name])
        return df

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name; create the table if absent."""
        current = self._load(name)
        if current is not None:
            rows = align_to(rows, current.schema)
        rows.write.mode("append").parquet(self.path(name))

    def new_version(self, name: str) -> str:
        """Where the next version of a table goes; it counts once a write there is completed."""
        number = next(iter(_version_numbers(self.spark, self.root, name)), 0) + 1
        return f"{self.root}/{name}.versions/{number}"

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace all rows and columns of a table with ``rows``, in one step.

        ``rows`` may be computed from the table itself.
        """
        rows.write.parquet(self.new_version(name))

    def seed(self, name: str, rows: DataFrame) -> None:
        """Write the first content of a table that does not exist yet."""
        rows.write.parquet(f"{self.root}/{name}.parquet")

    def fingerprint(self, names: Sequence[str]) -> str:
        """Digest of the files that make up some tables; every write to one of them changes it."""
        return files_digest(*(self.read_or_empty(name) for name in names))


def files_digest(*tables: DataFrame) -> str:
    """Digest of the names of all files that some tables are read from."""
    files = sorted(file for table in tables for file in table.inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def forecast_columns(store: TableStore, name: str) -> DataFrame:
    """The two viewing columns of a stored forecast table: month and value.

    The demand forecast's value is shown as ``predicted_inventory``.
    """
    table = store.read(name)
    if name == "forecast_sales":
        return table.select("forecast_month", "forecast_sales_next_month")
    if name == "forecast_inventory":
        return table.select("forecast_month", F.col("forecast_inventory").alias("predicted_inventory"))
    raise ValueError(f"{name!r} is not a forecast table")


def align_to(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``rows`` in ``schema``'s column order and types; missing columns are null."""
    present = set(rows.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
