"""The stored invoices as a star schema for dashboards: a fact table and its dimensions.

Spellings of a name that differ in case or outer spaces are one member of their
dimension.  A member's key is that name in lower case, so a fact row finds its keys
by itself: the fact table is written in one pass, without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.schema import MONEY_SUM, PRODUCTS_SCHEMA, UNKNOWN_ID
from shelfcast.session import freeze
from shelfcast.sources.store import TableStore

DIMENSIONS = ("branch", "city", "customer_type", "gender", "product_line", "payment")
FACT = "fact_sales"
UNKNOWN = UNKNOWN_ID
_KEYS = [T.StructField(f"{name}_key", T.StringType()) for name in DIMENSIONS]
STAR_SCHEMAS = {
    FACT: T.StructType([field for field in PRODUCTS_SCHEMA.fields if field.name not in DIMENSIONS] + _KEYS),
    **{f"dim_{name}": T.StructType([key, T.StructField(name, T.StringType())]) for name, key in zip(DIMENSIONS, _KEYS, strict=True)},
}


def star_store(spark: SparkSession, root: str) -> TableStore:
    """The folder of a star schema's tables."""
    return TableStore(spark, root, STAR_SCHEMAS)


def member_key(name: Column) -> Column:
    """Key of the member that a spelling belongs to; missing and blank names are the unknown member."""
    key = F.lower(F.trim(name))
    return F.when(key != "", key).otherwise(UNKNOWN.lower())


def _by_dimension(**columns) -> Column:
    """One row for each dimension, with what ``columns`` make of its name."""
    return F.inline(F.array(*(F.struct(F.lit(name).alias("dimension"), *(make(name).alias(column) for column, make in columns.items())) for name in DIMENSIONS)))


def members(products: DataFrame) -> DataFrame:
    """``dimension``, ``key`` and ``member``: every member under its most frequent spelling, ties to the smallest."""
    spelled = products.select(_by_dimension(spelling=lambda name: F.trim(F.col(name)))).groupBy("dimension", "spelling").agg(F.count("*").alias("n"))
    best = F.min(F.struct(-F.col("n"), "spelling"))["spelling"]
    named = spelled.groupBy("dimension", member_key(F.col("spelling")).alias("key")).agg(best.alias("member"))
    return named.withColumn("member", F.when(F.col("key") == UNKNOWN.lower(), UNKNOWN).otherwise(F.col("member")))


def publish_star_schema(products: DataFrame, store: TableStore) -> None:
    """Write the fact table, with one row for each row of ``products``, and a table for each dimension.

    Dimensions are replaced before the fact table and keep the members of earlier
    runs, so whoever reads meanwhile finds every member that a fact row refers to.
    """
    found = freeze(members(products))
    for name in DIMENSIONS:
        key = f"{name}_key"
        now = found.filter(F.col("dimension") == name).select(F.col("key").alias(key), F.col("member").alias(name))
        earlier = store.read_or_empty(f"dim_{name}").join(now, key, "left_anti")
        store.replace(f"dim_{name}", now.unionByName(earlier).coalesce(1))
    keys = {f"{name}_key": member_key(F.col(name)) for name in DIMENSIONS}
    store.replace(FACT, products.withColumns(keys).select(*STAR_SCHEMAS[FACT].fieldNames()))


def member_sales(store: TableStore) -> DataFrame:
    """``dimension``, ``member``, ``fact_rows`` and ``revenue`` of every member that has fact rows."""
    long = store.read(FACT).select("total", _by_dimension(key=lambda name: F.col(f"{name}_key")))
    sums = long.groupBy("dimension", "key").agg(F.count("*").alias("fact_rows"), F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    named = None
    for name in DIMENSIONS:
        own = store.read(f"dim_{name}").select(F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("key"), F.col(name).alias("member"))
        named = own if named is None else named.unionByName(own)
    return sums.join(named, ["dimension", "key"]).select("dimension", "member", "fact_rows", "revenue")
