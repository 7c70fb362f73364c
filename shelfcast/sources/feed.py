"""Reading the landed invoice feed.

A landed file is a headed CSV whose fields are all text.  Each line keeps its
position: ``drop_id`` (the file), ``line_no`` (data line within the file, from
1) and ``arrived_at`` (when the file landed).  Feed order is
``(arrived_at, drop_id, line_no)``; keep-first deduplication relies on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamReader

from shelfcast.functions.numbers import null_if_missing, parse_decimal, parse_double
from shelfcast.schema import FEED_COLUMNS, FEED_DECIMAL_COLUMNS, FEED_DOUBLE_COLUMNS, FEED_TEXT_SCHEMA, POSITION_COLUMNS

# Fields that a CSV file may have at most; one more is read, to notice headers that are longer.
MOST_CSV_COLUMNS = 64


def snake_header(name: str) -> str:
    """Lower snake case of a CSV header: ``Tax 5%`` becomes ``tax_5_percent``."""
    text = name.strip().replace("%", " percent")
    text = re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_")
    return text.lower()


def type_feed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bind the feed's text columns by header name and type them.

    Missing-value tokens become null in every text column.  Money and quantity
    columns become DECIMAL(18,4) and the ratio and rating DOUBLE when their
    text is a plain decimal number, else null.  Position columns, those in
    ``keep`` and all other columns keep their values; absent columns stay absent.
    """
    out = []
    for name in raw.columns:
        if name in POSITION_COLUMNS or name in keep:
            out.append(F.col(name))
        elif name in FEED_DECIMAL_COLUMNS:
            out.append(parse_decimal(null_if_missing(name)).alias(name))
        elif name in FEED_DOUBLE_COLUMNS:
            out.append(parse_double(null_if_missing(name)).alias(name))
        else:
            out.append(null_if_missing(name).alias(name))
    return raw.select(*out)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files as raw feed text, one row per data line.

    Every file is bound by its own header, so files may differ in the order of
    their columns; the first file's header says which columns there are.
    ``drop_id`` is a stable hash of the file path, ``arrived_at`` the file's
    modification time and ``line_no`` the line's position within its file.
    Fields stay text; pass the result to :func:`type_feed`.
    """
    titles = spark.read.option("header", True).option("escape", '"').csv(path).columns
    return bind_headers(csv_lines(spark.read, path), [snake_header(title) for title in titles])


def csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """All lines of CSV files, headers among them: their fields, and the file they are from."""
    fields = [f"_{i}" for i in range(MOST_CSV_COLUMNS + 1)]
    reader = reader.schema(", ".join(f"{name} string" for name in fields)).option("escape", '"').option("multiLine", True)
    origin = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_landed")]
    return reader.csv(path).select(F.array(*fields).alias("_fields"), *origin)


def bind_headers(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Position and feed columns from ``csv_lines``, each file by its own header.

    A file is read by one task, so its lines keep their order.  Positions that
    a file states itself are taken from there.  A header of more than
    ``MOST_CSV_COLUMNS`` fields is an error.
    """
    in_order = Window.partitionBy("_file").orderBy("_seq")
    numbered = lines.withColumn("_seq", F.monotonically_increasing_id())
    numbered = numbered.withColumns({"_titles": F.first("_fields").over(in_order), "_line": F.row_number().over(in_order) - 1})
    names = F.transform("_titles", lambda title: F.lower(F.regexp_replace(F.regexp_replace(F.replace(title, F.lit("%"), F.lit(" percent")), "[^0-9A-Za-z]+", "_"), "^_|_$", "")))
    too_long = F.raise_error(F.concat(F.lit(f"more than {MOST_CSV_COLUMNS} columns in "), "_file"))
    names = F.when(F.get("_titles", F.lit(MOST_CSV_COLUMNS)).isNotNull(), too_long).otherwise(names)
    named = numbered.filter("_line > 0").withColumn("_names", names)

    def field(name: str) -> Column:
        return F.try_element_at("_fields", F.nullif(F.array_position("_names", name), F.lit(0)).cast("int"))

    position = {
        "drop_id": F.coalesce(field("drop_id").cast("long"), F.xxhash64("_file")),
        "line_no": F.coalesce(field("line_no").cast("int"), F.col("_line")),
        "arrived_at": F.coalesce(field("arrived_at").cast("timestamp"), F.col("_landed")),
    }
    return named.select(*(value.alias(name) for name, value in position.items()), *(field(name).alias(name) for name in columns if name not in POSITION_COLUMNS))


def json_lines(feed: DataFrame) -> DataFrame:
    """Position columns and ``line``: each feed line as a JSON object, from which ``json_rows`` makes the same line."""
    line = F.to_json(F.struct(*FEED_TEXT_SCHEMA.names), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return feed.select(*POSITION_COLUMNS, line.cast("binary").alias("line"))


def json_rows(files: DataFrame) -> DataFrame:
    """Position and feed columns from whole files (``content``) of one JSON object a line; broken lines are an error."""
    lines = files.select(F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line")).filter("line != ''")
    return lines.select(F.from_json("line", FEED_TEXT_SCHEMA, {"mode": "FAILFAST"}).alias("row")).select("row.*")
