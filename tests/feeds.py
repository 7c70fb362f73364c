"""Small hand-made feeds for the tests.

The invoice lines below are made up for the tests: ids, prices and dates are
invented, and some lines are deliberately broken to exercise the rules.
"""

from __future__ import annotations

import datetime as dt
from shelfcast.schema import FEED_COLUMNS, FEED_TEXT_SCHEMA

HEADER = (
    "Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,"
    "Payment,cogs,gross margin percentage,gross income,Rating"
)

# Deliberately dirty lines: repeats, bad dates, missing ids, negative values.
DIRTY_LINES = [
    "A-1,A,North,Member,Female,Food,10,2,1,21,1/5/2019,13:08,Cash,20,4.7619,1,9.1",
    "A-1,A,North,Member,Female,Food,10,3,1.5,31.5,1/6/2019,13:09,Cash,30,4.7619,1.5,9.1",
    "A-2,B,South,Normal,Male,Home,10,1,0.5,10.5,2/30/2019,10:00,Cash,10,4.7619,0.5,7",
    "A-2,B,South,Normal,Male,Home,10,1,0.5,10.5,2/28/2019,10:00,Cash,10,4.7619,0.5,7",
    ",A,North,Normal,Male,Sports,20,1,1,21,01/06/2019,11:00,Ewallet,20,4.7619,1,6",
    "NA,A,North,Normal,Male,Sports,20,2,2,42,1/7/2019,11:30,Ewallet,40,4.7619,2,6",
    "A-3,B,South,Member,Female,Home,-5,1,0.25,5.25,1/7/2019,12:00,Cash,5,4.7619,0.25,5",
    "A-4,B,South,Member,Female,Home,5,,0.25,5.25,1/7/2019,12:10,Cash,5,4.7619,0.25,5",
    "A-5,B,South,Member,Male,Home,0,0,0,0,1/7/2019,12:20,Cash,0,4.7619,0,8",
    "A-6,A,North,Normal,Female,Food,10,4,2,,1/8/2019,14:00,Credit card,40,4.7619,2,8",
    "A-7,A,North,Normal,Female,Food,10,1,0.5,10.5,2019-01-09,15:00,Cash,10,4.7619,0.5,8",
    "A-8,A,North,Normal,Male,Food,10,-1,0.5,10.5,1/9/2019,16:00,Cash,10,4.7619,0.5,4",
    "A-9,B,South,Member,Male,Food,10,1,0.5,10.5,1/5/2019,17:00,Cash,10,4.7619,0.5,9",
]


def write_csv_file(folder: str, lines: list[str], name: str = "feed.csv", header: str = HEADER) -> str:
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for line in lines:
            fh.write(line + "\n")
    return path


def split_line(line) -> list[str | None]:
    """A line's fields: a list as given, or a comma-separated text."""
    return list(line) if isinstance(line, (list, tuple)) else line.split(",")


def feed_frame(spark, files: list[tuple[int, dt.datetime, list[str]]]):
    """A raw feed DataFrame from (drop_id, arrived_at, lines) triples; empty fields are ''."""
    rows = []
    for drop_id, arrived_at, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((drop_id, i, arrived_at, *split_line(line)))
    return spark.createDataFrame(rows, FEED_TEXT_SCHEMA)


assert len(FEED_COLUMNS) == 17
