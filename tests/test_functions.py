"""Date and text expressions on small hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.functions import dates as D


def test_parse_us_date(spark):
    cases = {
        "1/5/2019": dt.date(2019, 1, 5),
        "01/05/2019": dt.date(2019, 1, 5),
        "2/30/2019": None,
        "13/1/2019": None,
        "2019-01-05": None,
        "1/5/2019 10:00": None,
        "": None,
        "1/5/19": None,
        " 1/5/2019": None,
        "1/5/2019 ": None,
        "1/5/20190": None,
        "2/29/2024": dt.date(2024, 2, 29),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", D.parse_us_date("t").alias("d")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_month_labels(spark):
    df = spark.createDataFrame([(dt.date(2019, 3, 30),), (dt.date(2019, 3, 31),)], "d date")
    ends = df.select(F.explode(F.sequence(F.lit(0), F.lit(11))).alias("k"), "d").select(D.month_end_after("d", F.col("k")).alias("m"))
    months = sorted({r.m for r in ends.collect()})
    assert months[0] == dt.date(2019, 3, 31) and months[-1] == dt.date(2020, 2, 29) and len(months) == 12
    nxt = spark.createDataFrame([(dt.date(2019, 1, 31),), (dt.date(2019, 2, 28),), (dt.date(2024, 1, 31),), (dt.date(2019, 12, 15),)], "d date")
    got = [r.n for r in nxt.select(D.next_month("d").alias("n")).collect()]
    assert got == [dt.date(2019, 2, 28), dt.date(2019, 3, 28), dt.date(2024, 2, 29), dt.date(2020, 1, 15)]


def test_iso_temporals(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5), dt.date(2024, 1, 2), 1), (dt.datetime(2024, 1, 2, 3, 4, 5, 120), None, 2)],
        "ts timestamp, d date, n int",
    )
    rows = D.iso_temporals(df).orderBy("n").collect()
    assert rows[0].ts == "2024-01-02T03:04:05" and rows[0].d == "2024-01-02"
    assert rows[1].ts == "2024-01-02T03:04:05.000120" and rows[1].d is None


def test_strict_date_fails_on_bad_text(spark):
    import pytest

    df = spark.createDataFrame([("2024-01-02",), ("not a date",)], "t string")
    with pytest.raises(Exception):
        df.select(D.strict_date("t")).collect()
    assert df.select(D.coerce_date("t").alias("d")).collect()[1].d is None


def test_iso_text_is_utc_in_any_session_zone(spark):
    import datetime as dt2

    instant = dt2.datetime(2024, 7, 1, 12, 30, 0, tzinfo=dt2.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert D.iso_temporals(df).first().ts == "2024-07-01T12:30:00", zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_store_lists_only_existing_tables(spark, scratch):
    import pytest

    from shelfcast.schema import SALES_SCHEMA
    from shelfcast.sources.store import TableStore

    store = TableStore(spark, scratch)
    store.seed("sales_history", spark.createDataFrame([], SALES_SCHEMA))
    assert store.table_names() == ["sales_history"]
    assert set(store.read_all(["sales_history"])) == {"sales_history"}
    for bad in ("products", "SALES_HISTORY", "sales_history; drop", ""):
        with pytest.raises(ValueError):
            store.read(bad)
