"""Reports: approximate counts within their error bound, drill-down grouping ids."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F
from shelfcast.plans.forecast import forecast_backtest, forecast_status


import pytest


def test_complete_month_bounds():
    from shelfcast.plans.forecast import _complete_month_bounds

    assert _complete_month_bounds(dt.date(2022, 1, 3), dt.date(2025, 3, 19)) == (dt.date(2022, 2, 1), dt.date(2025, 2, 1))
    assert _complete_month_bounds(dt.date(2022, 1, 1), dt.date(2024, 2, 29)) == (dt.date(2022, 1, 1), dt.date(2024, 2, 1))
    assert _complete_month_bounds(dt.date(2022, 12, 31), dt.date(2023, 1, 30)) == (dt.date(2023, 1, 1), dt.date(2022, 12, 1))


def test_status_of_an_empty_sales_history(spark):
    sales = spark.createDataFrame([], "sale_date date, total_sale decimal(18,4)")
    demand = spark.createDataFrame([], "restock_date date, product_name string, stock_quantity decimal(18,4)")
    assert [tuple(row) for row in forecast_status(sales, demand).collect()] == [("sales", None, 0, "too_short")]


def test_backtest_ignores_the_held_out_days(spark):
    # Made-up revenue: a pattern of 12 days on a rising line, so the forecast is nearly exact.
    start = dt.date(2024, 1, 1)

    def history(changed):
        return spark.createDataFrame(
            [(start + dt.timedelta(days=i), D(100 + i + 7 * (i % 12) + (changed if i >= 36 else 0))) for i in range(48)],
            "sale_date date, total_sale decimal(18,4)",
        )

    rows = forecast_backtest(history(0)).orderBy("step").collect()
    assert [(r.step, r.sale_date) for r in rows] == [(i + 1, start + dt.timedelta(days=36 + i)) for i in range(12)]
    assert rows[0].mean_abs_error == pytest.approx(sum(abs(r.error) for r in rows) / 12)
    assert rows[0].mean_abs_error < 5
    moved = forecast_backtest(history(500)).orderBy("step").collect()
    assert [r.forecast for r in moved] == [r.forecast for r in rows]
    assert moved[0].error == pytest.approx(rows[0].error - 500)
    assert forecast_backtest(history(0).filter(F.col("sale_date") < F.lit(start + dt.timedelta(days=35)))).count() == 0
