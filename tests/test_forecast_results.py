"""Values, labels and padding of the forecasts, their pairs, exports and trend, on small made-up histories."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from shelfcast.operators.smoothing import default_grid
from shelfcast.plans import forecast as FC
from shelfcast.schema import INVENTORY_SCHEMA, SALES_SCHEMA

START = dt.date(2023, 1, 1)


def _sales(spark, totals, start=START, branch="S001", step=dt.timedelta(days=1)):
    rows = [(f"IV{branch}-{i}", start + i * step, D(1), D(str(total)), branch, "Cash", "North", "Member") for i, total in enumerate(totals)]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _demand(spark, series):
    rows = [(f"IV-{name}-{i}", D(q), day, name, D(q)) for name, points in series.items() for i, (day, q) in enumerate(points)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def _holt_winters(y, alpha, beta, gamma, m=12):
    """Errors and forecasts of additive smoothing, written out plainly."""
    level = sum(y[:m]) / m
    trend = (sum(y[m : 2 * m]) / m - level) / m
    season, expected = [v - level for v in y[:m]], []
    for t, value in enumerate(y):
        expected.append(level + trend + season[t])
        new = alpha * (value - season[t]) + (1 - alpha) * (level + trend)
        season.append(gamma * (value - level - trend) + (1 - gamma) * season[t])
        trend, level = beta * (new - level) + (1 - beta) * trend, new
    return expected, [level + (h + 1) * trend + season[len(y) + h] for h in range(m)]


def _best(y):
    def error(weights):
        return sum((a - b) ** 2 for a, b in zip(y, _holt_winters(y, *weights)[0], strict=True))

    return min(default_grid(), key=lambda weights: (error(weights), weights))


WAVE = [100 + 3 * i + 17 * (i % 12) + (i * i) % 7 for i in range(40)]


def test_sales_forecast_values_and_month_ends(spark):
    found = FC.forecast_sales(_sales(spark, WAVE))
    rows = sorted(found.rows.collect())
    assert (found.status, found.points) == ("ok", 40)
    # The last sale is on 9 February, which is the first label's month.
    assert [r.forecast_month for r in rows[:3]] == [dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]
    assert rows[-1].forecast_month == dt.date(2024, 1, 31)
    assert [r.forecast_sales_next_month for r in rows] == pytest.approx(_holt_winters(WAVE, *_best(WAVE))[1])
    assert FC.forecast_sales(_sales(spark, WAVE[:23])).status == "too_short"


def test_demand_forecast_reports_what_it_skips(spark):
    steady = [(START + dt.timedelta(days=i), 4) for i in range(10)]
    found = FC.forecast_inventory(_demand(spark, {"Steady": steady, "Once": [(START, 9)]}))
    row, = found.rows.collect()
    assert (row.product_name, row.forecast_month) == ("Steady", dt.date(2023, 2, 10)) and row.forecast_inventory == pytest.approx(4)
    assert [tuple(r) for r in found.skipped.collect()] == [("Once", START)]


def test_pairs_are_padded_in_order(spark):
    months = [dt.date(2024, 2, 29), dt.date(2024, 1, 31)]
    sales = spark.createDataFrame([(m, float(m.month)) for m in months], "forecast_month date, forecast_sales_next_month double")
    stock = spark.createDataFrame([(n, months[0], 1.5) for n in ("b", "É", "B")], "product_name string, forecast_month date, forecast_inventory double")
    pairs = [tuple(r) for r in FC.format_forecast_month(FC.zip_forecasts(sales, stock)).orderBy("row_no").collect()]
    assert pairs == [(1, "2024-01-31", 1.0, "B", months[0], 1.5), (2, "2024-02-29", 2.0, "b", months[0], 1.5), (3, None, None, "É", months[0], 1.5)]
    assert [r.product_name for r in FC.zip_forecasts(sales, stock.filter("product_name = 'b'")).orderBy("row_no").collect()] == ["b", None]


def test_trend_continues_the_months(spark):
    # One sale on the first and on the last day of each of 25 months.
    days = [day for i in range(25) for day in (dt.date(2022 + i // 12, i % 12 + 1, 1), dt.date(2022 + (i + 1) // 12, (i + 1) % 12 + 1, 1) - dt.timedelta(days=1))]
    rows = [(f"IV-{i}", day, D(1), D(50 + i // 2), "S001", "Cash", "North", "Member") for i, day in enumerate(days)]
    trend = FC.sales_trend(spark.createDataFrame(rows, SALES_SCHEMA)).orderBy("month_end").collect()
    monthly = [100.0 + 2 * i for i in range(25)]
    assert [r.kind for r in trend] == ["actual"] * 25 + ["forecast"] * 12
    assert [r.total for r in trend[:25]] == monthly
    assert (trend[24].month_end, trend[25].month_end, trend[36].month_end) == (dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2025, 1, 31))
    assert [r.total for r in trend[25:]] == pytest.approx(_holt_winters(monthly, *_best(monthly))[1])


def test_only_a_planted_jump_raises_an_alert(spark):
    flat, jump = [200] * 60, [v if i != 45 else 900 for i, v in enumerate([200] * 60)]
    sales = _sales(spark, flat).unionByName(_sales(spark, jump, branch="S002")).unionByName(_sales(spark, WAVE[:20], branch="S003"))
    first = FC.branch_sales_alerts(sales).orderBy("sale_date").first()
    weights = _best(jump)
    expected = _holt_winters(jump, *weights)[0]
    typical = (sum((a - b) ** 2 for a, b in zip(jump, expected, strict=True)) / 60) ** 0.5
    assert (first.branch, first.sale_date, first.actual) == ("S002", START + dt.timedelta(days=45), 900.0)
    assert first.expected == pytest.approx(expected[45], abs=1e-4) and first.typical_error == pytest.approx(typical)
    alerts = {(r.branch, r.sale_date) for r in FC.branch_sales_alerts(sales).collect()}
    assert alerts == {("S002", START + dt.timedelta(days=i)) for i in range(60) if abs(jump[i] - expected[i]) > 3 * typical}
    assert len(alerts) == 1
