"""Smoothing folds against hand-computed values and a plain-Python version."""

import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import smoothing as M

SEASON = [5, 3, 0, -2, -4, -6, -5, -3, 0, 2, 4, 6]
SEASONAL = [100.0 + 2 * i + SEASON[i % 12] for i in range(36)]


def hw_python(y, alpha, beta, gamma, m=12, horizon=12):
    l0 = 0.0
    for v in y[:m]:
        l0 += v
    l0 /= m
    second = 0.0
    for v in y[m:2 * m]:
        second += v
    b = (second / m - l0) / m
    s = [v - l0 for v in y[:m]]
    level = l0
    sse = 0.0
    for yt in y:
        s_old = s[0]
        e = yt - (level + b + s_old)
        new_level = alpha * (yt - s_old) + (1 - alpha) * (level + b)
        new_b = beta * (new_level - level) + (1 - beta) * b
        new_s = gamma * (yt - level - b) + (1 - gamma) * s_old
        level, b, s = new_level, new_b, s[1:] + [new_s]
        sse += e * e
    return sse, [level + h * b + s[(h - 1) % m] for h in range(1, horizon + 1)]


def holt_python(y, l0, b0, alpha=0.8, beta=0.2):
    level, b, sse = l0, b0, 0.0
    for yt in y:
        f = level + b
        sse += (yt - f) * (yt - f)
        new_level = alpha * yt + (1 - alpha) * f
        b = beta * (new_level - level) + (1 - beta) * b
        level = new_level
    return sse, level + b


def _series(spark, rows):
    return spark.createDataFrame(rows, "key string, y array<double>")


def test_holt_winters_known_values(spark):
    df = _series(spark, [("x", SEASONAL)])
    fit = df.select(M.holt_winters_fold(F.col("y"), F.lit(0.5), F.lit(0.1), F.lit(0.2)).alias("f")).first().f
    assert fit.sse == pytest.approx(1308.830104, abs=1e-6)
    expected = [164.1778, 160.9916, 158.5179, 158.1556, 158.4955, 159.2672, 163.2964, 168.4729, 174.7284, 180.0217, 185.3283, 190.6343]
    assert fit.forecasts == pytest.approx(expected, abs=1e-4)


def test_grid_known_choice(spark):
    assert len(M.default_grid()) == 70
    best = M.fit_holt_winters(_series(spark, [("x", SEASONAL)]), ["key"]).first()
    assert (best.alpha, best.beta, best.gamma) == (0.7, 0.0, 0.3)
    assert best.sse == pytest.approx(983.039858, abs=1e-6)
    assert best.candidates == 70


def test_holt_winters_matches_python(spark):
    rng = random.Random(7)
    rows = [(f"k{i}", [50 + rng.random() * 20 + 5 * (t % 12) for t in range(24 + 7 * i)]) for i in range(6)]
    got = {r.key: r for r in M.fit_holt_winters(_series(spark, rows), ["key"], expected_series=6).collect()}
    for key, y in rows:
        scored = sorted((hw_python(y, a, b, g)[0], a, b, g) for a, b, g in M.default_grid())
        sse, a, b, g = scored[0]
        assert (got[key].alpha, got[key].beta, got[key].gamma) == (a, b, g)
        assert got[key].sse == pytest.approx(sse, rel=1e-9)
        assert got[key].forecasts == pytest.approx(hw_python(y, a, b, g)[1], rel=1e-9)


HOLT_CASES = [
    ([10.0, 12.0, 13.0, 15.0], 16.545669, 16.570275),
    ([5.0, 8.0], 10.5248, 11.0),
    ([7.0, 7.0, 7.0], 7.0, 7.0),
    ([9.0, 5.0, 1.0], -2.309056, -3.0),
    ([4.0, 0.0, 6.0], 2.290944, 6.117647),
]


def test_holt_linear_known_values(spark):
    df = _series(spark, [(str(i), y) for i, (y, _, _) in enumerate(HOLT_CASES)])
    out = {
        r.key: r
        for r in df.select("key", M.holt_linear_fold(F.col("y")).alias("s"), M.holt_linear_least_squares_fold(F.col("y")).alias("e")).collect()
    }
    for i, (y, simple, estimated) in enumerate(HOLT_CASES):
        assert out[str(i)].s.forecast == pytest.approx(simple, abs=1e-4)
        assert out[str(i)].e.forecast == pytest.approx(estimated, abs=1e-4)
        assert out[str(i)].s.sse == pytest.approx(holt_python(y, y[0], y[1] - y[0])[0], rel=1e-9, abs=1e-9)


def test_least_squares_start_is_optimal(spark):
    rng = random.Random(3)
    rows = [(f"k{i}", [rng.uniform(0, 30) for _ in range(3 + 5 * i)]) for i in range(5)]
    out = {r.key: r.e for r in _series(spark, rows).select("key", M.holt_linear_least_squares_fold(F.col("y")).alias("e")).collect()}
    for key, y in rows:
        fit = out[key]
        best_sse, forecast = holt_python(y, fit.level0, fit.trend0)
        assert fit.forecast == pytest.approx(forecast, rel=1e-7, abs=1e-7)
        assert fit.sse == pytest.approx(best_sse, rel=1e-6, abs=1e-6)
        for dl, db in [(0.01, 0), (-0.01, 0), (0, 0.01), (0, -0.01)]:
            assert holt_python(y, fit.level0 + dl, fit.trend0 + db)[0] >= best_sse - 1e-9


def test_tuned_fit_not_worse_than_grid(spark):
    df = _series(spark, [("x", SEASONAL)])
    grid_best = M.fit_holt_winters(df, ["key"])
    tuned = M.tune_holt_winters(grid_best, df, ["key"], rounds=6).first()
    assert tuned.sse <= grid_best.first().sse + 1e-9
    assert tuned.beta <= tuned.alpha + 1e-12 and tuned.gamma <= 1 - tuned.alpha + 1e-12
    assert tuned.sse == pytest.approx(hw_python(SEASONAL, tuned.alpha, tuned.beta, tuned.gamma)[0], rel=1e-6)


def test_constant_demand_forecasts_itself(spark):
    import datetime as dt
    from decimal import Decimal

    from shelfcast.plans import forecast as FC
    from shelfcast.schema import INVENTORY_SCHEMA

    start = dt.date(2024, 1, 30)
    rows = []
    for k, level in enumerate([3, 7, 12]):
        for day in range(5 + 10 * k):
            rows.append((f"IV{k}-{day}", Decimal(level), start + dt.timedelta(days=day), f"P{k}", Decimal(level)))
    out = {r.product_name: r for r in FC.forecast_inventory(spark.createDataFrame(rows, INVENTORY_SCHEMA)).rows.collect()}
    for k, level in enumerate([3, 7, 12]):
        assert out[f"P{k}"].forecast_inventory == pytest.approx(level, abs=1e-6)
    assert out["P0"].forecast_month == dt.date(2024, 3, 3)
