"""Exponential smoothing models as Spark column folds.

A series is one row holding its points as an ``array<double>`` in date order
(built by :mod:`shelfcast.operators.series`; its length is bounded by the
number of days or months in the date range, not by the number of sales).
Each model is an ``F.aggregate`` fold over that array, so thousands of series
and candidate weights are fitted in parallel across the cluster with no data
leaving the JVM.

Holt-Winters, additive trend and additive season of period ``m``::

    e[t] = y[t] - (l[t-1] + b[t-1] + s[t-m])
    l[t] = alpha * (y[t] - s[t-m]) + (1 - alpha) * (l[t-1] + b[t-1])
    b[t] = beta * (l[t] - l[t-1]) + (1 - beta) * b[t-1]
    s[t] = gamma * (y[t] - l[t-1] - b[t-1]) + (1 - gamma) * s[t-m]
    y[n+h] = l[n] + h * b[n] + s[n - m + 1 + (h - 1) mod m]

with start values l[0] = mean of the first season, b[0] = (mean of the second
season - mean of the first) / m and s = first season - l[0].

Holt's linear trend (no season), f[t] = l[t-1] + b[t-1]::

    l[t] = alpha * y[t] + (1 - alpha) * f[t]
    b[t] = beta * (l[t] - l[t-1]) + (1 - beta) * b[t-1]

started either from the first two points or from the start values that
minimise the squared one-step errors (exact: the errors are linear in them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import freeze

SEASON = 12
HORIZON = 12

# Candidate weights of the default Holt-Winters grid, in tenths.
ALPHA_TENTHS = (1, 3, 5, 7, 9)
BETA_GAMMA_TENTHS = (0, 1, 3, 5, 7, 9)


def default_grid() -> list[tuple[float, float, float]]:
    """The 70 (alpha, beta, gamma) candidates: beta <= alpha, gamma <= 1 - alpha."""
    grid = []
    for a in ALPHA_TENTHS:
        for b in BETA_GAMMA_TENTHS:
            for g in BETA_GAMMA_TENTHS:
                if b <= a and g <= 10 - a:
                    grid.append((a / 10, b / 10, g / 10))
    return grid


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def _holt_winters_steps(y: Column, alpha: Column, beta: Column, gamma: Column, m: int):
    """The fields of the model's state at the start, and a function that gives them after a point."""
    l0 = _sum(F.slice(y, 1, m)) / m
    b0 = (_sum(F.slice(y, m + 1, m)) / m - l0) / m
    start = [
        l0.alias("l"),
        b0.alias("b"),
        *[(F.element_at(y, i + 1) - l0).alias(f"s{i}") for i in range(m)],
        F.lit(0.0).cast("double").alias("sse"),
    ]

    def step(acc: Column, yt: Column) -> list[Column]:
        l_prev, b_prev, s_old = acc["l"], acc["b"], acc["s0"]
        e = yt - (l_prev + b_prev + s_old)
        level = alpha * (yt - s_old) + (1 - alpha) * (l_prev + b_prev)
        trend = beta * (level - l_prev) + (1 - beta) * b_prev
        season = gamma * (yt - l_prev - b_prev) + (1 - gamma) * s_old
        return [
            level.alias("l"),
            trend.alias("b"),
            *[acc[f"s{i + 1}"].alias(f"s{i}") for i in range(m - 1)],
            season.alias(f"s{m - 1}"),
            (acc["sse"] + e * e).alias("sse"),
        ]

    return start, step


def holt_winters_fold(y: Column, alpha: Column, beta: Column, gamma: Column, m: int = SEASON, horizon: int = HORIZON) -> Column:
    """Fit additive Holt-Winters at given weights: struct(sse, level, trend, forecasts).

    ``y`` must hold at least ``2 * m`` points.  The state keeps the last ``m``
    seasonal terms as scalar fields ``s0`` (oldest, s[t-m]) to ``s{m-1}``
    that shift by one each step, which is cheaper than rebuilding an array.
    """
    start, step = _holt_winters_steps(y, alpha, beta, gamma, m)

    def finish(acc):
        seasons = F.array(*[acc[f"s{i}"] for i in range(m)])
        steps = F.sequence(F.lit(1), F.lit(horizon))
        forecasts = F.transform(
            steps,
            lambda h: acc["l"] + h.cast("double") * acc["b"] + F.element_at(seasons, F.pmod(h - 1, F.lit(m)) + 1),
        )
        return F.struct(
            acc["sse"].alias("sse"),
            acc["l"].alias("level"),
            acc["b"].alias("trend"),
            forecasts.alias("forecasts"),
        )

    return F.aggregate(y, F.struct(*start), lambda acc, yt: F.struct(*step(acc, yt)), finish)


def holt_winters_expectations(y: Column, alpha: Column, beta: Column, gamma: Column, m: int = SEASON) -> Column:
    """What the model at given weights expected of every point one step before: an array as long as ``y``."""
    start, step = _holt_winters_steps(y, alpha, beta, gamma, m)
    none = F.array().cast("array<double>").alias("expected")

    def keep(acc, yt):
        expected = F.array_append(acc["expected"], acc["l"] + acc["b"] + acc["s0"])
        return F.struct(*step(acc, yt), expected.alias("expected"))

    return F.aggregate(y, F.struct(*start, none), keep, lambda acc: acc["expected"])


def holt_linear_fold(y: Column, alpha: float = 0.8, beta: float = 0.2) -> Column:
    """Holt's linear trend started from the first two points: struct(sse, forecast)."""
    a = F.lit(alpha)
    b = F.lit(beta)
    start = F.struct(
        F.element_at(y, 1).alias("l"),
        (F.element_at(y, 2) - F.element_at(y, 1)).alias("b"),
        F.lit(0.0).cast("double").alias("sse"),
    )

    def step(acc, yt):
        f = acc["l"] + acc["b"]
        e = yt - f
        level = a * yt + (1 - a) * f
        trend = b * (level - acc["l"]) + (1 - b) * acc["b"]
        return F.struct(level.alias("l"), trend.alias("b"), (acc["sse"] + e * e).alias("sse"))

    return F.aggregate(
        y,
        start,
        step,
        lambda acc: F.struct(acc["sse"].alias("sse"), (acc["l"] + acc["b"]).alias("forecast")),
    )


def holt_linear_least_squares_fold(y: Column, alpha: float = 0.8, beta: float = 0.2) -> Column:
    """Holt's linear trend with least-squares start values: struct(level0, trend0, sse, forecast).

    Every level and trend is an affine function ``c + p * l0 + q * b0`` of the
    unknown start values, so the fold carries the three coefficients of the
    level and of the trend and accumulates the normal equations of the
    one-step errors; the finish solves the 2x2 system exactly.  When the
    system is singular the start values fall back to the first two points.
    """
    a = F.lit(alpha)
    b = F.lit(beta)
    zero = F.lit(0.0).cast("double")
    one = F.lit(1.0).cast("double")
    start = F.struct(
        zero.alias("cl"), one.alias("pl"), zero.alias("ql"),
        zero.alias("cb"), zero.alias("pb"), one.alias("qb"),
        zero.alias("spp"), zero.alias("spq"), zero.alias("sqq"),
        zero.alias("spr"), zero.alias("sqr"), zero.alias("srr"),
    )

    def step(acc, yt):
        cf = acc["cl"] + acc["cb"]
        pf = acc["pl"] + acc["pb"]
        qf = acc["ql"] + acc["qb"]
        r = yt - cf
        cl = a * yt + (1 - a) * cf
        pl = (1 - a) * pf
        ql = (1 - a) * qf
        return F.struct(
            cl.alias("cl"), pl.alias("pl"), ql.alias("ql"),
            (b * (cl - acc["cl"]) + (1 - b) * acc["cb"]).alias("cb"),
            (b * (pl - acc["pl"]) + (1 - b) * acc["pb"]).alias("pb"),
            (b * (ql - acc["ql"]) + (1 - b) * acc["qb"]).alias("qb"),
            (acc["spp"] + pf * pf).alias("spp"),
            (acc["spq"] + pf * qf).alias("spq"),
            (acc["sqq"] + qf * qf).alias("sqq"),
            (acc["spr"] + pf * r).alias("spr"),
            (acc["sqr"] + qf * r).alias("sqr"),
            (acc["srr"] + r * r).alias("srr"),
        )

    def finish(acc):
        det = acc["spp"] * acc["sqq"] - acc["spq"] * acc["spq"]
        scale = acc["spp"] * acc["sqq"]
        solvable = F.abs(det) > F.lit(1e-12) * F.greatest(scale, F.lit(1e-300))
        y1 = F.element_at(y, 1)
        y2 = F.coalesce(F.element_at(y, 2), y1)
        l0 = F.when(solvable, (acc["spr"] * acc["sqq"] - acc["spq"] * acc["sqr"]) / det).otherwise(y1)
        b0 = F.when(solvable, (acc["spp"] * acc["sqr"] - acc["spq"] * acc["spr"]) / det).otherwise(y2 - y1)
        sse = (
            acc["srr"] - 2 * l0 * acc["spr"] - 2 * b0 * acc["sqr"]
            + l0 * l0 * acc["spp"] + 2 * l0 * b0 * acc["spq"] + b0 * b0 * acc["sqq"]
        )
        forecast = (acc["cl"] + acc["cb"]) + (acc["pl"] + acc["pb"]) * l0 + (acc["ql"] + acc["qb"]) * b0
        return F.struct(
            l0.alias("level0"), b0.alias("trend0"), F.greatest(sse, F.lit(0.0)).alias("sse"), forecast.alias("forecast")
        )

    return F.aggregate(y, start, step, finish)


def grid_column(grid: Sequence[tuple[float, float, float]]) -> Column:
    """The candidate grid as a literal ``array<struct<alpha,beta,gamma>>``."""
    return F.array(
        *[
            F.struct(F.lit(float(a)).alias("alpha"), F.lit(float(b)).alias("beta"), F.lit(float(g)).alias("gamma"))
            for a, b, g in grid
        ]
    )


def spread(df: DataFrame, rows_hint: int, cols: Sequence[str]) -> DataFrame:
    """Spread fold inputs over the cluster's task slots.

    A handful of series times the grid is tiny in bytes but heavy in CPU, so
    the partition count is set explicitly (adaptive execution keeps a
    requested count and does not merge these partitions back).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    n = max(1, min(rows_hint, slots))
    return df.repartition(n, *cols)


def fit_holt_winters(series: DataFrame, keys: Sequence[str], grid: Sequence[tuple[float, float, float]] | None = None, m: int = SEASON, horizon: int = HORIZON, expected_series: int = 1) -> DataFrame:
    """Choose Holt-Winters weights per series from a grid by least SSE.

    ``series`` has the key columns and ``y`` (array<double>, at least 2m
    points).  Each series fans out to the candidate grid, every candidate is
    folded, and a partial ``min`` over ``(sse, alpha, beta, gamma)`` picks the
    best, ties going to the smaller alpha, then beta, then gamma.  Returns the
    keys, alpha, beta, gamma, sse, n_points, candidates and forecasts.
    """
    grid = list(default_grid() if grid is None else grid)
    keys = list(keys)
    fanned = series.select(*keys, "y", F.explode(grid_column(grid)).alias("w")).select(
        *keys, "y", "w.alpha", "w.beta", "w.gamma"
    )
    fanned = spread(fanned, expected_series * len(grid), [*keys, "alpha", "beta", "gamma"])
    fitted = fanned.select(
        *keys,
        "alpha",
        "beta",
        "gamma",
        F.size("y").alias("n_points"),
        holt_winters_fold(F.col("y"), F.col("alpha"), F.col("beta"), F.col("gamma"), m, horizon).alias("fit"),
    )
    best = fitted.groupBy(*keys).agg(
        F.min(
            F.struct(
                F.col("fit.sse").alias("sse"),
                "alpha",
                "beta",
                "gamma",
                "n_points",
                F.col("fit.forecasts").alias("forecasts"),
            )
        ).alias("best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        *keys,
        F.col("best.alpha").alias("alpha"),
        F.col("best.beta").alias("beta"),
        F.col("best.gamma").alias("gamma"),
        F.col("best.sse").alias("sse"),
        F.col("best.n_points").cast("int").alias("n_points"),
        F.col("candidates").cast("int").alias("candidates"),
        F.col("best.forecasts").alias("forecasts"),
    )


def _moves(reach: int = 2) -> Column:
    """Moves of the local search: every combination of -reach..reach steps per weight."""
    span = range(-reach, reach + 1)
    return F.array(
        *[
            F.struct(F.lit(da).alias("da"), F.lit(db).alias("db"), F.lit(dg).alias("dg"))
            for da in span
            for db in span
            for dg in span
        ]
    )


def tune_holt_winters(fitted: DataFrame, series: DataFrame, keys: Sequence[str], rounds: int = 8, first_step: float = 0.05, m: int = SEASON, horizon: int = HORIZON, expected_series: int = 1) -> DataFrame:
    """Refine grid weights by a zooming local search over the continuous box.

    Starting from each series' best grid candidate, every round evaluates a
    5 x 5 x 5 lattice of weights around the current point at the current
    step (alpha in [0, 1], 0 <= beta <= alpha, 0 <= gamma <= 1 - alpha), moves
    to the best one when it lowers the SSE, and halves the step.  The current
    point is always a candidate, so the SSE never rises above the grid's
    best.  The lineage is cut every few rounds so the plan stays small.
    """
    keys = list(keys)
    moves = _moves()
    n_moves = 125
    state = fitted.select(*keys, "alpha", "beta", "gamma", "sse").join(series.select(*keys, "y"), keys).withColumn(
        "step", F.lit(first_step)
    )
    for i in range(rounds):
        moved = state.select(
            *keys, "y", "step", F.struct("sse", "alpha", "beta", "gamma").alias("cur"), F.explode(moves).alias("mv")
        ).select(
            *keys,
            "y",
            "step",
            "cur",
            (F.col("cur.alpha") + F.col("mv.da") * F.col("step")).alias("ca"),
            (F.col("cur.beta") + F.col("mv.db") * F.col("step")).alias("cb"),
            (F.col("cur.gamma") + F.col("mv.dg") * F.col("step")).alias("cg"),
        )
        feasible = moved.filter(
            (F.col("ca") >= 0) & (F.col("ca") <= 1) & (F.col("cb") >= 0) & (F.col("cb") <= F.col("ca"))
            & (F.col("cg") >= 0) & (F.col("cg") <= 1 - F.col("ca"))
        )
        feasible = spread(feasible, expected_series * n_moves, [*keys, "ca", "cb", "cg"])
        scored = feasible.select(
            *keys, "y", "step", "cur", "ca", "cb", "cg",
            holt_winters_fold(F.col("y"), F.col("ca"), F.col("cb"), F.col("cg"), m, horizon)["sse"].alias("csse"),
        )
        best = scored.groupBy(*keys).agg(
            F.min(F.struct(F.col("csse").alias("sse"), F.col("ca").alias("alpha"), F.col("cb").alias("beta"), F.col("cg").alias("gamma"))).alias("nb"),
            F.first("cur").alias("cur"),
            F.first("y").alias("y"),
            F.first("step").alias("step"),
        )
        improved = F.col("nb.sse") < F.col("cur.sse")
        state = best.select(
            *keys,
            "y",
            F.when(improved, F.col("nb.alpha")).otherwise(F.col("cur.alpha")).alias("alpha"),
            F.when(improved, F.col("nb.beta")).otherwise(F.col("cur.beta")).alias("beta"),
            F.when(improved, F.col("nb.gamma")).otherwise(F.col("cur.gamma")).alias("gamma"),
            F.when(improved, F.col("nb.sse")).otherwise(F.col("cur.sse")).alias("sse"),
            (F.col("step") / 2).alias("step"),
        )
        if (i + 1) % 4 == 0 and i + 1 < rounds:
            state = freeze(state)
    final = state.select(
        *keys,
        "alpha",
        "beta",
        "gamma",
        holt_winters_fold(F.col("y"), F.col("alpha"), F.col("beta"), F.col("gamma"), m, horizon).alias("fit"),
    )
    return final.select(*keys, "alpha", "beta", "gamma", F.col("fit.sse").alias("sse"), F.col("fit.forecasts").alias("forecasts"))
