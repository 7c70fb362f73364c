"""Plan checks: work stays in the JVM, filters and projections reach the scan."""

import os

from shelfcast import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ["clean_sales", "forecast_sales", "forecast_inventory", "sales_drilldown", "stock_levels", "quarantine_rejected_rows"]:
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_projection_reaches_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.daily_sales(spark, tables))
    assert "ReadSchema: struct<sale_date:date,total_sale:decimal(18,4)>" in plan
    assert "IsNotNull(sale_date)" in plan


def test_keep_first_limits_before_shuffle(spark, data_root):
    plan = _plan(jobs.dedupe_keep_first(spark, os.path.join(data_root, "sf0.001")))
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_no_cross_products_anywhere(spark, data_root):
    import inspect

    tables = os.path.join(data_root, "sf0.001")
    skip = {"raw_feed", "typed_feed"}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in skip:
            continue
        plan = _plan(fn(spark, tables))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_partitioning_does_not_change_cleaning(spark, data_root):
    from shelfcast.plans.clean import clean_sales

    feed = jobs.raw_feed(spark, os.path.join(data_root, "sf0.001"))
    one = sorted(map(tuple, clean_sales(feed.coalesce(1)).rows.collect()), key=repr)
    many = sorted(map(tuple, clean_sales(feed.repartition(13)).rows.collect()), key=repr)
    assert one == many
