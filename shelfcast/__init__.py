"""shelfcast: retail sales and demand analytics on Spark.

The package cleans landed invoice files, loads new invoices into the
products, sales_history and inventory tables (in batch or as a stream),
forecasts daily revenue and per-product demand with exponential smoothing,
and builds drill-down reports and CSV exports.  Everything is expressed with
the DataFrame API so that Catalyst plans it and the work is partitioned
across the cluster.

Layout:

* ``schema``      column names, types and the constant lists the jobs share
* ``session``     session settings and the shared checkpoint folder
* ``functions``   column expressions: dates, numbers, ISO rendering
* ``sources``     the feed reader, the table store, CSV and JDBC sinks
* ``operators``   cleaning, series, smoothing models and reports
* ``plans``       the end-to-end jobs: clean, ingest, forecast, refresh
* ``streaming``   continuous ingest with Structured Streaming
* ``jobs``        one function per job that reads a folder of tables
"""

__version__ = "0.1.0"
