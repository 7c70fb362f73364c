"""Expected results as SQL (DuckDB dialect): what each job returns.

Each constant is one SELECT over the tables ``invoice_drops``, ``products``,
``sales_history``, ``inventory`` and ``stock_counts`` registered as views under those names.
The test suite runs them in DuckDB and compares the jobs' results with them.
They restate the rules independently of the Spark code: the same feed
typing, keep-first order, date rule and grouping semantics.
"""

from __future__ import annotations

from shelfcast.plans.star import DIMENSIONS
from shelfcast.schema import FEED_COLUMNS, FEED_DECIMAL_COLUMNS, FEED_DOUBLE_COLUMNS, MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"


def _typed(col: str) -> str:
    missing = f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"
    if col in FEED_DECIMAL_COLUMNS:
        return f"CASE WHEN regexp_full_match({missing}, {_NUMBER}) THEN TRY_CAST({missing} AS DECIMAL(18,4)) END AS {col}"
    if col in FEED_DOUBLE_COLUMNS:
        return f"CASE WHEN regexp_full_match({missing}, {_NUMBER}) THEN TRY_CAST({missing} AS DOUBLE) END AS {col}"
    return f"{missing} AS {col}"


def valid_date(col: str) -> str:
    parsed = f"try_strptime({col}, '%m/%d/%Y')"
    return (
        f"(regexp_full_match(coalesce({col}, ''), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND {parsed} IS NOT NULL AND year({parsed}) >= 1)"
    )


def parsed_date(col: str) -> str:
    return f"CASE WHEN {valid_date(col)} THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"


# The feed with missing tokens nulled and numbers typed, as csv_scan reads it.
TYPED_FEED_CTE = "typed AS (SELECT drop_id, line_no, arrived_at, " + ", ".join(_typed(c) for c in FEED_COLUMNS) + " FROM invoice_drops)"

FIRST_ROWS_CTE = (
    "firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY invoice_id ORDER BY arrived_at, drop_id, line_no) AS rn FROM typed) WHERE rn = 1)"
)

_PRODUCT_SELECT = (
    "coalesce(invoice_id, 'Unknown') AS invoice_id, branch, city, customer_type, gender, product_line, "
    "unit_price, quantity, tax_5_percent AS tax, total, " + parsed_date("date") + " AS sale_date, time, payment, cogs, "
    "gross_margin_percentage, gross_income, rating"
)

CLEANED_CTE = (
    f"cleaned AS (SELECT drop_id, line_no, arrived_at, {_PRODUCT_SELECT} FROM firsts "
    f"WHERE {valid_date('date')} AND unit_price >= 0 AND quantity >= 0)"
)

_CLEAN_COLUMNS = (
    "invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax, total, "
    "sale_date, time, payment, cogs, gross_margin_percentage, gross_income, rating"
)

CSV_SCAN_SQL = f"WITH {TYPED_FEED_CTE} SELECT * FROM typed"

DEDUPE_KEEP_FIRST_SQL = f"WITH {TYPED_FEED_CTE}, {FIRST_ROWS_CTE} SELECT invoice_id, drop_id, line_no FROM firsts"

CLEAN_SALES_SQL = f"WITH {TYPED_FEED_CTE}, {FIRST_ROWS_CTE}, {CLEANED_CTE} SELECT {_CLEAN_COLUMNS} FROM cleaned"

PREVIEW_SQL = (
    f"WITH {TYPED_FEED_CTE}, {FIRST_ROWS_CTE}, {CLEANED_CTE} "
    "SELECT CAST(row_number() OVER (ORDER BY arrived_at, drop_id, line_no) AS INTEGER) AS row_no, invoice_id, sale_date "
    "FROM cleaned ORDER BY arrived_at, drop_id, line_no LIMIT 5"
)

INVALID_DATE_ROWS_SQL = (
    f"WITH {TYPED_FEED_CTE}, {FIRST_ROWS_CTE} "
    f"SELECT drop_id, line_no, invoice_id, date AS date_text FROM firsts WHERE NOT {valid_date('date')}"
)

DATE_VALIDITY_COUNTS_SQL = (
    f"WITH {TYPED_FEED_CTE} SELECT count(*) AS lines, count(*) FILTER (WHERE {valid_date('date')}) AS valid_dates, "
    f"count(*) FILTER (WHERE NOT {valid_date('date')}) AS invalid_dates FROM typed"
)

PARSE_US_DATE_SQL = f"SELECT drop_id, line_no, date AS date_text, {parsed_date('date')} AS sale_date FROM invoice_drops"

FILL_MISSING_ID_SQL = f"WITH {TYPED_FEED_CTE} SELECT drop_id, line_no, coalesce(invoice_id, 'Unknown') AS invoice_id FROM typed"

NON_NEGATIVE_FILTER_SQL = (
    f"WITH {TYPED_FEED_CTE} SELECT drop_id, line_no, invoice_id, unit_price, quantity FROM typed "
    "WHERE unit_price >= 0 AND quantity >= 0"
)

STANDARDIZE_COLUMNS_SQL = "SELECT * RENAME (tax_5_percent AS tax, date AS sale_date) FROM invoice_drops"

REQUIRE_COLUMNS_SQL = "SELECT * FROM invoice_drops"

ISO_TEMPORALS_SQL = (
    "SELECT drop_id, line_no, CASE WHEN microsecond(arrived_at) % 1000000 = 0 "
    "THEN strftime(timezone('UTC', arrived_at), '%Y-%m-%dT%H:%M:%S') "
    "ELSE strftime(timezone('UTC', arrived_at), '%Y-%m-%dT%H:%M:%S.%f') END AS arrived_at FROM invoice_drops"
)

_REASON = (
    f"CASE WHEN NOT {valid_date('date')} THEN 'invalid_date' "
    "WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_unit_price' "
    "WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity' END"
)

# Lines are numbered among their stored copies so that one copy of a first
# line is kept and the others are duplicates.
QUARANTINE_REJECTED_ROWS_SQL = (
    f"WITH {TYPED_FEED_CTE}, numbered AS (SELECT *, row_number() OVER (PARTITION BY invoice_id "
    "ORDER BY arrived_at, drop_id, line_no) AS rn FROM typed) "
    f"SELECT drop_id, line_no, invoice_id, CASE WHEN rn > 1 THEN 'duplicate' ELSE {_REASON} END AS reason "
    f"FROM numbered WHERE rn > 1 OR ({_REASON}) IS NOT NULL"
)

CLEAN_AUDIT_COUNTS_SQL = (
    f"WITH {TYPED_FEED_CTE}, {FIRST_ROWS_CTE}, r AS (SELECT invoice_id, {_REASON} AS reason FROM firsts) "
    "SELECT (SELECT count(*) FROM typed) AS lines, "
    "(SELECT count(*) FROM typed) - (SELECT count(*) FROM firsts) AS duplicates, "
    "count(*) FILTER (WHERE reason = 'invalid_date') AS invalid_dates, "
    "count(*) FILTER (WHERE reason = 'bad_unit_price') AS bad_unit_price, "
    "count(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity, "
    "count(*) FILTER (WHERE reason IS NULL) AS kept, "
    "count(*) FILTER (WHERE reason IS NULL AND invoice_id IS NULL) AS unknown_ids FROM r"
)

DUPLICATE_INVOICE_REPORT_SQL = (
    f"WITH {TYPED_FEED_CTE} SELECT invoice_id, count(*) AS lines, "
    "count(DISTINCT struct_pack(" + ", ".join(f"{c} := {c}" for c in FEED_COLUMNS) + ")) AS versions, "
    "arg_min(drop_id, (arrived_at, drop_id, line_no)) AS first_drop_id, max(arrived_at) AS last_arrived_at "
    "FROM typed GROUP BY invoice_id HAVING count(*) >= 2"
)

NEW_ROWS_ANTI_JOIN_SQL = (
    f"WITH {TYPED_FEED_CTE}, {FIRST_ROWS_CTE}, {CLEANED_CTE} SELECT {_CLEAN_COLUMNS} FROM cleaned c "
    "WHERE NOT EXISTS (SELECT 1 FROM sales_history s WHERE s.invoice_id IS NOT DISTINCT FROM c.invoice_id "
    "AND s.sale_date IS NOT DISTINCT FROM c.sale_date)"
)

DAILY_SALES_SQL = (
    "SELECT sale_date, CAST(sum(total_sale) AS DECIMAL(28,4)) AS total_sales FROM sales_history "
    "WHERE sale_date IS NOT NULL AND total_sale IS NOT NULL GROUP BY sale_date"
)

DAILY_SALES_BY_BRANCH_SQL = (
    "SELECT branch, sale_date, CAST(sum(total_sale) AS DECIMAL(28,4)) AS total_sales, count(*) AS row_count "
    "FROM sales_history WHERE sale_date IS NOT NULL GROUP BY branch, sale_date"
)

DAILY_PRODUCT_QUANTITY_SQL = (
    "SELECT product_name, restock_date, CAST(coalesce(sum(stock_quantity), 0) AS DECIMAL(28,4)) AS quantity "
    "FROM inventory WHERE product_name IS NOT NULL AND restock_date IS NOT NULL GROUP BY product_name, restock_date"
)

DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT product_name FROM inventory WHERE product_name IS NOT NULL"

LAST_OBSERVED_DATE_SQL = (
    "SELECT product_name, max(restock_date) AS last_date FROM inventory "
    "WHERE product_name IS NOT NULL AND restock_date IS NOT NULL GROUP BY product_name"
)

NEXT_MONTH_SQL = (
    "SELECT product_name, max(restock_date) AS last_date, CAST(max(restock_date) + INTERVAL 1 MONTH AS DATE) AS next_month "
    "FROM inventory WHERE product_name IS NOT NULL AND restock_date IS NOT NULL GROUP BY product_name"
)

MIN_LENGTH_SERIES_SQL = (
    "SELECT product_name, count(DISTINCT restock_date) AS observed_days, "
    "CAST(max(restock_date) - min(restock_date) + 1 AS BIGINT) AS dense_days, "
    "max(restock_date) - min(restock_date) + 1 >= 2 AS kept FROM inventory "
    "WHERE product_name IS NOT NULL AND restock_date IS NOT NULL GROUP BY product_name"
)

DENSIFY_DAILY_SQL = (
    "WITH d AS (" + DAILY_PRODUCT_QUANTITY_SQL + "), r AS (SELECT product_name, min(restock_date) AS lo, "
    "max(restock_date) AS hi FROM d GROUP BY product_name), cal AS (SELECT product_name, "
    "CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS demand_date FROM r) "
    "SELECT cal.product_name, cal.demand_date, d.quantity FROM cal LEFT JOIN d "
    "ON d.product_name = cal.product_name AND d.restock_date = cal.demand_date"
)

FORECAST_STATUS_SQL = (
    "WITH s AS (SELECT count(DISTINCT sale_date) AS n FROM sales_history WHERE sale_date IS NOT NULL AND total_sale IS NOT NULL), "
    "p AS (SELECT product_name, count(DISTINCT restock_date) AS obs, max(restock_date) - min(restock_date) + 1 AS dense "
    "FROM inventory WHERE product_name IS NOT NULL AND restock_date IS NOT NULL GROUP BY product_name) "
    "SELECT 'sales' AS kind, CAST(NULL AS VARCHAR) AS product_name, CAST(n AS BIGINT) AS points, "
    "CASE WHEN n < 24 THEN 'too_short' ELSE 'ok' END AS status FROM s WHERE n > 0 "
    "UNION ALL SELECT 'product', product_name, CAST(dense AS BIGINT), CASE WHEN dense < 2 THEN 'too_short' "
    "WHEN obs < dense THEN 'has_gaps' ELSE 'ok' END FROM p"
)

COERCE_DATE_SQL = "SELECT invoice_id, TRY_CAST(sale_date AS DATE) AS sale_date FROM sales_history"

STRICT_DATE_SQL = "SELECT invoice_id, CAST(restock_date AS DATE) AS restock_date FROM inventory"

FORMAT_DATE_SQL = (
    "SELECT DISTINCT sale_date, strftime(sale_date, '%Y-%m-%d') AS sale_date_text FROM sales_history WHERE sale_date IS NOT NULL"
)

MONTH_END_CALENDAR_SQL = (
    "WITH l AS (SELECT max(sale_date) AS last FROM sales_history), s AS (SELECT unnest(range(1, 13)) AS step) "
    "SELECT CAST(step AS INTEGER) AS step, CAST(last_day(CAST(date_trunc('month', last) AS DATE) + to_months(CAST(step - 1 AS INTEGER))) AS DATE) "
    "AS forecast_month FROM l, s WHERE last IS NOT NULL"
)

PROJECTED_SCAN_SQL = "SELECT invoice_id, sale_date FROM sales_history"

TABLE_SCAN_SQL = "SELECT * FROM products"

REQUIRE_ROWS_SQL = "SELECT * FROM sales_history"

DROP_MISSING_SQL = "SELECT * FROM sales_history WHERE sale_date IS NOT NULL AND total_sale IS NOT NULL"

SALES_PROJECTION_SQL = (
    "SELECT invoice_id, sale_date, quantity AS quantity_sold, total AS total_sale, branch, payment AS payment_method, "
    "city, customer_type FROM products"
)

INVENTORY_PROJECTION_SQL = (
    "SELECT invoice_id, quantity AS stock_quantity, sale_date AS restock_date, product_line AS product_name, quantity FROM products"
)

STACK_TABLES_SQL = (
    "SELECT 'products' AS source_table, invoice_id, branch, city, customer_type, gender, product_line, unit_price, "
    "quantity, tax, total, sale_date, time, payment, cogs, gross_margin_percentage, gross_income, rating, "
    "NULL::DECIMAL(18,4) AS quantity_sold, NULL::DECIMAL(18,4) AS total_sale, NULL::VARCHAR AS payment_method, "
    "NULL::DECIMAL(18,4) AS stock_quantity, NULL::DATE AS restock_date, NULL::VARCHAR AS product_name FROM products "
    "UNION ALL SELECT 'sales_history', invoice_id, branch, city, customer_type, NULL, NULL, NULL, NULL, NULL, NULL, "
    "sale_date, NULL, NULL, NULL, NULL, NULL, NULL, quantity_sold, total_sale, payment_method, NULL, NULL, NULL "
    "FROM sales_history UNION ALL SELECT 'inventory', invoice_id, NULL, NULL, NULL, NULL, NULL, NULL, quantity, NULL, "
    "NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, stock_quantity, restock_date, product_name "
    "FROM inventory"
)

SALES_DRILLDOWN_SQL = (
    "SELECT CAST(GROUPING(city, branch, product_line, month_start) AS INTEGER) AS grouping_id, city, branch, "
    "product_line, month_start, CAST(sum(total) AS DECIMAL(28,4)) AS revenue, CAST(sum(quantity) AS DECIMAL(28,4)) AS units, "
    "count(DISTINCT invoice_id) AS invoices FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month_start "
    "FROM products) GROUP BY CUBE (city, branch, product_line, month_start)"
)

PRODUCT_INSIGHTS_SQL = (
    "SELECT product_line, CAST(sum(total) AS DECIMAL(28,4)) AS revenue, CAST(sum(quantity) AS DECIMAL(28,4)) AS units, "
    "CAST(sum(gross_income) AS DECIMAL(28,4)) AS gross_income, avg(rating) AS mean_rating, "
    "count(DISTINCT invoice_id) AS invoices FROM products GROUP BY product_line"
)

INVOICE_BRANCH_CTE = (
    "ib AS (SELECT invoice_id, CASE WHEN count(*) = count(branch) AND min(branch) = max(branch) THEN min(branch) END "
    "AS branch FROM sales_history GROUP BY invoice_id)"
)

STOCK_LEVELS_SQL = (
    f"WITH {INVOICE_BRANCH_CTE} SELECT ib.branch, i.product_name, CAST(date_trunc('month', i.restock_date) AS DATE) "
    "AS month_start, CAST(coalesce(sum(i.stock_quantity), 0) AS DECIMAL(28,4)) AS quantity, count(*) AS row_count "
    "FROM inventory i LEFT JOIN ib ON ib.invoice_id = i.invoice_id WHERE i.restock_date IS NOT NULL "
    "GROUP BY ib.branch, i.product_name, CAST(date_trunc('month', i.restock_date) AS DATE)"
)

BASE_TABLE_CONSISTENCY_SQL = (
    "WITH p AS (SELECT DISTINCT invoice_id FROM products), s AS (SELECT DISTINCT invoice_id FROM sales_history), "
    "i AS (SELECT DISTINCT invoice_id FROM inventory), a AS (SELECT invoice_id FROM p UNION SELECT invoice_id FROM s "
    "UNION SELECT invoice_id FROM i) SELECT a.invoice_id, a.invoice_id IN (SELECT invoice_id FROM p) AS in_products, "
    "a.invoice_id IN (SELECT invoice_id FROM s) AS in_sales, a.invoice_id IN (SELECT invoice_id FROM i) AS in_inventory "
    "FROM a WHERE a.invoice_id IS NOT NULL AND NOT (a.invoice_id IN (SELECT invoice_id FROM p) "
    "AND a.invoice_id IN (SELECT invoice_id FROM s) AND a.invoice_id IN (SELECT invoice_id FROM i))"
)

BRANCH_PAYMENT_MIX_SQL = (
    "WITH r AS (SELECT branch, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, payment_method, "
    "sum(total_sale) AS revenue FROM sales_history WHERE total_sale IS NOT NULL GROUP BY ALL) "
    "SELECT branch, month_start, payment_method, CAST(revenue AS DECIMAL(28,4)) AS revenue, "
    "CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY branch, month_start) AS DOUBLE), 0) AS share FROM r"
)

# Every spelling of a dimension's names, its member (lower case, no outer spaces) and the member's most frequent spelling.
PUBLISH_STAR_SCHEMA_SQL = (
    "WITH s AS (" + " UNION ALL ".join(f"SELECT '{name}' AS dimension, trim({name}, ' ') AS spelling, total FROM products" for name in DIMENSIONS) + "), "
    "k AS (SELECT *, CASE WHEN coalesce(spelling, '') = '' THEN 'unknown' ELSE lower(spelling) END AS key FROM s), "
    "n AS (SELECT dimension, key, CASE WHEN key = 'unknown' THEN 'Unknown' ELSE spelling END AS member FROM k GROUP BY dimension, key, spelling "
    "QUALIFY row_number() OVER (PARTITION BY dimension, key ORDER BY count(*) DESC, spelling) = 1) "
    "SELECT dimension, member, count(*) AS fact_rows, CAST(coalesce(sum(total), 0) AS DECIMAL(28,4)) AS revenue "
    "FROM k JOIN n USING (dimension, key) GROUP BY dimension, member"
)

# Job name -> SQL of its expected result, for every job whose result SQL can state exactly.
# For every month, the newest count of each bay up to its end.
STOCK_MOVEMENT_SQL = (
    "WITH c AS (SELECT DISTINCT * FROM stock_counts WHERE branch IS NOT NULL AND product_name IS NOT NULL AND quantity_on_hand IS NOT NULL), "
    "m AS (SELECT branch, product_name, CAST(unnest(generate_series(date_trunc('month', min(counted_on)), "
    "(SELECT date_trunc('month', max(counted_on)) FROM c), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM c GROUP BY branch, product_name), "
    "b AS (SELECT m.*, c.bay, arg_max(c.quantity_on_hand, (c.counted_on, c.count_id)) AS quantity FROM m JOIN c USING (branch, product_name) "
    "WHERE c.counted_on < m.month_start + INTERVAL 1 MONTH GROUP BY ALL), "
    "s AS (SELECT branch, product_name, month_start, sum(quantity) AS closing FROM b GROUP BY ALL), "
    f"l AS ({STOCK_LEVELS_SQL}), "
    "r AS (SELECT s.*, coalesce(l.quantity, 0) AS sold, lag(closing) OVER (PARTITION BY branch, product_name ORDER BY month_start) AS opening "
    "FROM s LEFT JOIN l USING (branch, product_name, month_start)) "
    "SELECT branch, product_name, month_start, CAST(opening AS DECIMAL(28,4)) AS opening_stock, CAST(sold AS DECIMAL(28,4)) AS sold, "
    "CAST(closing - opening + sold AS DECIMAL(28,4)) AS received, CAST(closing AS DECIMAL(28,4)) AS closing_stock FROM r"
)

EXPECTED_SQL = {
    "csv_scan": CSV_SCAN_SQL,
    "dedupe_keep_first": DEDUPE_KEEP_FIRST_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "preview": PREVIEW_SQL,
    "invalid_date_rows": INVALID_DATE_ROWS_SQL,
    "date_validity_counts": DATE_VALIDITY_COUNTS_SQL,
    "parse_us_date": PARSE_US_DATE_SQL,
    "fill_missing_id": FILL_MISSING_ID_SQL,
    "non_negative_filter": NON_NEGATIVE_FILTER_SQL,
    "standardize_columns": STANDARDIZE_COLUMNS_SQL,
    "require_columns": REQUIRE_COLUMNS_SQL,
    "iso_temporals": ISO_TEMPORALS_SQL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
    "clean_audit_counts": CLEAN_AUDIT_COUNTS_SQL,
    "duplicate_invoice_report": DUPLICATE_INVOICE_REPORT_SQL,
    "new_rows_anti_join": NEW_ROWS_ANTI_JOIN_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "daily_sales_by_branch": DAILY_SALES_BY_BRANCH_SQL,
    "daily_product_quantity": DAILY_PRODUCT_QUANTITY_SQL,
    "distinct_products": DISTINCT_PRODUCTS_SQL,
    "last_observed_date": LAST_OBSERVED_DATE_SQL,
    "next_month": NEXT_MONTH_SQL,
    "min_length_series": MIN_LENGTH_SERIES_SQL,
    "densify_daily": DENSIFY_DAILY_SQL,
    "forecast_status": FORECAST_STATUS_SQL,
    "coerce_date": COERCE_DATE_SQL,
    "strict_date": STRICT_DATE_SQL,
    "format_date": FORMAT_DATE_SQL,
    "month_end_calendar": MONTH_END_CALENDAR_SQL,
    "projected_scan": PROJECTED_SCAN_SQL,
    "table_scan": TABLE_SCAN_SQL,
    "require_rows": REQUIRE_ROWS_SQL,
    "drop_missing": DROP_MISSING_SQL,
    "sales_projection": SALES_PROJECTION_SQL,
    "inventory_projection": INVENTORY_PROJECTION_SQL,
    "sales_drilldown": SALES_DRILLDOWN_SQL,
    "product_insights": PRODUCT_INSIGHTS_SQL,
    "stock_levels": STOCK_LEVELS_SQL,
    "base_table_consistency": BASE_TABLE_CONSISTENCY_SQL,
    "branch_payment_mix": BRANCH_PAYMENT_MIX_SQL,
    "stock_movement": STOCK_MOVEMENT_SQL,
    "publish_star_schema": PUBLISH_STAR_SCHEMA_SQL,
}
