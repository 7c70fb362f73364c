"""Randomised properties of cleaning and of the multi-file load plan.

The feeds are generated at random for the tests: invented ids, values and
dirt (missing tokens, bad dates, negative or non-numeric numbers, repeats).
"""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from feeds import feed_frame
from shelfcast.operators import cleaning as C
from shelfcast.plans.clean import clean_sales
from shelfcast.schema import INVENTORY_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from shelfcast.sources.feed import type_feed
from shelfcast.sources.store import TableStore

T0 = dt.datetime(2024, 3, 1, 6, 0, 0)
IDS = ["IV01-1", "IV01-2", "IV01-3", "iv01-3", "IV01-4 ", "NA", ""]
DATES = ["3/1/2024", "03/02/2024", "3/3/2024", "2/30/2024", "2024-03-04", " 3/5/2024", "null"]
PRICES = ["10.5", "0", "-3", "$4.00", "4,5", "", "7"]
QUANTITIES = ["1", "2.5", "0", "-1", "N/A", "3"]


def _line(rng):
    return [
        rng.choice(IDS), "S001", "Ashcombe", "Member", "Female", rng.choice(["Bakery", "Toys", "bakery"]),
        rng.choice(PRICES), rng.choice(QUANTITIES), "1.0", rng.choice(["12.0", "", "9.5"]), rng.choice(DATES),
        "10:00", "Cash", "10.0", "4.761904762", "1.0", "7.5",
    ]


def _files(rng, n_files):
    files = []
    for k in range(n_files):
        lines = [_line(rng) for _ in range(rng.randint(1, 6))]
        files.append((100 + k, T0 + dt.timedelta(hours=rng.choice([k, k, k + 1])), lines))
    return files


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_cleaning_accounts_for_every_line(spark, seed):
    rng = random.Random(seed)
    feed = feed_frame(spark, _files(rng, 3))
    copies = feed.sample(fraction=0.3, seed=seed)
    feed = feed.unionByName(copies)
    typed = type_feed(feed)
    kept = clean_sales(feed, check=False).rows.count()
    quarantined = C.quarantine_rejected_rows(typed).count()
    audit = C.clean_audit_counts(typed, C.keep_first(typed)).first()
    total = feed.count()
    assert kept + quarantined == total
    assert audit.lines == total and audit.kept == kept
    assert audit.duplicates + audit.invalid_dates + audit.bad_unit_price + audit.bad_quantity + audit.kept == total


def _store(spark, root, rows):
    store = TableStore(spark, root)
    store.seed("products", spark.createDataFrame([(i, None, None, None, None, None, None, None, None, None, d, None, None, None, None, None, None) for i, d in rows], PRODUCTS_SCHEMA))
    store.seed("sales_history", spark.createDataFrame([(i, d, None, None, None, None, None, None) for i, d in rows], SALES_SCHEMA))
    store.seed("inventory", spark.createDataFrame([(i, None, d, None, None) for i, d in rows], INVENTORY_SCHEMA))
    return store
