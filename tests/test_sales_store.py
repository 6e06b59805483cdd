"""The sales store kept by day: any split and order of merges, moves between days, pruned reads."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from encore.jobs import settlement
from encore.operators.ticketing import added_up
from encore.sources.raw import read_raw
from encore.sources.sales_store import SALES_COLUMNS, merge_sales, stored_sales
from encore.sources.validate import collapse_sales, typed
from tests.conftest import canon_rows

FEED = "sale_id long, show_id long, ticket_date date, ts timestamp, received_at timestamp, quantity int, channel string"


def contents(df):
    return canon_rows(map(tuple, df.select(*SALES_COLUMNS).collect()))


def files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{store}/sales") for f in names if f.endswith(".parquet")}


def test_store_is_the_same_however_the_feed_is_split(spark, odd_dir, tmp_path):
    feed = read_raw(spark, odd_dir, "ticket_sales")
    expected = contents(collapse_sales(typed(feed, "ticket_sales")))
    share = F.pmod(F.xxhash64(*feed.columns), F.lit(3))
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 1])):
        store = str(tmp_path / name)
        for k in order:
            merge_sales(feed.where(share == k), store)
        assert contents(stored_sales(spark, store)) == expected
        before = files(store)
        assert merge_sales(feed.where(share == 1), store).count() == 0  # merged already
        assert files(store) == before


def sale(sale_id, day, received, quantity=1):
    at = dt.datetime(2025, 3, day, 12)
    return (sale_id, 1, dt.date(2025, 3, 9), at, dt.datetime(2025, 4, received), quantity, "web")


def test_settlement_reads_only_its_days_and_gives_the_same_ledger(spark, odd_dir, tmp_path):
    store, month = str(tmp_path / "store"), {"start": "2025-05-01", "end": "2025-05-31"}
    merge_sales(read_raw(spark, odd_dir, "ticket_sales"), store)
    stored = settlement.settle_period(spark, odd_dir, **month, sales_dir=store)
    assert canon_rows(map(tuple, stored.collect())) == canon_rows(map(tuple, settlement.settle_period(spark, odd_dir, **month).collect()))
    plan = settlement.dynamic_price(spark, odd_dir, **month, sales_dir=store)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-05-01[^]]*<= 2025-05-31", plan)
    whole = settlement.price_at_sale(spark, odd_dir, sales_dir=store)
    assert canon_rows(map(tuple, whole.collect())) == canon_rows(map(tuple, settlement.price_at_sale(spark, odd_dir).collect()))


def sale(sale_id, day, received, quantity=1):
    at = dt.datetime(2025, 3, day, 12)
    return (sale_id, 1, dt.date(2025, 3, 9), at, dt.datetime(2025, 4, received), quantity, "web")


def test_settlement_reads_only_its_days_and_gives_the_same_ledger(spark, odd_dir, tmp_path):
    store, month = str(tmp_path / "store"), {"start": "2025-05-01", "end": "2025-05-31"}
    merge_sales(read_raw(spark, odd_dir, "ticket_sales"), store)
    stored = settlement.settle_period(spark, odd_dir, **month, sales_dir=store)
    assert canon_rows(map(tuple, stored.collect())) == canon_rows(map(tuple, settlement.settle_period(spark, odd_dir, **month).collect()))
    plan = settlement.dynamic_price(spark, odd_dir, **month, sales_dir=store)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-05-01[^]]*<= 2025-05-31", plan)
    whole = settlement.price_at_sale(spark, odd_dir, sales_dir=store)
    assert canon_rows(map(tuple, whole.collect())) == canon_rows(map(tuple, settlement.price_at_sale(spark, odd_dir).collect()))


SALES = "sale_id long, show_id long, ticket_date date, ts timestamp, received_at timestamp, quantity int, channel string"


def sale(sale_id, show, day, quantity, received=None):
    """A sale made up for the test."""
    at = dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")
    return sale_id, show, dt.date(2025, 3, 9), at, received or at, quantity, "phone"


def test_sales_are_dealt_before_copies_are_dropped(spark, capsys):
    rows = [sale(1, 1, "2025-03-01", 2), sale(1, 1, "2025-03-01", 2), sale(2, 1, "2025-03-01", 3)]
    first = collapse_sales(spark.createDataFrame(rows, FEED))
    assert sorted((r["sale_id"], r["quantity"]) for r in first.collect()) == [(1, 2), (2, 3)]
    capsys.readouterr()
    first.explain()
    # What stands below the exchange runs on whole files.
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[-1]


def test_sales_of_a_day_are_added_up_by_what_was_known(spark):
    early, late = (dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc) for d in (2, 9))
    rows = [
        sale(1, 1, "2025-03-01", 2, early), sale(2, 1, "2025-03-01", 3, early), sale(3, 1, "2025-03-01", -1, late),
        sale(4, 1, "2025-03-02", None), sale(5, 2, "2025-03-01", 7),
    ]
    known = F.col("received_at") < F.lit(dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc))
    sales = spark.createDataFrame(rows, FEED)
    totals = lambda df: sorted((r["show_id"], r["ts"].day, r["quantity"]) for r in df.collect())
    assert totals(added_up(sales)) == [(1, 1, 4), (1, 2, 0), (2, 1, 7)]
    assert totals(added_up(sales, known)) == [(1, 1, -1), (1, 1, 5), (1, 2, 0), (2, 1, 7)]
    assert totals(added_up(sales, known).where(known)) == [(1, 1, 5), (1, 2, 0), (2, 1, 7)]
