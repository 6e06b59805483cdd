"""Alerts on open days, and sales rushes, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

from encore.jobs import streams
from encore.sources.raw import read_raw
from encore.sources.schemas import RAW_SCHEMAS
from encore.sources.validate import collapse_sales
from tests.test_small_networks import write_network
from tests.test_streams import deliver, split_feed

D = dt.date


def test_alerts_are_raised_withdrawn_and_confirmed(spark, tmp_path):
    theatres = [(1, 100, 100.0, "A"), (2, 100, 1000.0, "B")]
    run = [(2, 1, 1, D(2025, 5, 1), D(2025, 5, 3), 0.0, 0.0, 80.0)]  # theatre 1 pays 80 a day
    data = write_network(spark, theatres, run, tickets=[(1, D(2025, 5, 9), 10.0)])
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.mkdir(feed)

    def told(n, *sales):
        """Alerts after a file of (id, day, tickets) is delivered; each call restarts the stream."""
        rows = [(i, 1, D(2025, 5, 9), dt.datetime(2025, 5, day, 20), dt.datetime(2025, 6, n), tickets, "web") for i, day, tickets in sales]
        file = f"{feed}/ticket_sales-{n}.parquet"
        spark.createDataFrame(rows, RAW_SCHEMAS["ticket_sales"]).toPandas().to_parquet(file, coerce_timestamps="us")
        os.utime(file, (1_700_000_000 + n,) * 2)
        found = streams.stream_overdraft_alerts(spark, data, "2025-05-01", "2025-05-31", feed_dir=feed, out_dir=out)
        return [(r["theatre_id"], r["day"].day, r["status"], float(r["balance"])) for r in found.where(f"batch_id = {n - 1}").collect()]

    assert told(1, (1, 2, 0)) == [(1, 2, "raised", -60.0)]  # 100 - 80 - 80
    assert told(2, (1, 2, 0)) == []  # delivered again
    assert told(3, (2, 1, 20)) == [(1, 2, "withdrawn", -60.0)]  # a late sale brings in 156
    assert told(4, (3, 3, -10)) == [(1, 3, "raised", -62.0)]  # a refund of 78 after the third fee
    assert told(5, (4, 4, 5)) == []
    assert told(6, (5, 8, 1)) == [(1, 3, "confirmed", -62.0)]


def rushes(sales, gap, least, closed):
    """Stretches by show among sales in order of time."""
    out, by_show = [], {}
    for r in sorted(sales, key=lambda r: r["ts"]):
        runs = by_show.setdefault(r["show_id"], [])
        if not runs or r["ts"] - runs[-1][-1]["ts"] > gap:
            runs.append([])
        runs[-1].append(r)
    for show, runs in by_show.items():
        for run in runs:
            tickets = sum(r["quantity"] or 0 for r in run)
            if tickets >= least and run[-1]["ts"] + gap < closed:
                out.append((show, run[0]["ts"], run[-1]["ts"], len(run), tickets))
    return sorted(out)


def test_rushes_equal_those_of_all_sales_at_once(spark, small_dir):
    sales = collapse_sales(read_raw(spark, small_dir, "ticket_sales")).collect()
    closed = max(r["ts"] for r in sales) - dt.timedelta(days=1)
    found = streams.stream_sales_rushes(spark, small_dir, gap="3 hours", min_tickets=8)
    expected = rushes(sales, dt.timedelta(hours=3), 8, closed)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 10


def test_rushes_across_a_restart(spark, small_dir, tmp_path):
    parts, feed, out = split_feed(small_dir, 3), str(tmp_path / "feed"), str(tmp_path / "out")
    os.mkdir(feed)
    settings = {"gap": "3 hours", "min_tickets": 8, "lateness": "30 days", "feed_dir": feed, "out_dir": out}  # nothing is too late
    deliver(parts[:1], feed)
    first = set(map(tuple, streams.stream_sales_rushes(spark, small_dir, **settings).collect()))
    deliver(parts, feed)
    found = list(map(tuple, streams.stream_sales_rushes(spark, small_dir, **settings).collect()))
    sales = collapse_sales(read_raw(spark, small_dir, "ticket_sales")).collect()
    closed = max(r["ts"] for r in sales) - dt.timedelta(days=30)
    assert first and first < set(found)
    assert sorted(found) == rushes(sales, dt.timedelta(hours=3), 8, closed)
