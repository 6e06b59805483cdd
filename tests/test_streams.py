"""Streaming jobs: equal to their batch forms on closed days, and across restarts.

A feed folder is built from a table's sales, split into files in arrival
order, so a stream can be stopped after some files and resumed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.jobs import audits, settlement, streams
from encore.plans.settlement import Settlement
from encore.sources.raw import read_raw
from encore.sources.tables import Tables
from encore.sources.validate import collapse_sales
from tests.conftest import duck_rows


def split_feed(data_dir: str, n_files: int) -> list[str]:
    """Write the sales as ``n_files`` files in arrival order; return their paths (not yet in a feed)."""
    table = pq.read_table(f"{data_dir}/ticket_sales.parquet")
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    staging = tempfile.mkdtemp(prefix="feed-parts-")
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(staging, f"ticket_sales-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def deliver(paths: list[str], feed_dir: str, first_mtime: int = 1_700_000_000) -> None:
    """Place files into the feed folder with increasing modification times."""
    for i, path in enumerate(paths):
        target = os.path.join(feed_dir, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            os.utime(target, (first_mtime + i, first_mtime + i))


def closed_day(data_dir: str) -> dt.date:
    rows, _ = duck_rows(data_dir, "SELECT CAST(max(ts) - INTERVAL 1 DAY AS DATE) - 1 FROM ticket_sales")
    return rows[0][0]


def same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def one_shot(spark, small_dir):
    """Live settlement over the whole table in one batch."""
    out = tempfile.mkdtemp(prefix="live-")
    return streams.live_settlement(spark, small_dir, out_dir=out)


def test_daily_sales_equal_exact_totals_of_closed_days(spark, small_dir):
    got = streams.stream_daily_sales(spark, small_dir, out_dir=tempfile.mkdtemp(prefix="daily-"))
    expected, _ = duck_rows(
        small_dir,
        """
        WITH first AS (
            SELECT * FROM ticket_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1
        ), cut AS (SELECT CAST(max(ts) - INTERVAL 1 DAY AS DATE) - 1 AS closed FROM ticket_sales)
        SELECT show_id, ticket_date, CAST(ts AS DATE) AS day, SUM(COALESCE(quantity, 0)) AS sold
        FROM first, cut WHERE CAST(ts AS DATE) <= closed GROUP BY ALL
        """,
    )
    got_rows = sorted(tuple(r) for r in got.collect())
    assert got_rows == sorted(expected)
    assert got.agg(F.max("day")).first()[0] <= closed_day(small_dir)


def test_reprice_equals_batch_ticket_state_as_of_last_closed_day(spark, small_dir, one_shot):
    as_of = closed_day(small_dir)
    same(one_shot.ticket_state(spark), settlement.ticket_state(spark, small_dir, as_of=as_of))


def test_ticket_postings_equal_batch_postings_of_closed_days(spark, small_dir, one_shot):
    got = spark.read.parquet(one_shot.path("ticket_postings")).drop("batch_id")
    batch = settlement.ticket_postings(spark, small_dir).where(F.col("day") <= F.lit(closed_day(small_dir)))
    same(got, batch.select("day", "show_id", "ticket_date", "receiver_id", "amount"))


def test_overdraft_alerts_are_the_batch_ledger_crossings(spark, small_dir, one_shot):
    got = spark.read.parquet(one_shot.path("alerts")).drop("batch_id")
    legs = settlement.running_balances(spark, small_dir).where(F.col("day") <= F.lit(closed_day(small_dir)))
    crossings = legs.where((F.col("balance") <= 0) & (F.col("balance") - F.col("delta") > 0))
    same(got, crossings.select("theatre_id", "day", "step", "transaction_id", "delta", "balance"))


def as_sales(daily):
    """Closed-day totals as one sale per ticket-day at the day's midnight."""
    return daily.select("show_id", "ticket_date", F.col("day").cast("timestamp").alias("ts"), F.col("sold").alias("quantity"))


def test_live_settlement_resumed_after_a_stop_counts_every_timely_sale_once(spark, small_dir):
    """Stop after the first file, deliver the rest, resume from the checkpoint.

    Sales behind the watermark on arrival may be left out, so daily totals
    may fall short of the exact ones by at most such sales; prices and
    postings then equal the batch forms over the streamed totals.
    """
    parts = split_feed(small_dir, 3)
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="live-")
    deliver(parts[:1], feed)
    streams.live_settlement(spark, small_dir, feed_dir=feed, out_dir=out, max_files_per_trigger=1)
    deliver(parts, feed)
    settler = streams.live_settlement(spark, small_dir, feed_dir=feed, out_dir=out, max_files_per_trigger=1)
    daily = spark.read.parquet(settler.path("daily")).drop("batch_id")
    key = ["show_id", "ticket_date", "day"]
    assert daily.count() == daily.select(*key).distinct().count()

    closed = closed_day(small_dir)
    sales = read_raw(spark, small_dir, "ticket_sales").withColumn("day", F.to_date("ts"))
    exact = (
        collapse_sales(read_raw(spark, small_dir, "ticket_sales"))
        .withColumn("day", F.to_date("ts"))
        .where(F.col("day") <= F.lit(closed))
        .groupBy(*key)
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("exact"))
    )
    late_ids = audits.late_sales(spark, small_dir).select("sale_id").distinct()
    bound = (
        sales.join(late_ids, "sale_id", "left_semi")
        .groupBy(*key)
        .agg(F.sum(F.abs(F.coalesce("quantity", F.lit(0)))).alias("bound"))
    )
    compared = exact.join(daily, key, "full").join(bound, key, "left").select(
        F.abs(F.coalesce("exact", F.lit(0)) - F.coalesce("sold", F.lit(0))).alias("gap"),
        F.coalesce("bound", F.lit(0)).alias("bound"),
    )
    assert compared.where(F.col("gap") > F.col("bound")).count() == 0
    assert bound.count() > 0

    streamed = Tables.load(spark, small_dir).with_sales(as_sales(daily))
    batch = Settlement(streamed, Horizon())
    same(settler.ticket_state(spark), batch.ticket_state(closed))
    postings = spark.read.parquet(settler.path("ticket_postings")).drop("batch_id")
    expected = batch.ticket_postings.where(F.col("day") <= F.lit(closed))
    same(postings, expected.select("day", "show_id", "ticket_date", "receiver_id", "amount"))


def test_clean_sales_keep_each_sale_once_from_its_first_delivery(spark, odd_dir):
    got = streams.stream_clean_sales(spark, odd_dir, out_dir=tempfile.mkdtemp(prefix="clean-"))
    first = collapse_sales(read_raw(spark, odd_dir, "ticket_sales"))
    expected = first.select(
        "sale_id", "show_id", "ticket_date", "ts", F.col("received_at").alias("first_received_at"),
        F.to_date("ts").alias("day"), "quantity", "channel",
    )
    same(got, expected)


def test_clean_sales_restart_neither_loses_nor_repeats(spark, odd_dir):
    parts = split_feed(odd_dir, 3)
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="clean-")
    deliver(parts[:2], feed)
    streams.stream_clean_sales(spark, odd_dir, feed_dir=feed, out_dir=out, max_files_per_trigger=1)
    deliver(parts, feed)
    got = streams.stream_clean_sales(spark, odd_dir, feed_dir=feed, out_dir=out, max_files_per_trigger=1)
    assert got.count() == got.select("sale_id").distinct().count()
    whole = streams.stream_clean_sales(spark, odd_dir, out_dir=tempfile.mkdtemp(prefix="clean-"))
    same(got, whole)
