"""Saved summaries against plain recomputation: attendance sketches, ledger checksums and backfills from saved state."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.jobs import reports, settlement
from encore.jobs.common import write_settlement
from encore.plans.settlement import Settlement
from encore.sources.attendance_store import attendance, write_attendance
from encore.sources.ledger_changes import POSTING, changed_postings, differing_days, write_sums
from encore.sources.ledger_store import LEDGER_SCHEMA, read_ledger, write_ledger
from encore.sources.tables import Tables
from tests.conftest import canon_rows

START, END = "2025-02-01", "2025-04-20"


def rank_fits(values: list[int], found: int, q: float) -> bool:
    """Whether a value's rank is within 1 % of the asked one, rounded outward."""
    slack = 0.01 * len(values) + 1
    return sum(v < found for v in values) - slack <= q * len(values) <= sum(v <= found for v in values) + slack


def test_merged_sketches_keep_ranks(spark, tmp_path):
    days = spark.range(0, 40_000).select(
        (F.col("id") % 2).alias("host_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 365).cast("int")).alias("day"),
        F.pmod(F.xxhash64("id"), F.lit(9973)).alias("seats_sold"),
    )
    path = str(tmp_path)
    write_attendance(days, path)
    write_attendance(days.where("day >= '2025-12-01'"), path)  # one month again
    horizon = Horizon("2025-02-01", "2025-12-31")
    exact = defaultdict(list)
    for r in days.where("day >= '2025-02-01'").collect():
        for quarter in (None, r["day"].replace(month=(r["day"].month - 1) // 3 * 3 + 1, day=1)):
            exact[r["host_id"], quarter].append(r["seats_sold"])
    found = {(r["host_id"], r["quarter"]): r for r in attendance(spark, path, horizon).collect()}
    assert found.keys() == exact.keys()
    for key, r in found.items():
        assert r["n_days"] == len(exact[key])
        assert rank_fits(exact[key], r["p50"], 0.5) and rank_fits(exact[key], r["p90"], 0.9)


def test_attendance_of_a_network(spark, small_dir):
    exact = defaultdict(list)
    for r in reports.occupancy_by_host_day(spark, small_dir, START, END).collect():
        exact[r["host_id"]].append(r["seats_sold"])
    whole = reports.attendance_quantiles(spark, small_dir, START, END).where("quarter IS NULL").collect()
    assert {r["host_id"] for r in whole} == exact.keys()
    assert all(r["n_days"] == len(exact[r["host_id"]]) and rank_fits(exact[r["host_id"]], r["p90"], 0.9) for r in whole)


def test_every_changed_posting_is_found(spark, small_dir, tmp_path):
    found = settlement.ledger_changes(spark, small_dir, START, END, "2025-04-10", str(tmp_path))
    postings = [Counter(map(tuple, read_ledger(spark, f"{tmp_path}/{side}/ledger").select(*POSTING).collect())) for side in ("before", "after")]
    expected = {p: postings[1][p] - postings[0][p] for p in postings[0] | postings[1] if postings[0][p] != postings[1][p]}
    assert expected and {tuple(r)[:-1]: r["change"] for r in found.collect()} == expected
    days = differing_days(spark, f"{tmp_path}/before", f"{tmp_path}/after")
    assert days == sorted({p[0] for p in expected})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [day" in plan


def test_repeated_and_vanished_postings_count(spark, tmp_path):
    row = lambda i, day, amount: (i, dt.date(2025, 1, day), 1, None, None, amount, "Sponsors")
    states = {"a": [row(1, 1, None), row(2, 2, None), row(3, 3, None)], "b": [row(1, 1, None), row(2, 1, None), row(3, 3, None)]}
    for name, rows in states.items():
        write_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA), f"{tmp_path}/{name}/ledger", dt.date(2025, 1, 1), dt.date(2025, 1, 3))
        write_sums(spark, f"{tmp_path}/{name}", dt.date(2025, 1, 1), dt.date(2025, 1, 3))
    changes = lambda a, b: {(r["day"].day, r["change"]) for r in changed_postings(spark, f"{tmp_path}/{a}", f"{tmp_path}/{b}").collect()}
    assert changes("a", "b") == {(1, 1), (2, -1)} and changes("a", "a") == set()
    write_ledger(spark.createDataFrame(states["b"], LEDGER_SCHEMA), f"{tmp_path}/a/ledger", dt.date(2025, 1, 1), dt.date(2025, 1, 3))
    write_sums(spark, f"{tmp_path}/a", dt.date(2025, 1, 1), dt.date(2025, 1, 3))  # day 2 is empty now
    assert changes("a", "b") == set()


def test_backfill_from_saved_state_equals_a_fresh_run(spark, small_dir, tmp_path, monkeypatch):
    tables, out = Tables.load(spark, small_dir), str(tmp_path)
    late = F.col("ts") >= F.lit("2025-04-05").cast("timestamp")
    before = tables.with_sales(tables.sales.where(~late | (F.col("sale_id") % 3 > 0)))
    for last in ("2025-03-31", END):
        write_settlement(Settlement(before, Horizon(START, last)), out)
    resumed = []
    monkeypatch.setattr(settlement, "resume", lambda *args, resume=settlement.resume: resumed.append(args[2].through) or resume(*args))
    found = settlement.backfill_ledger_days(
        spark, small_dir, START, END, from_day="2025-04-05", ledger_dir=out, unchanged_before="2025-04-05"
    )
    assert resumed == [dt.date(2025, 3, 31)]
    fresh = settlement.settle_period(spark, small_dir, START, END)
    assert canon_rows(map(tuple, found.collect())) == canon_rows(map(tuple, fresh.collect()))
