"""Clash-free schedules, late corrections, projected budgets and the live ledger."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from encore.functions.horizon import DEFAULT_END, DEFAULT_START, Horizon
from encore.jobs import settlement, streams
from encore.operators.admission import ORDER
from encore.plans.settlement import Settlement
from encore.sources.raw import read_raw
from encore.sources.tables import Tables
from tests.conftest import canon_rows
from tests.test_small_networks import write_network


def test_schedule_admits_runs_in_order_as_a_plain_walk_does(spark, odd_dir, tmp_path):
    got = settlement.clash_free_schedule(spark, odd_dir, out_dir=str(tmp_path / "plan"))
    expected, taken = [], defaultdict(list)
    runs = [r.asDict() for r in Tables.load(spark, odd_dir).bookings.collect()]
    for r in sorted(runs, key=lambda r: [r[c] for c in ORDER]):
        in_way = [t for t in taken[r["host_id"]] if t["date_start"] <= r["date_end"] and r["date_start"] <= t["date_end"]]
        if not in_way:
            taken[r["host_id"]].append(r)
        assert len(in_way) < 2
        blocker = [in_way[0][c] for c in ("company_id", "show_id", "date_end")] if in_way else [None] * 3
        expected.append((r["host_id"], r["company_id"], r["show_id"], r["date_start"], r["date_end"], not in_way, *blocker))
    assert canon_rows(map(tuple, got.collect())) == canon_rows(expected)
    assert read_raw(spark, str(tmp_path / "plan"), "bookings").count() == sum(map(len, taken.values()))


def test_schedule_of_no_runs_is_empty(spark):
    assert settlement.clash_free_schedule(spark, write_network(spark, [(1, 10, 5.0, "A")], [])).count() == 0


def test_projection_reconciles_and_ignores_later_sales(spark, small_dir, tmp_path):
    cut = settlement.DEFAULT_CUTOFF
    got = settlement.forward_settlement(spark, small_dir, out_dir=str(tmp_path / "ahead"))
    rows = {r["theatre_id"]: r for r in got.collect()}
    known = settlement.closing_budgets(spark, small_dir, end=cut)
    assert {t: r["known_budget"] for t, r in rows.items()} == {r["theatre_id"]: r["closing_budget"] for r in known.collect()}
    assert all(r["projected_budget"] == r["known_budget"] + r["other_net"] + r["ticket_income"] for r in rows.values())

    tables = Tables.load(spark, small_dir)
    past = Settlement(tables.with_sales(tables.sales.where(F.col("ts") < F.lit("2026-01-01").cast("timestamp"))), Horizon(DEFAULT_START, DEFAULT_END))
    ledger = spark.read.parquet(str(tmp_path / "ahead" / "ledger"))
    assert ledger.agg(F.min("day")).first()[0] > cut
    assert ledger.count() == past.postings.where(F.col("day") > F.lit(cut)).count()
    last = past.postings.where(F.col("day") <= F.lit(cut)).count()
    assert ledger.agg(F.min("transaction_id")).first()[0] == last + 1


def test_projected_income_is_closer_than_mean_demand_gives(spark, small_dir):
    got = {r["theatre_id"]: float(r["ticket_income"]) for r in settlement.forward_settlement(spark, small_dir).collect()}
    cut = F.lit(settlement.DEFAULT_CUTOFF)
    tables = Tables.load(spark, small_dir)
    full = Settlement(tables)
    mean = full.priced.where(F.col("day") <= cut).agg(F.avg("sold_today")).first()[0]
    constant = full.priced.where(F.col("day") > cut).groupBy("company_id").agg(F.sum(0.9775 * mean * F.col("reduced_price")).alias("x"))
    constant = {r["company_id"]: float(r["x"]) for r in constant.collect()}
    true = full.ticket_postings.where(F.col("day") > cut).groupBy("receiver_id").agg(F.sum("amount").alias("x")).collect()
    true = {r["receiver_id"]: float(r["x"]) for r in true}
    error = lambda guess: sum(abs(guess.get(t, 0.0) - true.get(t, 0.0)) for t in got)
    assert error(got) < error(constant)


def test_live_ledger_equals_the_batch_ledger_on_closed_days(spark, odd_dir):
    live = streams.stream_ledger(spark, odd_dir)
    last = live.agg(F.max("day")).first()[0]
    batch = settlement.settle_period(spark, odd_dir).where(F.col("day") <= F.lit(last))
    assert live.count() > 0
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_a_live_ledger_before_any_sale_is_empty(spark):
    assert streams.stream_ledger(spark, write_network(spark, [(1, 10, 5.0, "A")], [])).count() == 0
