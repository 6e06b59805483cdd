"""Laws the settlement keeps, and the shape of its plans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.jobs import audits, reports, settlement
from encore.jobs.common import settlement as build_settlement
from encore.plans import reports as R
from tests.conftest import RAW_TABLES


def same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_closing_minus_opening_budget_is_the_net_balance(spark, odd_dir):
    s = build_settlement(spark, odd_dir)
    net = R.net_balance(s.entries()).select("theatre_id", "net")
    joined = s.closing_budgets().join(net, "theatre_id", "left")
    gap = F.col("closing_budget") - F.col("opening_budget") - F.coalesce(F.col("net"), F.lit(0))
    assert joined.where(gap != 0).count() == 0


def test_two_increments_equal_one_settlement(spark, odd_dir):
    resumed = settlement.settle_increment(spark, odd_dir)
    once = settlement.settle_period(spark, odd_dir).where(F.col("day") > F.lit(settlement.DEFAULT_SPLIT))
    same(resumed, once)


def test_tickets_by_theatre_add_up_to_daily_sales(spark, odd_dir):
    by_theatre = reports.tickets_by_theatre(spark, odd_dir).agg(F.sum("tickets_sold")).first()[0]
    daily = settlement.daily_sales(spark, odd_dir).agg(F.sum("sold_today")).first()[0]
    assert by_theatre == daily


def test_repartitioned_input_changes_nothing(spark, small_dir):
    scattered = tempfile.mkdtemp(prefix="scattered-")
    for name in RAW_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(5).write.parquet(f"{scattered}/{name}.parquet")
    same(settlement.settle_period(spark, scattered), settlement.settle_period(spark, small_dir))
    same(audits.load_validate_inputs(spark, scattered), audits.load_validate_inputs(spark, small_dir))


PLAN_JOBS = [
    settlement.dynamic_price,
    settlement.ticket_state,
    settlement.running_balances,
    settlement.closing_budgets,
    reports.first_overdraft,
    reports.monthly_theatre_pnl,
    reports.touring_network,
    audits.booking_overlaps_by_host,
    audits.late_sales,
    audits.orphan_rows,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_plans_run_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
