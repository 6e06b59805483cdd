"""Spreading insolvency, cleared debts and the ledger's versions against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.jobs import reports, settlement
from encore.operators.clearing import transfers
from encore.plans.settlement import Settlement
from encore.sources.ledger_versions import add_run, as_known, read_log, versions
from encore.sources.tables import Tables
from tests.conftest import canon_rows
from tests.test_small_networks import END, START, write_network


def walk(theatres, postings, threshold):
    """Day by day: post each step, skip staging of theatres insolvent since an earlier day."""
    balance = {t[0]: t[2] for t in theatres}
    since, missed = {}, defaultdict(float)
    for day in sorted({p["day"] for p in postings}):
        today = [p for p in postings if p["day"] == day]
        sunk = set()
        for step in range(1, 6):
            made = []
            for p in (p for p in today if p["step"] == step):
                if step == 2 and p["payer_id"] in since:
                    missed[p["receiver_id"]] += float(p["amount"])
                    continue
                made.append(p)
                for side, sign in (("payer_id", -1), ("receiver_id", 1)):
                    if p[side] in balance:
                        balance[p[side]] += sign * float(p["amount"])
            sunk |= {p["payer_id"] for p in made if balance.get(p["payer_id"], threshold + 1) <= threshold}
        since |= {t: day for t in sunk if t not in since}
    return {t: (day, missed[t]) for t, day in since.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_insolvency_spreads_as_in_a_day_by_day_walk(spark, seed):
    rng = random.Random(seed)
    theatres = [(t, 100, float(rng.randint(0, 60)), "A") for t in range(1, 13)]
    runs = []
    for show in range(1, 70):  # unknown theatres (13, 14) host and tour too
        first = START + dt.timedelta(days=rng.randint(0, 9))
        runs.append((rng.randint(1, 14), rng.randint(1, 14), show, first, first + dt.timedelta(days=rng.choice([0, 0, 2])), float(rng.randint(0, 9)), float(rng.randint(0, 40)), float(rng.randint(0, 9))))
    # A chain made to fall one after the other.
    theatres += [(t, 100, 10.0, "B") for t in range(20, 26)]
    runs += [(t, t + 1, 100 + t, START + dt.timedelta(days=t - 19), START + dt.timedelta(days=t - 19), 0.0, 50.0, 45.0) for t in range(20, 25)]
    runs += [(20, 20, 99, START, START, 0.0, 0.0, 60.0)]
    data = write_network(spark, theatres, runs)
    s = settlement.settlement(spark, data, START, END)
    found = {r["theatre_id"]: r for r in reports.insolvency_spread(spark, data, START, END, threshold=-30).collect()}
    expected = walk(theatres, [r.asDict() for r in s.postings.collect()], -30)
    assert {t: (r["insolvent_day"], float(r["unpaid_staging"])) for t, r in found.items()} == expected
    alone = {r["payer_id"]: r["first_day"] for r in reports.insolvency_date(spark, data, START, END, threshold=-30).collect()}
    assert alone == {t: r["alone_day"] for t, r in found.items() if r["alone_day"]}
    assert any(r["alone_day"] is None for r in found.values())


def test_transfers_meet_every_position(spark):
    rng = random.Random(3)
    amounts = [rng.choice([1, 5, 5, 100, 7000]) for _ in range(60)]
    owes = {i: -a for i, a in enumerate(amounts)} | {100 + i: a for i, a in enumerate(rng.sample(amounts, 60))}
    ids = rng.sample(range(1000), len(owes))
    positions = dict(zip(ids, owes.values(), strict=True))
    df = spark.createDataFrame(list(positions.items()), "theatre_id long, position long")
    rows = transfers(df.withColumn("position", F.col("position").cast("decimal(18,2)")).repartition(4)).collect()
    met = defaultdict(float)
    for r in rows:
        assert r["amount"] > 0
        met[r["payer_id"]] -= float(r["amount"])
        met[r["receiver_id"]] += float(r["amount"])
    assert met == positions and len(rows) < len(positions)
    assert transfers(df.limit(0)).count() == 0


def test_transfers_take_one_step_a_theatre(spark, capsys):
    positions = spark.range(1, 9).selectExpr("id AS theatre_id", "CAST(if(id % 2 = 0, 1, -1) AS decimal(18,2)) AS position")
    transfers(positions).explain()
    plan = capsys.readouterr().out
    # Frames that end with the last row are summed anew at each row.
    assert "Window" in plan and "unboundedfollowing" not in plan


def ledger(df):
    return canon_rows(map(tuple, df.collect()))


def test_each_earlier_ledger_is_read_back_exactly(spark, small_dir, tmp_path):
    runs = [dt.date(2025, 4, 1), dt.date(2025, 4, 3), dt.date(2025, 5, 1)]
    found = settlement.ledger_as_known(spark, small_dir, "2025-02-01", "2025-04-20", runs, str(tmp_path))
    path, tables = str(tmp_path / "versions"), Tables.load(spark, small_dir)
    for run in runs:
        received = tables.with_sales(tables.sales.where(F.col("received_at") < F.lit(str(run)).cast("timestamp")))
        fresh = Settlement(received, Horizon("2025-02-01", min(run - dt.timedelta(days=1), dt.date(2025, 4, 20)))).ledger()
        assert ledger(as_known(spark, path, run)) == ledger(fresh)
    all_versions = ledger(found)
    assert found.where("known_to IS NOT NULL").count() > 0
    settlement.ledger_as_known(spark, small_dir, "2025-02-01", "2025-04-20", runs, str(tmp_path))  # once more
    assert ledger(versions(read_log(spark, path))) == all_versions


def test_versions_close_vanish_and_return(spark, tmp_path):
    path, day = str(tmp_path), dt.date(2025, 1, 1)
    schema = "transaction_id long, day date, payer_id long, receiver_id long, balance decimal(18,2), amount decimal(18,2), label string"
    row = lambda i, payer: (i, day, payer, None, None, None, "Sponsors")
    states = {1: [row(1, 7), row(2, None)], 2: [row(1, 8)], 3: [row(1, 7), row(2, None)]}
    for d, rows in states.items():
        add_run(spark.createDataFrame(rows, schema), path, dt.date(2026, 1, d))
    for d, rows in states.items():
        assert ledger(as_known(spark, path, dt.date(2026, 1, d))) == canon_rows(rows)
    assert as_known(spark, path, dt.date(2025, 12, 31)).count() == 0
    spans = sorted((r["transaction_id"], r["known_from"].day, r["known_to"] and r["known_to"].day) for r in versions(read_log(spark, path)).collect())
    assert spans == [(1, 1, 2), (1, 2, 3), (1, 3, None), (2, 1, 2), (2, 3, None)]
    with pytest.raises(ValueError):
        add_run(spark.createDataFrame([], schema), path, dt.date(2025, 12, 1))
