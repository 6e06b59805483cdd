"""Reports that may be approximate, against exact answers worked out from their daily rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from encore.jobs import reports, settlement


def test_daily_quantiles_are_within_their_rank_error(spark, odd_dir):
    sold = defaultdict(list)
    for r in reports.occupancy_by_host_day(spark, odd_dir).collect():
        sold[r["host_id"]].append(r["seats_sold"])
    found = {r["host_id"]: r for r in reports.approx_daily_sales_quantiles(spark, odd_dir).collect()}
    assert found.keys() == sold.keys() and len(found) > 1
    for host, values in sold.items():
        n = len(values)
        assert found[host]["n_days"] == n
        for column, q in (("p50", 0.5), ("p90", 0.9)):
            value = found[host][column]
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * n + 1 and sum(v <= value for v in values) >= (q - 0.01) * n - 1


def test_heavy_hitters_hold_a_hundredth_of_all_tickets(spark, small_dir):
    total = Counter()
    for r in settlement.daily_sales(spark, small_dir).collect():
        total[r["show_id"]] += r["sold_today"]
    expected = {show: n for show, n in total.items() if 100 * n >= total.total()}
    assert 0 < len(expected) < len(total)
    assert dict(map(tuple, reports.heavy_hitter_shows(spark, small_dir).collect())) == expected
